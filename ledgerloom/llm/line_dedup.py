"""Lines that repeat across documents, found with two Bloom filters.

1. One pass over the texts fills two Bloom filters: one with the lines seen
   once, one with those seen again.  Each task fills its own pair; where pairs
   are merged, bits that two tasks both set for lines seen once count as seen
   again.  No repeated line is missed, and few others pass.
2. A second pass sends only the lines that the second filter holds, as digests
   with their documents, to an exact comparison.  It drops those of a single
   document and finds the first document of every other.
3. The texts are joined with the lines they lose.

The filters have a fixed size.  Beyond some ten million different lines more
and more unique lines pass the second one; that costs shuffled digests, never
a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.identity import identified
from ledgerloom.llm.scratch import stored

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Code points that a line needs, blanks at its ends left out, to be compared.
LEAST_CHARS = 10
#: Bits of each filter (8 MB) and how many of them a line sets.
FILTER_BITS = 1 << 26
HASHES = 3
#: Filters travel in pieces of this many bits.
PIECE_BITS = 1 << 16
#: Lines that more than this share of all suspected lines repeat are looked up
#: in a broadcast table, which has at most ``1 / HOT_SHARE`` rows.
HOT_SHARE = 1e-4


def line_digests(text: bytes, least_chars: int = LEAST_CHARS) -> list[bytes | None]:
    """For each line a 128-bit digest of what is compared (the line without
    blanks at its ends, A-Z folded), or None if that is too short."""
    found: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(BLANKS).lower()
        long_enough = len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode("utf-8", "replace")) >= least_chars)
        found.append(hashlib.blake2b(key, digest_size=16).digest() if long_enough else None)
    return found


def _document_lines(column: pa.Array, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The different digests of each text, as rows of two integers, and the
    number of the text that each is from."""
    found, counts = [], []
    for text in column.cast(pa.binary()):
        own = set(line_digests(text.as_py() or b"", least_chars)) - {None}
        found.extend(own)
        counts.append(len(own))
    return np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2), np.repeat(np.arange(len(counts)), counts)


class BloomFilter:
    """A set of digests that never denies a member and rarely admits others."""

    def __init__(self, bits: int, cells: np.ndarray | None = None):
        self.bits = bits
        self.cells = np.zeros(bits // 8, np.uint8) if cells is None else cells

    def _slots(self, digests: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        slots = [(digests[:, 0] + np.uint64(i) * digests[:, 1]) % np.uint64(self.bits) for i in range(HASHES)]
        return [((s >> np.uint64(3)).astype(np.int64), np.left_shift(1, (s & np.uint64(7)).astype(np.uint8)).astype(np.uint8)) for s in slots]

    def add(self, digests: np.ndarray) -> None:
        for cell, bit in self._slots(digests):
            np.bitwise_or.at(self.cells, cell, bit)

    def has(self, digests: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.cells[cell] & bit != 0 for cell, bit in self._slots(digests)])


def _packed(piece: np.ndarray) -> bytes:
    """A piece of a filter: the places of its bits while they are few, else
    all its bytes.  The length tells the two apart."""
    places = np.flatnonzero(np.unpackbits(piece, bitorder="little"))
    return places.astype(np.uint16).tobytes() if 2 * len(places) < len(piece) else piece.tobytes()


def _unpacked(value: bytes, piece_bits: int) -> np.ndarray:
    if len(value) == piece_bits // 8:
        return np.frombuffer(value, np.uint8)
    flags = np.zeros(piece_bits, np.uint8)
    flags[np.frombuffer(value, np.uint16)] = 1
    return np.packbits(flags, bitorder="little")


def repeated_line_filter(texts: DataFrame, text_column: str, least_chars: int = LEAST_CHARS, bits: int = FILTER_BITS) -> BloomFilter:
    """The filter of lines that were seen again."""
    piece_bits = min(bits, PIECE_BITS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = BloomFilter(bits), BloomFilter(bits)
        for batch in batches:
            digests, _ = _document_lines(batch.column(0), least_chars)
            _, first, times = np.unique(digests[:, 0], return_index=True, return_counts=True)
            new = digests[first]
            again.add(new[(times > 1) | once.has(new)])
            once.add(new)
        pieces = [x.cells.reshape(-1, piece_bits // 8) for x in (once, again)]
        used = np.flatnonzero(pieces[0].any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(
            pa.array([_packed(piece[i]) for i in used], pa.binary()) for piece in pieces)], ["piece", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, number = np.zeros(piece_bits // 8, np.uint8), np.zeros(piece_bits // 8, np.uint8), None
        for batch in batches:
            for number, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                seen = _unpacked(one, piece_bits)
                again |= _unpacked(two, piece_bits) | (once & seen)
                once |= seen
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["piece", "again"])

    filled = texts.select(text_column).mapInArrow(fill, "piece int, once binary, again binary")
    merged = filled.groupBy("piece").applyInArrow(merge, "piece int, again binary")
    found = BloomFilter(bits)
    for piece, again in merged.collect():  # together no larger than the filter
        found.cells[piece * piece_bits // 8:(piece + 1) * piece_bits // 8] = np.frombuffer(again, np.uint8)
    return found


def _suspects(rows: DataFrame, repeated: BloomFilter, least_chars: int) -> DataFrame:
    """(row, line): the lines of each document that the filter holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, document = _document_lines(batch.column("text"), least_chars)
            hit = np.flatnonzero(repeated.has(digests))
            lines = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(hit), [None, pa.py_buffer(np.ascontiguousarray(digests[hit]))])
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(document[hit])), lines.cast(pa.binary())], ["row", "line"])

    return rows.select("row", "text").mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, line binary")


def _lost_lines(suspects: DataFrame) -> DataFrame:
    """(row, lost): the lines that each document loses, as another one before
    it holds them too."""
    firsts = stored(suspects.groupBy("line").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.count("*").alias("n"))
                    .where("first != last").drop("last"), "repeated-lines")
    hot = F.col("n") > HOT_SHARE * suspects.count()
    common = F.broadcast(firsts.where(hot).select("line", F.col("first").alias("common_first")))
    looked_up = suspects.join(common, "line", "left")
    lost = looked_up.where("row != common_first").select("row", "line").union(
        looked_up.where("common_first IS NULL").join(firsts.where(~hot), "line").where("row != first").select("row", "line"))
    return lost.groupBy("row").agg(F.collect_set("line").alias("lost"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_chars: int = LEAST_CHARS,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``text`` without the lines that an
    earlier document holds too, ``n_lines`` before that, and ``n_dropped``.

    Lines are compared without blanks at their ends and with A-Z folded; those
    of fewer than ``least_chars`` code points always stay.  The first document
    is the one with the smallest id, NULL before all; it keeps all its copies
    of the line.  Rows that share an id but not the text are documents of their
    own, ordered by a hash; rows equal in both are one, so they lose the same.
    A NULL text becomes an empty one, which is one empty line.  Other columns
    are not read.
    """
    rows = identified(docs.select(id_column, text_column), id_column, text_column).select("row", "text")
    repeated = repeated_line_filter(rows, "text", least_chars, filter_bits)
    suspects = stored(_suspects(rows, repeated, least_chars), "suspected-lines")
    joined = rows.join(_lost_lines(suspects), "row", "left").select(F.col("row.id").alias("id"), "text", "lost")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(batch.column("text").cast(pa.binary()), batch.column("lost")):
                whole, gone = text.as_py() or b"", set(lost.as_py() or ())
                before.append(whole.count(b"\n") + 1)
                if gone:
                    kept = [line for line, digest in zip(whole.split(b"\n"), line_digests(whole, least_chars)) if digest not in gone]
                    dropped.append(before[-1] - len(kept))
                    whole = b"\n".join(kept)
                else:
                    dropped.append(0)
                texts.append(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "text", "n_lines", "n_dropped"])

    kind = joined.schema["id"].dataType.simpleString()
    cleaned = joined.mapInArrow(rebuild, f"id {kind}, text string, n_lines bigint, n_dropped bigint")
    return cleaned.select(F.col("id").alias(id_column), "text", "n_lines", "n_dropped")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses, and a digest of the text that stays."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
