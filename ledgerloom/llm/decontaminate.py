"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats a *window*: ten consecutive words
of a benchmark item, or the whole of a shorter item.  Winnowing keeps, of the
5-word hashes inside every ten-word window, only the smallest.  Equal windows
have equal smallest hashes, so comparing these fingerprints misses no shared
window, while neighbouring windows mostly share theirs.

1. The items give a table of windows with their fingerprints.
2. One pass over the documents looks its fingerprints up in a bit table made
   from those of the items, whose size is bounded.  It may let a foreign
   window pass, but never loses one.
3. Each hit is extended to its full window and joined with the items' windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.llm.bits import BitTable
from ledgerloom.llm.identity import identified, without
from ledgerloom.llm.scratch import stored

WINDOW = 10
GRAM = 5


def _windows(words: W.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, hash function and first word of each window of ``length``
    words.  Short windows are their own fingerprint."""
    first = np.flatnonzero(words.row_of_word()[:max(0, len(words.hashes) - length + 1)]
                           == words.row_of_word()[length - 1:])
    if length < WINDOW or not len(first):
        whole, first = W.shingles(words, length)
        return whole, whole, first
    grams, at = W.shingles(words, GRAM)
    everywhere = np.zeros(len(words.hashes), np.uint64)
    everywhere[at] = grams
    least = everywhere[first]
    for j in range(1, length - GRAM + 1):
        np.minimum(least, everywhere[first + j], out=least)
    return least, everywhere, first


def _window_hashes(everywhere: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of whole windows; of long ones from the 5-word hashes at both ends,
    which together cover every word."""
    if length < WINDOW:
        return everywhere
    total = np.zeros(len(first), np.uint64)
    for j in (*range(0, length - GRAM, GRAM), length - GRAM):
        total = W.mix(total + everywhere[first + j])
    return total


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """All windows of the items: item, length in words, hash, fingerprint."""
    source = items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text"))
    kind = source.schema["item"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.word_groups(batch.column("text"), W.ALPHANUMERIC):
                ids = batch.column("item").slice(words.first_row, words.n_rows)
                rows = words.row_of_word()
                for length in np.unique(np.minimum(words.counts, WINDOW)):
                    if length == 0:
                        continue
                    marks, everywhere, first = _windows(words, int(length))
                    hashes = _window_hashes(everywhere, first, int(length))
                    n = words.counts[rows[first]]
                    own = (n == length) if length < WINDOW else (n >= WINDOW)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows[first[own]])), pa.array(np.full(own.sum(), length, np.int32)),
                         pa.array(hashes[own].view(np.int64)), pa.array(marks[own].view(np.int64))],
                        ["item", "length", "hash", "mark"])

    return source.mapInArrow(run, f"item {kind}, length int, hash bigint, mark bigint")


def _listed(values: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], n_rows: int) -> pa.Array:
    """(row, start, length, hash) parts as one list of structs per row."""
    rows, starts, lengths, hashes = (np.concatenate(x) for x in zip(*values))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n_rows + 1)).astype(np.int32)
    fields = [pa.array(starts[order].astype(np.int32)), pa.array(lengths[order].astype(np.int32)),
              pa.array(hashes[order].view(np.int64))]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "hash"]))


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a
    window of any item) and ``items``, the sorted ids, as strings, of the
    items whose windows it holds.

    Words are runs of letters, digits and non-ASCII characters, A-Z folded.
    NULL and empty texts have no words and so no hits.  Repeated rows and rows
    that share an id, NULL included, are documents of their own.  Items without words are ignored; an item without an id marks
    words but is not listed.  Other columns are not read.
    """
    windows = stored(item_windows(items, item_id_column, item_text_column), "item-windows")
    known = BitTable(windows, "mark")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # 1 to WINDOW
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.word_groups(batch.column("text"), W.ALPHANUMERIC):
                rows, keys = words.row_of_word(), W.row_keys(words)
                # Every document has one entry of length 0, which meets no item.
                n = words.n_rows
                found = [(np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), keys)]
                for length in lengths:
                    marks, everywhere, first = _windows(words, length)
                    near = np.flatnonzero(known.has(marks))
                    hashes = _window_hashes(everywhere if length == WINDOW else everywhere[near], first[near], length)
                    found.append((rows[first[near]], first[near] - words.bounds[rows[first[near]]],
                                  np.full(len(near), length), hashes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first_row, n), pa.array(keys.view(np.int64)),
                     pa.array(words.counts.astype(np.int64)), _listed(found, n)], ["id", "text_key", "n_words", "windows"])

    marked = source.mapInArrow(run, f"id {kind}, text_key bigint, n_words bigint, "
                                    "windows array<struct<start:int,length:int,hash:bigint>>")
    by_window = windows.groupBy("length", "hash").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    hits = marked.select("id", "text_key", "n_words", F.inline("windows")).join(by_window, ["length", "hash"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("stop")))
    found = hits.groupBy("id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set("items").alias("items"),
        F.count_if(F.col("length") == 0).cast("int").alias("rows"))
    # Rows equal in id and words were compared as one.
    found = found.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows"))))

    def cover(seen, one):
        fresh = F.greatest(F.lit(0), one.stop - F.greatest(one.start, seen.stop))
        return F.struct((seen.n + fresh).alias("n"), F.greatest(seen.stop, one.stop).alias("stop"))

    n_hit = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")), cover, lambda x: x.n)
    return found.select(F.col("id").alias(id_column), "n_words", n_hit.cast("bigint").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without a benchmark window, columns unchanged.
    Each row is judged by its own text, also where several share an id."""
    rows = identified(docs, id_column, text_column)
    return without(rows, find_contamination(rows, items, "row", "text").where("n_hit > 0"), docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with the items of ``benchmark``."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
