"""Token counts by section, from one encoding of each whole document.

Encoding sections one by one would give other tokens than training sees.  So
every document is encoded once, the byte span of each token is found from the
lengths of the tokens, and the spans are matched with those of the sections.

A token that crosses a boundary counts for the section that holds most of its
bytes, and for the earlier one if they hold equally many.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the length in bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def line_starts(text: bytes) -> np.ndarray:
    """Sections are lines; each ends with its line feed."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]]).astype(np.int64)


def attribute(lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many cross a boundary.  ``lengths``
    are those of the tokens in order, ``starts`` those of the sections, the
    first at 0."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    first = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    crossing = np.flatnonzero(first != last)
    for i in crossing:
        edges = np.concatenate([[begins[i]], starts[first[i] + 1:last[i] + 1], [ends[i]]])
        first[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(first, minlength=len(starts)), len(crossing)


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``n_crossing`` (tokens
    over a boundary) and ``sections``, the (start, tokens) of every line, the
    start in code points.  The tokens of the sections add up to ``n_tokens``.

    ``vocabulary`` is a file of byte-pair ranks that the driver reads.  NULL
    and empty texts have no sections; NULL ids and repeated rows are counted
    like any other; other columns are not read."""
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, length_of = _encoder(ranks)
        for batch in batches:
            totals, crossings, offsets, places, counts = [], [], [0], [], []
            for value in batch.column("text"):
                text = value.as_py()
                if text:
                    raw = text.encode()
                    tokens = np.array(encoder.encode_ordinary(text), np.int64)
                    starts = line_starts(raw)
                    found, crossing = attribute(length_of[tokens], starts)
                    places.append(_code_points(raw, starts))
                    counts.append(found)
                    totals.append(len(tokens))
                    crossings.append(crossing)
                    offsets.append(offsets[-1] + len(starts))
                else:
                    totals.append(0)
                    crossings.append(0)
                    offsets.append(offsets[-1])
            flat = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (places, counts)]
            sections = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, ["start", "tokens"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), sections],
                                             ["id", "n_tokens", "n_crossing", "sections"])

    return source.mapInArrow(run, f"id {kind}, n_tokens bigint, n_crossing bigint, "
                                  "sections array<struct<start:bigint,tokens:bigint>>").withColumnRenamed("id", id_column)


def _code_points(raw: bytes, at: np.ndarray) -> np.ndarray:
    """Byte positions as numbers of code points."""
    if len(at) == 1:
        return at
    leads = np.frombuffer(raw, np.uint8) & 0xC0 != 0x80
    return np.concatenate([[0], np.cumsum(leads)])[at]


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of its lines, by the vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
