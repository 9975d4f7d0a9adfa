"""Quality rules as a short-circuit cascade.

Every document gets a few base counts.  Documents that pass the base limits
go through further rules, each of which may reject them.  A document is kept
only if no rule rejects it, so the order of the rules never changes a verdict,
only the work: each task times the rules and counts their rejections on the
first rows it sees (``SAMPLE_ROWS``), then runs them in descending order of
rejections per second, each on the survivors of the ones before it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words as W

#: Rows on which each task estimates the cost and selectivity of the rules.
SAMPLE_ROWS = 500

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _indicator(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _indicator(b"#*$%&|<>")
_CONTINUATION = np.arange(256) & 0xC0 == 0x80
_UPPER = _indicator(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _indicator(bytes(b for b in range(128) if chr(b).isalpha())) | (np.arange(256) >= 0x80)
_EXCLAMATION = _indicator(b"!")


@dataclass
class Rows:
    """Some documents of a batch: their UTF-8 bytes end to end, the bounds of
    each document in them, and their base counts."""

    raw: np.ndarray
    bounds: np.ndarray
    counts: dict[str, np.ndarray]

    def number_of(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each document that ``table`` marks."""
        return W.per_row(table[self.raw], self.bounds)

    def take(self, alive: np.ndarray) -> Rows:
        if alive.all():
            return self
        keep = np.repeat(alive, np.diff(self.bounds))
        bounds = np.concatenate([[0], np.cumsum(np.diff(self.bounds)[alive])])
        return Rows(self.raw[keep], bounds, {k: v[alive] for k, v in self.counts.items()})


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps documents to one boolean each."""

    name: str
    rejects: Callable[[Rows], np.ndarray]


def _odd_word_length(rows: Rows) -> np.ndarray:
    n, chars = rows.counts["n_words"], rows.counts["word_chars"]
    return (chars < 2 * n) | (chars > 15 * n)


#: Limits are wide, as a clean document lost costs more than a poor one kept.
DEFAULT_RULES = (
    Rule("mean word length outside 2 to 15", _odd_word_length),
    Rule("over 0.4 symbols a word", lambda r: 10 * r.counts["n_symbols"] > 4 * r.counts["n_words"]),
    Rule("over half of the lines repeated", lambda r: 2 * r.counts["n_dup_lines"] > r.counts["n_lines"]),
    Rule("over half of the letters are capitals", lambda r: 2 * r.number_of(_UPPER) > r.number_of(_LETTER)),
    Rule("over 0.5 exclamation marks a word", lambda r: 2 * r.number_of(_EXCLAMATION) > r.counts["n_words"]),
    Rule("under half of the characters are letters",
         lambda r: 2 * r.number_of(_LETTER & ~_CONTINUATION) < r.counts["word_chars"]),
)


class Cascade:
    """Runs the rules on batches of rows, best rejection per cost first."""

    def __init__(self, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS):
        self.rules = list(rules)
        self.left = sample_rows
        self.seconds = dict.fromkeys((r.name for r in rules), 0.0)
        self.rejected = dict.fromkeys((r.name for r in rules), 0)

    def passes(self, rows: Rows) -> np.ndarray:
        n = len(rows.bounds) - 1
        if self.left > 0:
            return self._estimate(rows, n)
        alive = np.arange(n)
        for rule in self.rules:
            if not len(alive):
                break
            ok = ~rule.rejects(rows)
            alive, rows = alive[ok], rows.take(ok)
        out = np.zeros(n, bool)
        out[alive] = True
        return out

    def _estimate(self, rows: Rows, n: int) -> np.ndarray:
        out = np.ones(n, bool)
        for rule in self.rules:
            began = time.perf_counter()
            no = rule.rejects(rows)
            self.seconds[rule.name] += time.perf_counter() - began
            self.rejected[rule.name] += int(no.sum())
            out &= ~no
        self.left -= n
        if self.left <= 0:
            self.rules.sort(key=lambda r: -self.rejected[r.name] / max(self.seconds[r.name], 1e-9))
        return out


def _repeated_words(words: W.Words, k: int = 5) -> np.ndarray:
    """Per document, the words inside ``k``-word windows that it holds twice."""
    grams, first = W.shingles(words, k)
    if not len(grams):
        return np.zeros(words.n_rows, np.int64)
    keys = grams + words.row_of_word()[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(words.n_rows, np.int64)
    found = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    begins = first[twice[found] == keys]
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    depth[begins] += 1  # a window begins at a word once
    np.subtract.at(depth, begins + k, 1)
    return W.per_row(np.cumsum(depth[:-1]) > 0, words.bounds)


def _line_counts(column: pa.Array, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier one."""
    lines = next(W.word_groups(column.slice(words.first_row, words.n_rows), W.LINES, 1 << 62))
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    rows = lines.row_of_word()[filled]
    keys = W.mix(lines.hashes[filled] + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    total = np.bincount(rows, minlength=words.n_rows)
    return total, total - np.bincount(rows[first], minlength=words.n_rows)


def _judge(column: pa.Array, cascade: Cascade) -> Iterator[dict[str, np.ndarray]]:
    for words in W.word_groups(column, W.SPACED):
        begin, end = int(words.offsets[0]), int(words.offsets[-1])
        rows = Rows(words.data[begin:end], words.offsets - begin, {"n_words": words.counts.astype(np.int64)})
        lengths = W.per_row(words.ends - words.starts, words.bounds)
        n_lines, n_dup = _line_counts(column, words)
        rows.counts |= {"word_chars": lengths - rows.number_of(_CONTINUATION), "n_symbols": rows.number_of(_SYMBOLS),
                        "n_dup_lines": n_dup, "n_repeat_words": _repeated_words(words), "n_lines": n_lines}
        n = rows.counts["n_words"]
        failed = (n < 10) | (100 * rows.counts["n_repeat_words"] > 20 * n)
        kept = ~failed
        if kept.any():
            kept[kept] = cascade.passes(rows.take(kept))
        yield {c: rows.counts[c] for c in COUNT_COLUMNS} | {"base_failed": failed, "kept": kept}


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``docs``: its id, the counts of ``COUNT_COLUMNS``,
    ``base_failed`` (under 10 words, or over a fifth of them inside repeated
    5-word windows) and ``kept``.

    Words are runs of characters other than the space and the controls
    09-0D.  NULL and empty texts have no words and fail the base limits;
    NULL ids and repeated rows are judged like any other row; other columns
    of ``docs`` are not read.  Whole texts are judged, a few megabytes at a
    time, in one pass without a shuffle.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample_rows)
        for batch in batches:
            done = 0
            for part in _judge(batch.column("text"), cascade):
                n = len(part["kept"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(done, n), *(pa.array(v) for v in part.values())], ["id", *part])
                done += n

    counts = ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    judged = source.mapInArrow(run, f"id {kind}, {counts}, base_failed boolean, kept boolean")
    return judged.withColumnRenamed("id", id_column)


def keep_good_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, all columns
    unchanged.  The verdict is found in the same pass over the rows."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(DEFAULT_RULES)
        for batch in batches:
            kept = [part["kept"] for part in _judge(batch.column(at), cascade)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return plain.mapInArrow(run, plain.schema).toDF(*names)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
