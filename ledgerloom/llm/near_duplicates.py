"""Near-duplicate documents: a chosen-path similarity join on word shingles.

Documents are sets of five-word shingles; two are linked when the Jaccard
similarity of their sets is at least a threshold.  Texts with equal sets are
one *set* from here on, so copies are never compared with each other.

*Choosing.*  In each run every set picks the shingles whose random value is
below ``1 / (threshold * size)``, 1.25 on average at 0.8, and joins the bucket
of each.  Similar sets pick a common shingle with a chance of at least
1 - 1/e.  Buckets over ``BUCKET`` sets are split again by a second choice.
The number of runs follows from the recall asked for, counting both choices.

*Candidates.*  Small buckets are searched whole, by comparing sketches, and
give links that join the sets into loose groups, found as connected
components.  A bucket that stays large is searched in pairs of blocks.

*Check.*  The whole shingle sets of each loose group are compared exactly.
This settles every link inside the group, also those the sketches missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.llm.bits import BitTable
from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.identity import identified, without
from ledgerloom.llm.scratch import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Sets compared all with all in one task; larger buckets are cut into blocks.
BUCKET = 4000
SKETCH = 64
LEVELS = 2

_TOKEN_BITS = 48
_TOKEN_MASK = np.uint64((1 << _TOKEN_BITS) - 1)
_FACTORS = W.mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for(recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold is found with this chance,
    even if its buckets had to be split at every level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - 1 / math.e) ** levels))


def _token_sets(words: W.Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as sorted 48-bit tokens, with bounds.
    A text of fewer than ``k`` words is one shingle."""
    grams, first = W.shingles(words, k)
    rows = words.row_of_word()[first]
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    rows = np.concatenate([rows, short]).astype(np.uint64)
    grams = np.concatenate([grams, W.row_keys(words)[short]])
    keys = np.unique(rows << np.uint64(_TOKEN_BITS) | grams >> np.uint64(64 - _TOKEN_BITS))
    bounds = np.searchsorted(keys, np.arange(words.n_rows + 1, dtype=np.uint64) << np.uint64(_TOKEN_BITS))
    return keys & _TOKEN_MASK, bounds


def _set_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits that identify each set."""
    one = W.wrapped_sums(W.mix(tokens + np.uint64(1)), bounds)
    two = W.wrapped_sums(W.mix(tokens ^ np.uint64(0x5DEECE66D1234567)), bounds)
    return np.ascontiguousarray(np.stack([one, two], axis=1))


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a contiguous matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _features(tokens: np.ndarray, bounds: np.ndarray, runs: int, threshold: float) -> dict[str, pa.Array]:
    """Sketch of each set and the shingles it chooses at each level."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes > 0)
    sketch = np.zeros((len(sizes), SKETCH), np.uint16)
    random = W.mix(tokens)
    share = np.minimum(1.0, 1 / (threshold * np.maximum(sizes, 1))) * 2.0**64
    limit = np.repeat(np.minimum(share, 2.0**64 - 2048).astype(np.uint64), sizes)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    chosen: list[list[tuple]] = [[] for _ in range(LEVELS)]
    for j in range(SKETCH if len(full) else 0):
        values = random * _FACTORS[j]
        sketch[full, j] = (W.mix(np.minimum.reduceat(values, bounds[:-1][full]))).astype(np.uint16)
        if j < runs * LEVELS:
            at = np.flatnonzero(values <= limit)
            chosen[j // runs].append((rows[at], np.full(len(at), j % runs, np.int32), tokens[at].view(np.int64)))
    out = {"size": pa.array(sizes.astype(np.int32)), "sketch": _binary(sketch)}
    for level, parts in enumerate(chosen):
        row, run, token = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int32),) * 3
        order = np.argsort(row, kind="stable")
        offsets = np.searchsorted(row[order], np.arange(len(sizes) + 1)).astype(np.int32)
        fields = [pa.array(run[order]), pa.array(token[order].astype(np.int64))]
        out[f"level{level}"] = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["run", "token"]))
    return out


def _describe(docs: DataFrame, runs: int, threshold: float, k: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.word_groups(batch.column("text"), W.ALPHANUMERIC):
                tokens, bounds = _token_sets(words, k)
                made = _features(tokens, bounds, runs, threshold)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first_row, words.n_rows), _binary(_set_keys(tokens, bounds)), *made.values()],
                    ["id", "set_key", *made])

    levels = ", ".join(f"level{i} array<struct<run:int,token:bigint>>" for i in range(LEVELS))
    return docs.mapInArrow(run, f"id {kind}, set_key binary, size int, sketch binary, {levels}")


def _in_blocks(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Deals the members of each group to tasks of at most about ``limit``
    sets so that every pair meets in exactly one.  ``members`` has the group's
    size ``n``.  Most groups are one task; the members of a larger group fall
    into blocks, and each pair of blocks is a task in which only pairs across
    the two (``side`` 0 and 1) count, besides one task for each block alone."""
    blocks = F.when(F.col("n") <= limit, F.lit(1)).otherwise(F.ceil(F.col("n") * 2 / limit)).cast("int")
    block = F.pmod(F.xxhash64("set_key"), F.col("_blocks")).cast("int")
    dealt = members.withColumn("_blocks", blocks).withColumn("_block", block).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    side = F.when(F.col("_other") == F.col("_block"), F.lit(-1)).otherwise((F.col("_block") > F.col("_other")).cast("int"))
    task = F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other"))
    return dealt.withColumns({"task": task, "side": side}).drop("_blocks", "_block", "_other", "n", group)


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every row of their tasks, with the bounds of each."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        if not len(task):
            continue
        if kept and kept[0].column("task")[0].as_py() == task[-1]:
            kept.append(batch)
            continue
        cut = int(np.searchsorted(task == task[-1], True))
        done = pa.Table.from_batches([*kept, batch.slice(0, cut)], batch.schema).combine_chunks()
        kept = [batch.slice(cut)]
        if len(done):
            yield done, _runs(done)
    if kept:
        done = pa.Table.from_batches(kept).combine_chunks()
        yield done, _runs(done)


def _runs(table: pa.Table) -> np.ndarray:
    task = table["task"].to_numpy()
    return np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1, [len(task)]])


def _bytes_of(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = table[name].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8), bounds


def _link(n: int, side: np.ndarray, similar: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups and link counts of ``n`` sets; ``similar(i)`` tells which of the
    sets after ``i`` are similar to it."""
    label, links = np.arange(n), np.zeros(n, np.int64)
    for i in range(n - 1):
        close = similar(i)
        if side[i] >= 0:
            close = close & (side[i + 1:] != side[i])
        near = np.flatnonzero(close) + i + 1
        if len(near):
            links[i] += len(near)
            links[near] += 1
            joined = np.unique(label[near])
            if len(joined) > 1 or joined[0] != label[i]:
                joined = np.union1d(joined, label[i:i + 1])
                label[np.isin(label, joined)] = joined[0]
    return label, links


def _candidates(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Links between sets whose sketches agree in ``least`` places."""
    for table, bounds in _whole_tasks(batches):
        raw, at = _bytes_of(table, "sketch")
        sketches = raw[at[0]:at[-1]].view(np.uint16).reshape(-1, SKETCH)
        side, root = table["side"].to_numpy(), np.arange(len(table))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                own = sketches[a:b]
                label, _ = _link(b - a, side[a:b], lambda i: (own[i + 1:] == own[i]).sum(axis=1) >= least)
                root[a:b] = label + a
        moved = np.flatnonzero(root != np.arange(len(table)))
        keys = table["set_key"].combine_chunks()
        yield pa.RecordBatch.from_arrays([pa.array(keys.take(pa.array(x)).to_pylist(), pa.binary()) for x in (moved, root[moved])],
                                         ["a", "b"])


def _exact_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links between sets by their exact similarity, with each set's count."""
    for table, bounds in _whole_tasks(batches):
        raw, at = _bytes_of(table, "tokens")
        tokens, at = raw[at[0]:at[-1]].view(np.uint64), (at - at[0]) // 8
        side, root, links = table["side"].to_numpy(), np.arange(len(table)), np.zeros(len(table), np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a < 2:
                continue
            known, place = np.unique(tokens[at[a]:at[b]], return_inverse=True)
            own, sizes = at[a:b + 1] - at[a], np.diff(at[a:b + 1])
            present = np.zeros(len(known), bool)

            def similar(i: int) -> np.ndarray:
                mine = place[own[i]:own[i + 1]]
                present[mine] = True
                common = W.per_row(present[place[own[i + 1]:]], own[i + 1:] - own[i + 1])
                present[mine] = False
                return common * (1 + threshold) >= threshold * (sizes[i] + sizes[i + 1:]) - 1e-9

            label, links[a:b] = _link(b - a, side[a:b], similar)
            root[a:b] = label + a
        keys = table["set_key"].combine_chunks().to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([keys[i] for i in root], pa.binary()), pa.array(links)],
                                         ["a", "b", "links"])


def _by_task(members: DataFrame) -> DataFrame:
    return members.repartition("task").sortWithinPartitions("task", "set_key")


def _bucketed(sets: DataFrame, limit: int) -> DataFrame:
    """(set_key, path, n): the buckets of two or more sets, split by a further
    choice while they hold more than ``limit``."""
    nodes = sets.select("set_key", F.inline("level0")).withColumn("path", F.xxhash64("run", "token")).drop("token")
    found = None
    for level in range(LEVELS):
        counts = nodes.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        nodes = stored(nodes.join(counts, "path"), "buckets")
        last = level == LEVELS - 1
        done = (nodes if last else nodes.where(F.col("n") <= limit)).select("set_key", "path", "n")
        found = done if found is None else found.union(done)
        large = nodes.where(F.col("n") > limit)
        if last or large.isEmpty():
            return found
        further = sets.select("set_key", F.inline(f"level{level + 1}"))
        nodes = large.drop("n").join(further, ["set_key", "run"]).select(
            "set_key", "run", F.xxhash64("path", "token").alias("path")).distinct()
    return found


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL, shingle_words: int = SHINGLE_WORDS, bucket: int = BUCKET) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (the smallest id that
    links lead to from it, itself included), ``n_links`` (other texts, counted
    as different shingle sets, similar to its own) and ``n_copies`` (rows with
    its own shingle set).

    Words are runs of letters, digits and non-ASCII characters, A-Z folded; a
    text of fewer words than a shingle is one shingle.  NULL texts and texts
    without words are alike to nothing: their class is their own id.  A row
    without an id gets the class of its text, or NULL if no such text has an
    id.  Repeated rows are copies.  Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = stored(_describe(source, runs_for(recall), threshold, shingle_words), "shingles")
    kept = ["size", "sketch", *(f"level{i}" for i in range(LEVELS))]
    sets = stored(described.where("size > 0").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_copies"), *(F.first(c).alias(c) for c in kept)), "sets")

    buckets = _bucketed(sets, bucket).join(sets.select("set_key", "sketch"), "set_key")
    # Four standard deviations below the threshold.
    least = math.floor(SKETCH * threshold - 4 * math.sqrt(SKETCH * threshold * (1 - threshold)))
    loose = _by_task(_in_blocks(buckets, "path", bucket)).mapInArrow(lambda b: _candidates(b, least), "a binary, b binary")
    groups = connected_components(loose, "a", "b")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = stored(groups.join(sizes, "component").join(sets.select("set_key", "first_id"), F.col("node") == F.col("set_key"))
                     .select("set_key", "component", "n", F.col("first_id").alias("id")), "groups")

    wanted = BitTable(members.select(F.xxhash64("id").alias("mark")), "mark")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(wanted.has(batch.column("mark").to_numpy())))
            for words in W.word_groups(rows.column("text"), W.ALPHANUMERIC):
                tokens, bounds = _token_sets(words, shingle_words)
                held = pa.Array.from_buffers(pa.binary(), words.n_rows, [
                    None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(tokens))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").slice(words.first_row, words.n_rows), _binary(_set_keys(tokens, bounds)), held],
                    ["id", "set_key", "tokens"])

    kind = source.schema["id"].dataType.simpleString()
    token_sets = source.select("id", "text", F.xxhash64("id").alias("mark")).mapInArrow(
        tokens_of, f"id {kind}, set_key binary, tokens binary")
    first = members.select(F.col("id").alias("first_id"), F.col("set_key").alias("first_key"), "component", "n")
    # A set that only rows without an id have is known by the missing id.
    token_sets = token_sets.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("set_key") == F.col("first_key"))).drop(
        "id", "first_id", "first_key")
    if not described.groupBy("id").count().where("count > 1").isEmpty():
        token_sets = token_sets.dropDuplicates(["set_key"])
    exact = stored(_by_task(_in_blocks(token_sets, "component", bucket)).mapInArrow(
        lambda b: _exact_links(b, threshold), "a binary, b binary, links bigint"), "links")
    links = exact.groupBy("a").agg(F.sum("links").alias("n_links"))
    classes = connected_components(exact, "a", "b")

    known = sets.select("set_key", "first_id", "n_copies").join(classes, F.col("set_key") == F.col("node"), "left").join(
        links, F.col("set_key") == F.col("a"), "left").select(
        "set_key", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), "first_id", F.coalesce("component", "set_key").alias("root"))
    least_id = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = known.join(least_id, "root").select("set_key", "class_id", "n_links", "n_copies")
    return described.select("id", F.when(F.col("size") > 0, F.col("set_key")).otherwise(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("set_key")).join(
        known, "set_key", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    id, columns unchanged.  Rows that share an id but not the text are separate
    documents; rows equal in both stay once.  A missing id is the smallest."""
    rows = identified(docs, id_column, text_column)
    classes = stored(near_duplicates(rows, "row", "text"), "classes")
    if not classes.groupBy("row").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["row"])
    return without(rows, classes.where(F.col("row") != F.col("class_id")), docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
