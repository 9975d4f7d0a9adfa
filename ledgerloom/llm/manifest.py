"""A manifest of a dataset: hash trees with a version for every changed row.

Every row is a leaf; the leaves of a group form a tree in which up to
``FANOUT`` consecutive nodes share a parent, and the groups' roots form the
dataset's own tree.  Whoever holds the dataset's root can check a row from the
row and the siblings along its way up.

The trees are persistent.  A changed row makes a new version of the dataset's
tree: only the nodes from its leaf to the root are copied, and all others are
shared with the original.

Rows are ranked across the cluster and dealt to *blocks*, aligned runs of
leaves that are whole subtrees.  The blocks' top nodes are the leaves of the
next layer of blocks, and so on.  Going back down, each block learns the shared
siblings above its top node, so the versions of its rows copy their ancestors
inside the block and go on through the layers above in the same task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import stored

FANOUT = 8
#: Levels of a tree inside one block, which so has up to 4,096 leaves.
BLOCK_LEVELS = 4

Steps = list[tuple[str, str]]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256, in hex, of the values one after another: each as the number of
    its UTF-8 bytes, a colon and the value as text, or ``-`` for NULL."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _parent(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a subtree, level by level from the leaves up."""
    nodes = [leaves]
    for _ in range(levels):
        nodes.append([_parent(nodes[-1][i:i + FANOUT]) for i in range(0, len(nodes[-1]), FANOUT)])
    return nodes


def steps_up(nodes: list[list[str]], at: int) -> Steps:
    """The siblings of a leaf's ancestors, itself first: at each level those on
    the left and those on the right, as one text each."""
    steps = []
    for level in nodes[:-1]:
        first = at - at % FANOUT
        steps.append(("".join(level[first:at]), "".join(level[at + 1:first + FANOUT])))
        at //= FANOUT
    return steps


def copied_path(leaf: str, steps: Steps) -> list[str]:
    """The nodes that a version with this leaf has of its own, the root last."""
    path = [leaf]
    for left, right in steps:
        path.append(_parent([left, path[-1], right]))
    return path


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``rank`` from 0 in the order of the columns, NULL first.  Equal
    rows get ranks of their own."""
    keys = [F.col(c).asc_nulls_first() for c in (*order, "_tie")]
    spread = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(spread.drop("_tie").withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ranked")
    # One row per partition is ordered here.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return placed.join(F.broadcast(before), "_part").withColumn("rank", F.col("_before") + own).drop("_part", "_row", "_before")


def _levels(n: int, most: int) -> int:
    """Levels of a block of a tree with ``n`` leaves."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _block(most: int) -> Column:
    """The number of the block that a node's position lies in."""
    return F.floor(F.col("position") / FANOUT**most).cast("bigint").alias("block")


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by("position")


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top nodes of the blocks of ``nodes`` (tree, position, n, digest), as
    nodes of a tree that has as many leaves as this one has blocks."""
    def top(key: tuple, table: pa.Table) -> pa.Table:
        n = table["n"][0].as_py()
        digest = subtree(_in_order(table)["digest"].to_pylist(), _levels(n, most))[-1][0]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "n": [-(-n // FANOUT**most)], "digest": [digest]})

    return nodes.select("tree", "position", "n", "digest").groupBy("tree", _block(most)).applyInArrow(
        top, "tree bigint, position bigint, n bigint, digest string")


_STEPS = "array<struct<left:string,right:string>>"


def _joined_steps(block: pa.Table, above: pa.Table, most: int) -> Iterator[tuple[int, Steps]]:
    """(number in the block, way up to the dataset's root) of every node."""
    nodes = subtree(block["digest"].to_pylist(), _levels(block["n"][0].as_py(), most))
    further = [(s["left"], s["right"]) for s in above["steps"][0].as_py()]
    for i in range(len(nodes[0])):
        yield i, steps_up(nodes, i) + further


def _ways_up(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """The way up from each node of a layer; ``above`` has that of its blocks."""
    def run(key: tuple, block: pa.Table, shared: pa.Table) -> pa.Table:
        block = _in_order(block)
        steps = [[{"left": a, "right": b} for a, b in way] for _, way in _joined_steps(block, shared, most)]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["tree"], "position": block["position"], "steps": pa.array(steps, kind)})

    return _with_blocks(nodes, above, most).applyInArrow(run, f"tree bigint, position bigint, steps {_STEPS}")


def _with_blocks(nodes: DataFrame, above: DataFrame, most: int):
    return nodes.groupBy("tree", _block(most)).cogroup(above.groupBy("tree", "position"))


def _layers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks and so on, up to one node per tree."""
    layers = [nodes]
    while not layers[-1].where("n > 1").isEmpty():
        layers.append(stored(_tops(layers[-1], most), "nodes"))
    return layers


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group_column: str = "lang",
                     id_column: str = "doc_id", received: Mapping[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs``, with its place in the manifest.

    ``leaf`` is the digest of ``columns``, ``subroot`` the root of its group's
    tree, ``root`` that of the dataset, and ``siblings`` the digests needed to
    check the row, one after another from the leaf up and from left to right.

    ``received`` maps some of ``columns`` to columns with the values that a copy
    of the dataset has for them.  ``version`` lists the nodes, from leaf to root,
    of the tree that has the copy's row in place of the original: where the row
    is intact, these are the tree's own nodes, and the last one is ``root``.

    A group's leaves ascend by id, then by digest; groups by their name in UTF-8
    bytes.  NULL comes first in both.  Repeated rows are leaves of their own.
    An empty table has no rows and no root.  Columns that are not named are not
    read.
    """
    as_received = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = docs.select(F.col(group_column).cast("string").alias("name"), F.col(id_column).alias("id"),
                         row_digest([F.col(c) for c in columns]).alias("leaf"), row_digest(as_received).alias("received"))
    leaves = ranked(leaves, ["name", "id", "leaf", "received"])
    groups = ranked(leaves.groupBy("name").agg(F.min("rank").alias("start"), F.count("*").alias("n")), ["name"]).withColumnRenamed("rank", "tree")
    placed = leaves.join(groups, leaves["name"].eqNullSafe(groups["name"])).select(
        "tree", (F.col("rank") - F.col("start")).alias("position"), "n", F.col("leaf").alias("digest"), "id", "received")

    lower = _layers(placed, block_levels)
    subroots = lower[-1].select("tree", F.col("digest").alias("subroot"))
    upper = _layers(lower[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), F.lit(groups.count()).alias("n"), "digest"), block_levels)
    ways = upper[-1].select("tree", "position", F.array().cast(_STEPS).alias("steps"))
    for nodes in reversed(upper[:-1]):
        ways = _ways_up(nodes, ways, block_levels)
    ways = ways.select(F.col("position").alias("tree"), F.lit(0).cast("bigint").alias("position"), "steps")
    for nodes in reversed(lower[1:-1]):
        ways = _ways_up(nodes, ways, block_levels)
    ways = stored(ways.join(subroots, "tree"), "ways-up")

    def run(key: tuple, block: pa.Table, shared: pa.Table) -> pa.Table:
        block = _in_order(block)
        root, siblings, versions = None, [], []
        for (i, steps), leaf, copy in zip(_joined_steps(block, shared, block_levels), block["digest"].to_pylist(), block["received"].to_pylist()):
            root = root or copied_path(leaf, steps)[-1]
            siblings.append("".join(left + right for left, right in steps))
            versions.append(copied_path(copy, steps))
        n = len(block)
        return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": [shared["subroot"][0].as_py()] * n, "root": [root] * n,
                         "siblings": siblings, "version": versions})

    kind = placed.schema["id"].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, siblings string, version array<string>"
    return _with_blocks(placed, ways, block_levels).applyInArrow(run, schema).withColumnRenamed("id", id_column)
