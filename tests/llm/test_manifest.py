"""The manifest against trees built in one piece."""

import hashlib
from collections import defaultdict

import pytest

from ledgerloom.llm.manifest import copied_path, dataset_manifest, steps_up, subtree

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, version int"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes, at):
    """(root, siblings) of a leaf in a tree of these nodes."""
    found = []
    while len(nodes) > 1:
        first = at // 8 * 8
        found += [x for i, x in enumerate(nodes[first:first + 8], first) if i != at]
        nodes, at = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], found


def plain_manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf_of(r[:5]), r))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in groups.values():
        g.sort(key=lambda x: x[:3])
    roots = [climb([x[2] for x in groups[g]], 0)[0] for g in names]
    out = []
    for number, g in enumerate(names):
        root, above = climb(roots, number)
        for at, (_, _, leaf, row) in enumerate(groups[g]):
            subroot, below = climb([x[2] for x in groups[g]], at)
            out.append((row[0], leaf, subroot, root, "".join(below + above), row[4] == row[5]))
    return sorted(out, key=repr)


def rows_of(n, langs):
    rows = []
    for i in range(n):
        text = None if i % 50 == 7 else f"Text of {i} é" * (i % 3)
        rows.append((i * 7 % n, None if i % 11 == 0 else f"s{i % 4}", langs[i * i % len(langs)], i, text,
                     text.lower() if text and i % 3 == 0 else text, "x", 1))
    return rows


@pytest.mark.parametrize("n, langs, block_levels", [
    (300, ["en", "de", None, "é", "Z"], 1), (700, [f"l{i}" for i in range(75)] + ["en"] * 60, 1), (5000, ["en", "en", "de"], 4), (1, ["en"], 4)])
def test_matches_trees_built_in_one_piece(spark, n, langs, block_levels):
    rows = rows_of(n, langs)
    if n == 300:  # repeated rows, a shared id and missing ones
        rows += [rows[5], rows[5], (rows[6][0], *rows[5][1:]), (None, *rows[8][1:]), (None, *rows[9][1:]), (None,) * 8]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = dataset_manifest(docs, received={"text": "received"}, block_levels=block_levels).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.siblings, r.version[-1] == r.root) for r in got), key=repr) == plain_manifest(rows)


def test_version_shares_all_but_its_own_path():
    leaves = [digest([str(i)]) for i in range(100)]
    nodes = subtree(leaves, 3)
    changed = subtree(leaves[:42] + ["changed"] + leaves[43:], 3)
    own = copied_path("changed", steps_up(nodes, 42))
    assert own == [changed[level][42 // 8**level] for level in range(4)]
    assert sum(a != b for x, y in zip(nodes, changed) for a, b in zip(x, y)) == len(own)


def test_empty_table(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
