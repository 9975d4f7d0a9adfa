"""The similarity join against a comparison of all pairs of small tables."""

import random
import re

import pytest

from ledgerloom.llm.graph import connected_components
from ledgerloom.llm.near_duplicates import keep_one_of_each, near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    near = {i: [j for j in sets if alike(sets[i], sets[j])] for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in near[k] if j not in seen]
            seen |= set(todo)
        out[i] = (min(seen), len({sets[j] for j in near[i]} - {sets[i]}), max(1, sum(sets[j] == sets[i] for j in near[i])))
    return out


def made_documents(seed, n):
    rng = random.Random(seed)
    fresh = lambda k: [f"w{rng.randrange(5000)}" for _ in range(k)]
    docs, common = [], fresh(60)
    for _ in range(n):
        base = fresh(rng.choice([1, 3, 5, 12, 80, 200]))
        if rng.random() < 0.3:
            base = common + base
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other"])
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("bucket", [4000, 6])
def test_matches_comparison_of_all_pairs(spark, bucket):
    docs = made_documents(bucket, 120) + [(9001, None), (9002, ""), (9003, " ... ")]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), bucket=bucket)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == brute_force(docs)


def test_rows_without_an_id_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (None, text + " end"), (None, text + " end"), (4, text + " more"), (None, "alone")]
    got = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=repr)
    assert got == [(1, 1, 2, 1), (4, 1, 2, 1), (None, 1, 2, 2), (None, 1, 2, 2), (None, None, 0, 1)]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "x"), (5, text + " end", "y"), (7, "something else", None), (None, None, "z"), (8, None, "q"), (9, None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == {3, 7, 8, 9, None}


def test_rows_that_share_an_id_are_told_apart(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(1, text), (5, text), (5, other), (5, other), (None, "no id"), (None, "no id"), (None, "nor here"), (6, None), (6, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(
        [(1, text), (5, other), (None, "no id"), (None, "nor here"), (6, None)], key=repr)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert keep_one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (200, 200), (None, 5), (101, 102), (300, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert got == {i: 0 for i in [*range(61), 300]} | {100: 100, 101: 100, 102: 100}
