"""Mixing against the rule applied step by step."""

import random

import pytest

from ledgerloom.llm import mixing


def plain_targets(sizes, most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else share[s] for s in order}
        capped |= over


@pytest.mark.parametrize("slice_rows", [50_000, 10])
def test_sources_meet_their_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rng = random.Random(2)
    sources = ["a", "b", "B", "é", "small", None, "empty"]
    rows = []
    for i in range(400):
        s = rng.choice(["a"] * 6 + sources)
        rows.append((i, None if s == "empty" else " ".join(["w"] * (1 if s == "small" else rng.randrange(40))), s))
    rows += [(None, "x y", "a"), (5, "x y z", "b"), (5, "x y z", "b"), (900, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, t, _ in rows)
    want = plain_targets(sizes)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(want[s]) and own[0].source_size == sizes[s]
        assert sum(r.taken for r in own) == round(own[0].target) or abs(sum(r.taken for r in own) - want[s]) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_documents_come_back_whole_with_their_share(spark):
    rows = [(i, f"word {i} " * (i % 7), "ab"[i % 2], "old", i) for i in range(60)] + [(None, f"no id {i}", "a", "old", i) for i in range(9)]
    rows += [rows[5], rows[5], (5, "other text", "b", "old", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string, row long")
    got = mixing.mixed_documents(docs).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "row", "size", "source_size", "target", "taken"}
    assert {tuple(r)[:3] for r in got} <= {r[:3] for r in rows} and len({tuple(r)[:3] for r in got}) == len(got)
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5


def test_rows_without_an_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 10)
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(400)] + [(1, "x " * 400, "b")], "doc_id long, text string, source string")
    taken = mixing.mix_sources(docs).where("source = 'a'").collect()
    assert len(taken) == 400 and sum(r.taken for r in taken) == round(taken[0].target)
