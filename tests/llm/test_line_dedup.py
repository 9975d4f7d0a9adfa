"""Repeated lines against a plain rule over all lines."""

import random

import numpy as np
import pytest

from ledgerloom.llm.line_dedup import BloomFilter, _packed, _unpacked, drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_rule(docs):
    first = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            first.setdefault(key_of(line), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or min(first[key_of(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def made_documents(seed):
    rng = random.Random(seed)
    lines = [f"made up line {i}" for i in range(60)] + ["short", "", "  ", "ÄÖÜäöüÄÖÜ", "ÄÖÜäöüÄÖÜß", "nine char", "ten  chars"]
    disguise = [str, str.upper, lambda s: f"  {s}\t", lambda s: s + "\r", lambda s: " " + s]
    docs = [(i, "\n".join(rng.choice(disguise)(rng.choice(lines + [f"only in {i}, line {j}" for j in range(40)]))
                          for _ in range(rng.choice([1, 3, 30])))) for i in range(150)]
    return docs + [(1000, None), (1001, ""), (1002, "\n\n"), (1003, docs[0][1]), (-5, docs[0][1]), (1004, "a line said twice\na line said twice")]


@pytest.mark.parametrize("bits", [1 << 26, 1 << 10])
def test_matches_the_plain_rule(spark, bits):
    docs = made_documents(3)
    table = spark.createDataFrame([(i, t, "x", None) for i, t in docs], "doc_id long, text string, row string, line long").repartition(7)
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_lines(table, filter_bits=bits).collect()}
    assert got == plain_rule(docs)


def test_common_lines_are_looked_up_like_others(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.line_dedup.HOT_SHARE", 0.02)
    docs = made_documents(4)
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_rule(docs)


def test_shared_and_missing_ids(spark):
    rows = [(None, "the same long line"), (4, "the same long line"), (7, "a different line\nx"), (7, "a different line\ny"), (7, "a different line\ny")]
    got = sorted((tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=repr)
    assert [r for r in got if r[0] != 7] == [(4, "", 1, 1), (None, "the same long line", 1, 0)]
    # One of the two texts of document 7 keeps the line; equal rows fare alike.
    assert [r[1] for r in got if r[0] == 7] in (["a different line\nx", "y", "y"], ["a different line\ny", "a different line\ny", "x"])


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_keeps_what_was_added():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    found = BloomFilter(1 << 17)
    found.add(digests[:2000])
    assert found.has(digests[:2000]).all() and found.has(digests[2000:]).mean() < 0.01
    for piece in (found.cells[:8192], np.zeros(8192, np.uint8), np.full(8192, 255, np.uint8)):
        assert (_unpacked(_packed(piece), 1 << 16) == piece).all()
