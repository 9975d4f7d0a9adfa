"""Quality rules against a plain Python version of the counts."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import words as W
from ledgerloom.llm.quality import Cascade, DEFAULT_RULES, Rows, Rule, judge_quality, keep_good_documents

# Texts invented for these tests.
PROSE = "The harbour was quiet that morning and only two small boats left before the tide turned again"
TEXTS = [
    PROSE, None, "", " \n\t ", "one two", PROSE + "\n" + PROSE, "a\x00b \x1f c " + PROSE, "é" * 30 + " ü ß " + PROSE,
    "### " * 40, (PROSE + "\n") * 3 + "\n \n \n", "a b c d e a b c d e a b c d e", "WORD!! " * 3 + PROSE.upper(),
    " | ".join(PROSE.split()), "x" * 50_000, "日本語 テキスト " * 6, "same\nsame\n same\nsame \n" + PROSE,
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside),
            n < 10 or 100 * len(inside) > 20 * n)


def test_counts_match_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    made = ["".join(rng.choice("ab  \n\t#é") for _ in range(rng.randrange(300))) for _ in range(200)]
    rows = list(enumerate(TEXTS + made))
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: plain_counts(t) for i, t in rows}


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"w{i % 97}" for i in range(3000)) + "z" * 500
    whole = next(W.word_groups(pa.array([text, "tail"]), W.SPACED)).hashes
    monkeypatch.setattr(W, "PIECE_BYTES", 64)
    assert (next(W.word_groups(pa.array([text, "tail"]), W.SPACED)).hashes == whole).all()


def test_clean_text_stays_and_junk_goes(spark):
    docs = spark.createDataFrame([(1, PROSE, "a"), (2, " ".join(w + "###" for w in PROSE.split()), "b"), (3, PROSE.upper(), None),
                                  (None, PROSE, "c"), (1, PROSE, "a")], "doc_id long, text string, kept string")
    assert sorted(map(tuple, keep_good_documents(docs).collect()), key=repr) == [(1, PROSE, "a"), (1, PROSE, "a"), (None, PROSE, "c")]


def test_order_of_rules_never_changes_the_verdict(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 4)], "doc_id long, text string").coalesce(1)
    verdicts = [sorted(map(tuple, judge_quality(docs, rules=r, sample_rows=s).collect()))
                for r, s in ((DEFAULT_RULES, 1), (DEFAULT_RULES, 10**6), (DEFAULT_RULES[::-1], 0))]
    assert verdicts[0] == verdicts[1] == verdicts[2]


def test_cascade_puts_the_best_rejection_per_cost_first():
    judged = []

    def rule(name, rejected, seconds):
        def rejects(rows):
            n = len(rows.bounds) - 1
            judged.append((name, n))
            time.sleep(seconds)
            return np.arange(n) < rejected * n
        return Rule(name, rejects)

    rules = [rule("never", 0, 0.001), rule("slow", 0.5, 0.05), rule("fast", 0.5, 0.001), rule("weak", 0.1, 0.001)]
    rows = Rows(np.zeros(100, np.uint8), np.arange(101), {})
    cascade = Cascade(rules, 100)
    assert cascade.left == 100 and set(cascade.seconds) == {r.name for r in rules}
    cascade.passes(rows)
    assert judged == [(r.name, 100) for r in rules]  # on the sample, all rules judge all rows
    judged.clear()
    assert cascade.passes(rows).sum() == 22
    assert judged == [("fast", 100), ("weak", 50), ("slow", 45), ("never", 22)]


@pytest.mark.parametrize("schema", ["doc_id long, text string", "doc_id string, text string, n_words string"])
def test_empty_table(spark, schema):
    assert judge_quality(spark.createDataFrame([], schema)).count() == 0
