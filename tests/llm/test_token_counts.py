"""Token attribution against a plain walk over the tokens."""

import os

import numpy as np
import pytest

from ledgerloom.llm.token_counts import VOCABULARY, _encoder, attribute, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_tokens_of_each_line(spark, vocabulary):
    texts = ["one line", "two\nlines\n", "a\n\n\n  b é😀\n\nc", None, "", "\n", "<|endoftext|>\nxx", "word " * 9000 + "\n" + "z" * 3000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x")], "doc_id long, text string")
    encoder, lengths = _encoder(open(vocabulary, "rb").read())
    for r in count_tokens(docs, vocabulary).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id] or ""
        lines = text.splitlines(keepends=True)
        owner = [i for i, line in enumerate(lines) for _ in line.encode()]
        want, at = [0] * len(lines), 0
        for token in encoder.encode_ordinary(text):
            span = owner[at:at + lengths[token]]
            want[max(sorted(set(span)), key=span.count)] += 1
            at += lengths[token]
        assert at == len(text.encode()) and [s.tokens for s in r.sections] == want and r.n_tokens == sum(want)
        assert [s.start for s in r.sections] == [sum(map(len, lines[:i])) for i in range(len(lines))]


def test_rule_for_crossing_tokens():
    counts, crossing = attribute(np.array([2, 4, 4, 6]), np.array([0, 3, 8, 11, 12]))
    assert counts.tolist() == [1, 2, 0, 0, 1] and crossing == 3


def test_odd_tables(spark, vocabulary):
    rows = [(1, "two words", "x", 5), (1, "two words", "x", 5), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections string, n_tokens int")
    got = count_tokens(docs, vocabulary).collect()
    assert [(r.doc_id, r.n_tokens > 0, len(r.sections)) for r in got] == [(1, True, 1), (1, True, 1), (None, False, 0)]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
