"""Decontamination against a search for every window in every text."""

import random
import re

from ledgerloom.llm.decontaminate import drop_contaminated, find_contamination


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_result(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "x9", "gamma", "été's"]
    make = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "--"]) for _ in range(n))
    items = [(i, make(rng.choice([3, 5, 9, 10, 11, 14, 30]))) for i in range(25)] + [(7, "beta x9 x9"), (90, None), (91, " .. "), (None, make(12))]
    docs = [(i, make(rng.randrange(60))) for i in range(150)]
    docs += [(i, make(5) + " " + rng.choice(items)[1][:-1] + make(8)) for i in range(150, 170) if items]
    docs += [(500, None), (501, ""), (502, items[3][1] * 40), (None, items[4][1])]
    found = find_contamination(spark.createDataFrame(docs + docs[:3], "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == {i: plain_result(t, items) for i, t in docs}
    assert found.count() == len(docs) + 3  # repeated rows are documents too


def test_clean_documents_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, passage, 5), (2, passage[4:], 6), (3, passage[8:], None), (1, "clean", 7), (None, None, 1),
                                  (None, passage, 1)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(docs, items).collect()), key=repr) == [
        (1, "clean", 7), (3, passage[8:], None), (None, None, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_contamination(one, items).first()[1:] == (2, 0, [])
