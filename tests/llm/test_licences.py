"""Licence scans against a comparison of every stretch with every notice.
Texts are made up, except for the licences' own."""

import random
import re

from ledgerloom.llm.licences import NOTICES, SHORT_WORDS, WORDINGS, find_licences

SHORT = [(name, text) for name, texts in NOTICES.items() for text in texts if len(text.split()) <= SHORT_WORDS]


def pairs(text):
    words = re.sub(r"[^a-zé]+", " ", text.lower()).split()
    return [*zip(words, words[1:])]


KNOWN = [(name, set(pairs(text))) for name, text in SHORT]


def plain_search(text):
    """Licence and similarity of the stretches to take, in order."""
    own, found, taken = pairs(text or ""), [], []
    for a in range(len(own)):
        for b in range(a, len(own)):
            part = set(own[a:b + 1])
            for rank, (name, known) in enumerate(KNOWN):
                both, common = len(part) + len(known), 2 * len(part & known)
                if common >= 0.8 * both - 1e-9 and b - a < len(known) * 1.5 + 1e-9:
                    found.append((-round(common - 0.8 * both, 6), rank, a, b, name, common / both))
    for x in sorted(found):
        if all(x[3] + 1 < y[2] or y[3] + 1 < x[2] for y in taken):
            taken.append(x)
    return sorted((x[4], round(x[5], 9)) for x in taken)


def test_matches_plain_comparison(spark):
    rng = random.Random(4)
    texts = [None, "", "x", "Licensed under CC BY-NC 4.0.", "All rights reserved"]
    for _ in range(300):
        words = rng.choice(SHORT)[1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["other", "the", "license", "public"])
        texts.append("Some prose here. " + " ".join(words) + rng.choice([". More", "\nmore text", "", " é"]))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3])], "doc_id long, text string")
    got = sorted((r.doc_id, r.licence, round(r.similarity, 9)) for r in find_licences(docs).where("doc_id IS NOT NULL").collect())
    assert got == [(i, *f) for i, t in enumerate(texts) for f in plain_search(t)]
    assert find_licences(docs.where("doc_id IS NULL")).count() == 1
    assert find_licences(docs.limit(0)).count() == 0


def test_finds_notices_inside_and_across_lines(spark):
    texts = {
        "Licensed under the MIT License": ("MIT", 0, "Licensed under the MIT License"),
        "Hello. This project is licensed under the MIT License, see there.": ("MIT", 1, "licensed under the MIT License, "),
        "# One.\n# This work is licensed under\n# the GNU Lesser General\n# Public License, version 3.": (
            "LGPL", 1, "This work is licensed under\n# the GNU Lesser General\n# Public License, version 3."),
        "This project is licensed under the terms of the house.": None, "SPDX-License-Identifier: Foo": None, "Licensed under the sea": None}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.segment, r.notice.strip()) for r in find_licences(docs).collect()}
    assert got == {i: (x[0], x[1], x[2].strip()) for i, x in enumerate(texts.values()) if x}


def test_finds_licence_texts(spark):
    texts = [(name, text) for name in NOTICES for text in NOTICES[name] if text not in WORDINGS[name]]
    assert {"MIT", "BSD", "GPL", "Apache"} <= {name for name, _ in texts}
    rewrapped = [(name, "Some prose. \n" + "\n * ".join(re.findall(r"\S+(?:\s+\S+){0,6}", text.replace("any", "each", 2))) + "\nMore prose.") for name, text in texts]
    docs = spark.createDataFrame(rewrapped, "doc_id string, text string")
    got = sorted((r.doc_id, r.licence) for r in find_licences(docs).where("length(notice) > 300").collect())
    assert got == sorted((name, name) for name, _ in texts)


def test_finds_shortened_licence_texts_among_other_text(spark):
    names = ("MIT", "ISC", "BSD")
    long = [(name, text.split()) for name in names for text in NOTICES[name] if len(text.split()) > 100]
    cuts = lambda w: [w[len(w) // 4:], w[:-len(w) // 4], w[:3 * len(w) // 8] + w[5 * len(w) // 8:], w[:len(w) // 3] + w[len(w) // 2:]]
    texts = [(name, "Quite another story about boats. " * 30 + " ".join(cut) + " And the story goes on here." * 30) for name, words in long for cut in cuts(words)]
    got = find_licences(spark.createDataFrame([(f"{i} {name}", t) for i, (name, t) in enumerate(texts)], "doc_id string, text string"))
    found = {r.doc_id for r in got.where("length(notice) > 300").collect() if r.licence == r.doc_id.split()[1]}
    assert found == {f"{i} {name}" for i, (name, _) in enumerate(texts)} and len(found) >= 12
