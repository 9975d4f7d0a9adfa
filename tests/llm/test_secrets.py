"""Secret scans against Python's regular expressions.  All credentials here
are made up for the tests."""

import random
import re

from ledgerloom.llm.secrets import mask_secrets, scan_secrets

ACCESS = "AKIA" + "QWERTYUIOP123456"
KEY40 = "abcdEFGH1234" * 3 + "wxYZ"
PLAIN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": (2, 8), "access": (0, 16), "hex": (0, 32)}


def plain_spans(text):
    return sorted((m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in p.finditer(text or "")
                  if len(m[LEAST[k][0]]) >= LEAST[k][1])


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs).collect()}


def test_base_spans_match_plain_search(spark):
    rng = random.Random(1)
    pieces = ["password", "token=", "secret: ", "API_KEY = \"", "apikey", "= ", "abcdefgh12", "x", " ", "\n", "é😀", ACCESS, "AKIA12",
              "0123456789abcdef" * 2, "deadbeef", "'", "word word"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(300)]
    texts += [None, "", "token=secret: abcdefghij", "a" * 20000, "token=abcdefgh1 " * 2000]
    got = spans_of(spark, texts)
    assert {i: [s for s in v if s[3] in PLAIN] for i, v in got.items()} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_weak_parts_count_only_together(spark):
    url = "https://db.example.org/x"
    got = spans_of(spark, [f"{KEY40}", f"{ACCESS} and {KEY40}", f"{ACCESS} {'word ' * 80}{KEY40}", url, f"{url} {ACCESS}\n{KEY40}",
                           f"see {url} {KEY40}"])
    assert [[s[3] for s in got[i]] for i in range(6)] == [[], ["access", "key"], ["access"], [], ["endpoint", "access", "key"], []]


def test_linking_matches_a_comparison_of_all_parts(spark):
    rng = random.Random(9)
    parts = {"access": ACCESS, "account": "user_id: someone1", "key": KEY40, "endpoint": "https://db.example.org/x", "assign": "token=abcdefgh12"}
    role = {"access": "id", "account": "id", "key": "secret", "assign": "secret", "endpoint": "endpoint"}
    texts, want = [], []
    for _ in range(250):
        text, placed = "", []
        for kind in rng.choices(list(parts), k=rng.randrange(6)):
            text += "some words " * rng.choice([0, 1, 20, 23, 40])
            placed.append((len(text), len(text) + len(parts[kind]), kind))
            text += parts[kind] + " ; "
        near = lambda p, r: any(role[q[2]] == r and q != p and max(p[0], q[0]) - min(p[1], q[1]) <= 250 for q in placed)
        needs = {"id": ["secret"], "secret": ["id"], "endpoint": ["id", "secret"]}
        texts.append(text)
        want.append([p for p in placed if p[2] in PLAIN or all(near(p, r) for r in needs[role[p[2]]])])
    got = spans_of(spark, texts)
    assert [[(s[0], s[2], s[3]) for s in got[i]] for i in range(len(texts))] == want


def test_masking(spark):
    rows = [(1, f"é {ACCESS}, done", 9, "k"), (2, None, None, "k"), (3, "clean", 5, None), (None, "token=AKIA" + "A" * 20 + "! x", 1, ""), (3, "clean", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = sorted(map(tuple, mask_secrets(docs.drop("spans")).collect()), key=repr)
    assert got == sorted([(1, "é [removed], done", 17), (2, None, None), (3, "clean", 5), (3, "clean", 5), (None, "[removed]! x", 12)], key=repr)
    assert scan_secrets(docs.limit(0)).count() == 0
