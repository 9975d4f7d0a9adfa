"""Role repair against a search over all repairs.  The chats are made up."""

import itertools
import random
from collections import defaultdict

import pytest

from ledgerloom.llm import chat

TRIPLES = {"system": {"user"}, "user": {"assistant"}, "assistant": {"user"}, None: {"system", "user"}}


def cheapest(roles, last=None, i=0):
    """Least cost by trying every choice for every turn."""
    if i == len(roles):
        return 0 if last in ("user", "assistant") else 999
    best = 999
    for new in chat.ROLES:
        named = 0 if roles[i] == new else chat.RELABEL if roles[i] else chat.NAME
        if new in TRIPLES[last]:
            best = min(best, named + cheapest(roles, new, i + 1))
        if new == last:
            best = min(best, named + chat.MERGE + cheapest(roles, new, i + 1))
        for middle in chat.ROLES:
            if middle in TRIPLES[last] and new in TRIPLES[middle]:
                best = min(best, named + chat.INSERT + cheapest(roles, new, i + 1))
    return best


def cost_of(rows):
    total = 0
    for r in rows:
        known = r.role in chat.ROLES
        total += (r.role != r.repaired_role) * (chat.RELABEL if known else chat.NAME)
        total += chat.MERGE * (r.action == "merge") + chat.INSERT * (r.inserted is not None)
    return total


def check(rows, turns):
    rows = sorted(rows, key=lambda r: r.turn)
    assert cost_of(rows) == cheapest([t[1] if t[1] in chat.ROLES else None for t in turns])
    text = "".join(r.rendered for r in rows)
    parts = [p.split("|>\n", 1) for p in text.removeprefix("<|").removesuffix("<|end|>\n").split("<|end|>\n<|")]
    said = [role for role, _ in parts]
    assert all(b in TRIPLES[a] for a, b in zip([None, *said], said)) and said[-1] != "system"
    assert "\n".join(body for _, body in parts if body) == "\n".join(t[2] for t in turns)


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_repairs_are_legal_whole_and_cheapest(spark, partitions):
    rng = random.Random(7)
    talks = {i: [(t, rng.choice([*chat.ROLES, "user", "assistant", None, "narrator"]), f"{i}-{t}") for t in range(rng.randrange(1, 8))] for i in range(150)}
    rows = [(i, *t) for i, ts in talks.items() for t in ts]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = defaultdict(list)
        for r in chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
            found[r.conv_id].append(r)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        check(found[i], turns)


def test_conversation_over_many_partitions(spark):
    rng = random.Random(9)
    roles = [rng.choice(["user", "assistant", "assistant", "system"]) for _ in range(400)]
    df = spark.createDataFrame([(1, t, r, f"text {t}") for t, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = sorted(chat.repair_conversations(df).collect(), key=lambda r: r.turn)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.place for r in rows}) < len(rows)  # several partitions
    whole = chat.repair(tuple(chat.ROLES.index(r) + 1 for r in roles))
    matrix = lambda steps: sum(int(chat._TURNS[chat.ROLES.index(r) + 1][0][a, s]) for r, (a, s) in zip(roles, steps))
    states = [s for s, _ in whole]
    assert cost_of(rows) == matrix(zip([0, *states], states))
    assert "".join(r.rendered for r in rows).count("<|end|>") == "".join(r.rendered for r in rows).count("<|user|>") + \
        "".join(r.rendered for r in rows).count("<|assistant|>") + "".join(r.rendered for r in rows).count("<|system|>")


def test_odd_rows(spark):
    rows = [(None, 0, "USER ", "a<|end|>"), (None, None, None, None), (1, 0, "system", "only"), (2, 0, "Human", "x"), (2, 0, "Human", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(((r.conv_id, r.repaired_role, r.action) for r in chat.repair_conversations(df).collect()), key=repr)
    assert got == sorted([(None, "system", "relabel"), (None, "user", "keep"), (1, "user", "relabel"), (2, "user", "keep"), (2, "user", "merge")], key=repr)
    assert chat.repair_conversations(df.limit(0)).count() == 0


def test_costs_of_short_chats():
    assert all(len(chat.repair(r)) == len(r) for n in range(4) for r in itertools.product(range(4), repeat=n))
