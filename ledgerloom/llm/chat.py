"""Chat formatting with minimum-cost repair of roles.

A conversation is legal if an optional system turn is followed by user and
assistant turns in alternation, the user first.  Others are repaired: a turn
may be merged into the one before it, get another role, or have an empty turn
of the missing role put before it.  Each has a cost (``MERGE``, ``RELABEL``,
``INSERT``), and dynamic programming over the automaton of legal turns finds
the cheapest repair.

One turn is a matrix of costs between states, and the matrices of consecutive
turns combine by adding and taking the minimum.  So a conversation may lie in
several partitions: turns are sorted over the whole cluster, each partition
reports one matrix for its first and one for its last conversation, from
these follow the states at the partition's edges, and then every partition
repairs its turns on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

ROLES = ("system", "user", "assistant")
#: Other names in use for the roles.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
#: States are "nothing yet" and the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
MERGE, RELABEL, INSERT = 1, 2, 3
#: Giving a role to a turn that has none, or an unknown one.
NAME = 1
_NEVER = 1 << 40


def _turn_costs(role: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost and action of a turn between each two states.  The action is the
    state of the empty turn put before it (0 for none), or -1 for a merge.
    ``role`` 0 is unknown."""
    costs, actions = np.full((4, 4), _NEVER), np.zeros((4, 4), np.int64)
    for a in range(4):
        for b in (SYSTEM, USER, ASSISTANT):
            named = 0 if role == b else RELABEL if role else NAME
            ways = [(named, 0)] if (a, b) in LEGAL else []
            ways += [(named + MERGE, -1)] if a == b else []
            ways += [(named + INSERT, i) for i in (SYSTEM, USER, ASSISTANT) if (a, i) in LEGAL and (i, b) in LEGAL]
            if ways:
                costs[a, b], actions[a, b] = min(ways)
    return costs, actions


_TURNS = [_turn_costs(role) for role in range(4)]
_NOTHING = np.where(np.eye(4, dtype=bool), 0, _NEVER)
#: A conversation ends with a user or an assistant.
_LAST = np.array([_NEVER, _NEVER, 0, 0])


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Costs of two stretches of turns, one after the other."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), _NEVER)


def _matrix(roles: np.ndarray) -> np.ndarray:
    total = _NOTHING
    for role in roles:
        total = _then(total, _TURNS[role][0])
    return total


@lru_cache(maxsize=10_000)
def repair(roles: tuple[int, ...], enter: int = START, leave: int | None = None) -> tuple[tuple[int, int], ...]:
    """The cheapest (state, action) of each turn, from state ``enter`` to
    state ``leave``, by default any state in which a conversation may end."""
    costs = np.full(4, _NEVER)
    costs[enter] = 0
    came = []
    for role in roles:
        ways = costs[:, None] + _TURNS[role][0]
        came.append(ways.argmin(axis=0))
        costs = np.minimum(ways.min(axis=0), _NEVER)
    state = int((costs + _LAST).argmin()) if leave is None else leave
    out = []
    for role, before in zip(reversed(roles), reversed(came)):
        last, state = state, int(before[state])
        out.append((last, int(_TURNS[role][1][state, last])))
    return tuple(reversed(out))


def edge_states(ends: list[tuple[int, int, str | None, list[int]]]) -> tuple[dict[int, int], dict[int, int]]:
    """States in which conversations cross from one partition to the next.

    ``ends`` has (partition, 0 or 1, conversation, matrix) for the first and,
    if it is another, the last conversation of each partition.  Returns the
    state in which a partition's first conversation enters, and that in which
    its last one leaves, where they cross."""
    enter: dict[int, int] = {}
    leave: dict[int, int] = {}
    for _, group in groupby(sorted(ends, key=lambda e: e[:2]), key=lambda e: e[2]):
        parts = [(part, np.array(costs).reshape(4, 4)) for part, _, _, costs in group]
        rest = [_LAST]  # the least cost from each state to the end, last partition first
        for _, costs in reversed(parts[1:]):
            rest.append((costs + rest[-1]).min(axis=1))
        state = START
        for (part, costs), after, (following, _) in zip(parts, reversed(rest), parts[1:]):
            state = int((costs[state] + after).argmin())
            leave[part] = enter[following] = state
    return enter, leave


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """The conversations of a partition, each whole, and whether it is the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column("name").to_pylist()
        start = 0
        for i, name in enumerate(names):
            before = names[i - 1] if i else held[-1].column("name")[0].as_py() if held else name
            if name != before:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held), False
                held, start = [], i
        if len(names) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held), True


def _piece(text: str | None, state: int, action: int, first: bool, last: bool) -> str:
    """A turn's part of the rendered conversation."""
    text = (text or "").replace("<|", "< |")
    if action < 0:
        out = f"\n{text}"
    else:
        out = ("" if first else _END) + (_begin(action) + _END if action else "") + _begin(state) + text
    return out + _END * last


def _begin(state: int) -> str:
    return f"<|{ROLES[state - 1]}|>\n"


_END = "<|end|>\n"


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per row of ``turns``: id, turn, role, ``place`` (order of the
    turn in its partition), ``repaired_role``, ``action`` (keep, relabel or
    merge), ``inserted`` (role of an empty turn put before it, or NULL) and
    ``rendered``.  The rendered turns of a conversation, in order of turn and
    ``place``, make up its text; marks inside texts are broken up.

    Turns are ordered by number, NULL first, then by role and text, so
    repeated rows are repeated turns, which get merged.  Role names ignore
    case; unknown and NULL roles get a role.  NULL texts are empty.  Turns
    with a NULL id are one conversation.  Other columns are not read."""
    checkpoint_root(turns.sparkSession)
    name = F.lower(F.trim(role_column))
    for alias, role in ALIASES.items():
        name = F.when(F.lower(F.trim(role_column)) == alias, F.lit(role)).otherwise(name)
    number = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLES]), name), F.lit(0)).cast("int")
    source = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                          F.col(text_column).cast("string").alias("text"), F.col(id_column).cast("string").alias("name"), number.alias("state"))
    order = ["id", "turn", "state", F.xxhash64("text")]
    # A checkpoint keeps the partitions as they are for both passes.
    laid = source.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), []
        for talk, last in _conversations(batches):
            if last or not found:
                found.append((part, int(bool(found)), talk["name"][0].as_py(), _matrix(talk["state"].to_numpy()).ravel().tolist()))
        if found:
            yield pa.RecordBatch.from_pydict({k: pa.array(v, t) for k, v, t in zip(
                ("part", "place", "name", "costs"), zip(*found), (pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int64())))})

    # Two small rows per partition, however many turns there are.
    found = laid.select("name", "state").mapInArrow(ends, "part int, place int, name string, costs array<bigint>").collect()
    enter, leave = edge_states([tuple(r) for r in found])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        tables: list[pa.Table] = []

        def done() -> pa.RecordBatch:
            table = pa.concat_tables(tables).select(["id", "turn", "role"]).combine_chunks().to_batches()[0]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()))]
            return pa.RecordBatch.from_arrays([*table.columns, *columns], ["id", "turn", "role", *_ADDED])

        for talk, last in _conversations(batches):
            begins = enter.get(part, START) if not place else START
            stops = leave.get(part) if last else None
            states = talk["state"].to_pylist()
            steps = repair(tuple(states), begins, stops)
            for i, (text, role, (state, action)) in enumerate(zip(talk["text"], states, steps)):
                what = "merge" if action < 0 else "keep" if role == state else "relabel"
                rows.append((place, ROLES[state - 1], what, ROLES[action - 1] if action > 0 else None,
                             _piece(text.as_py(), state, action, begins == START and not i, stops is None and i == len(steps) - 1)))
                place += 1
            tables.append(talk)
            if len(rows) >= 2000:
                yield done()
                rows, tables = [], []
        if rows:
            yield done()

    kinds = {f: laid.schema[f].dataType.simpleString() for f in ("id", "turn", "role")}
    out = laid.mapInArrow(render, ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", place bigint, repaired_role string, action string, "
                                  "inserted string, rendered string")
    return out.toDF(id_column, turn_column, role_column, *_ADDED)


_ADDED = ("place", "repaired_role", "action", "inserted", "rendered")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All turns of ``conversations``, repaired and rendered."""
    return repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
