"""Latest-load deduplication and surrogate keys, checked against
brute-force Python versions and for independence from partitioning."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import pad_material
from ledgerloom.operators.dedupe import _key_hash, latest_rows, latest_version, latest_where_repeated, merged_latest, repeated_keys
from ledgerloom.operators.keys import dense_rank_keys, lookup_key, with_unknown_member

T0 = dt.datetime(2024, 1, 1, 2, 0)


def _brute_latest(rows):
    """One row per padded key: latest ts, then smallest raw values, NULLs last.
    Rows carry the padded key."""
    best = {}
    for r in rows:
        key = None if r[0] is None else r[0].strip().rjust(18, "0")[:18]
        rank = (-r[2].timestamp(), [(v is None, v or "") for v in r[:2]])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, *r[1:]))
    return sorted((v[1] for v in best.values()), key=repr)


def test_later_load_wins_and_key_spellings_collapse(spark):
    rows = [("7", "5", T0), ("007", "9", T0 + dt.timedelta(hours=1)), ("8", "1", T0), ("8", None, T0),
            (None, "a", T0), (None, "b", T0), ("8", "0", T0 - dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "matnr string, qty string, ingestion_ts timestamp")
    got = latest_version(df, {"matnr": pad_material("matnr")}).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_latest(rows)
    assert len(got) == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "01", " 1", "2", None, "3 "]),
                          st.sampled_from(["a", "b", None, "B"]),
                          st.integers(0, 3)), min_size=1, max_size=25))
def test_latest_version_matches_brute_force(spark, data):
    rows = [(k, v, T0 + dt.timedelta(hours=h)) for k, v, h in data]
    df = spark.createDataFrame(rows, "matnr string, qty string, ingestion_ts timestamp").repartition(3)
    got = latest_version(df, {"matnr": pad_material("matnr")}).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_latest(rows)


def test_copies_of_one_key_reduce_to_one_row(spark):
    # A third of the rows are copies of one key; the result keeps one of them.
    rows = [("HOT", "1", T0)] * 300 + [(f"K{i}", "1", T0) for i in range(600)]
    df = spark.createDataFrame(rows, "matnr string, qty string, ingestion_ts timestamp").repartition(8)
    assert latest_version(df, {"matnr": F.col("matnr")}).count() == 601


def test_rows_without_rivals_are_not_shuffled(spark):
    rows = [(f"{i}", "1", T0) for i in range(400)] + [(None, "b", T0), (None, "a", T0)]
    rows += [(f" {i}", "2", T0 + dt.timedelta(hours=1)) for i in range(0, 400, 100)]
    schema, keys = "matnr string, qty string, ingestion_ts timestamp", {"matnr": pad_material("matnr")}
    df = spark.createDataFrame(rows, schema).repartition(5).localCheckpoint()
    home = {r[0]: r[1] for r in df.select("matnr", F.spark_partition_id()).collect()}
    as_extracted = latest_rows(df, keys)
    merged = merged_latest(df.where("qty = '1'"), df.where("qty <> '1'"), keys)
    for got in (as_extracted, merged):
        places = {r[0]: r[1] for r in got.select("matnr", F.spark_partition_id()).collect()}
        assert all(places[str(i)] == home[str(i)] for i in range(400) if i % 100)
        assert sorted(map(tuple, latest_version(got, keys).collect()), key=repr) == _brute_latest(rows)
        assert got.count() == 401
    assert sorted(map(tuple, latest_where_repeated(df, keys).collect()), key=repr) == _brute_latest(rows)


def test_dense_keys_follow_natural_order_with_nulls_last(spark):
    values = [f"M{random.Random(i).randint(0, 10**6):07d}" for i in range(500)] + [None, "a", "B", "ä"]
    values = sorted(set(values), key=lambda v: (v is None, (v or "").encode()))
    df = spark.createDataFrame([(v,) for v in reversed(values)], "code string").repartition(7)
    got = {r.code: r.k for r in dense_rank_keys(df, ["code"], "k").collect()}
    assert got == {v: i + 1 for i, v in enumerate(values)}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    pairs = [(f"P{i % 13}", f"S{i % 7}") for i in range(91)]
    df = spark.createDataFrame(pairs, "a string, b string").distinct()
    one = {(r.a, r.b): r.k for r in dense_rank_keys(df.coalesce(1), ["a", "b"], "k").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        many = {(r.a, r.b): r.k for r in dense_rank_keys(df.repartition(5), ["a", "b"], "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    repeated = spark.createDataFrame(pairs * 3, "a string, b string").repartition(5)
    assert {(r.a, r.b): r.k for r in dense_rank_keys(repeated, ["a", "b"], "k", repeated=True).collect()} == one
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_lookup_keeps_rows_and_maps_unmatched_to_unknown(spark):
    dim = with_unknown_member(
        spark.createDataFrame([(1, "A"), (2, "B")], "k bigint, code string"), {"k": -1, "code": "UNKNOWN"})
    facts = spark.createDataFrame([("A",), ("C",), (None,), ("A",), ("UNKNOWN",)], "code string")
    got = sorted((r.code or "", r.k) for r in lookup_key(facts, dim, {"code": "code"}, "k").collect())
    assert got == [("", -1), ("A", 1), ("A", 1), ("C", -1), ("UNKNOWN", -1)]


def test_empty_members_give_only_the_unknown_row(spark):
    from ledgerloom.plans.dimensions import dim_customer
    empty = spark.createDataFrame([], "market string")
    assert dense_rank_keys(empty, ["market"], "k").count() == 0
    rows = dim_customer(empty).collect()
    assert [(r.customer_key, r.customer_id) for r in rows] == [(-1, "UNKNOWN")]


def test_keys_are_compared_by_short_hashes(spark):
    df = spark.createDataFrame([("1", T0), ("01", T0), ("2", T0)], "matnr string, ingestion_ts timestamp")
    keys = {"matnr": pad_material("matnr")}
    assert df.select(_key_hash(keys)).dtypes == [("_hash", "int")]
    assert repeated_keys(df, keys).count() == 1
