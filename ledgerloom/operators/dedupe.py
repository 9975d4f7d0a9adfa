"""Latest-load deduplication.

Extracts are reloaded nightly and corrected in later loads, so one business
key can arrive many times.  The latest-load rule keeps, per cleaned key, the
row with the greatest ``ingestion_ts``; rows tied there are ordered by their
raw columns in table order (binary string order, NULLs last) and the smallest
wins.  NULL key parts count as one key value.

The rule is an aggregation, not a window: ``min`` over a struct whose fields
encode the ordering is computed partially on the map side, so a key holding a
large share of the rows (or a large group of exact copies) is reduced before
the shuffle instead of being sorted in one task.

Stored tables hold every key, most of which were loaded only once.  For them
``latest_where_repeated`` and ``latest_rows`` first count hashed keys, and
then shuffle only rows that have a rival; the others stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_TS = "ingestion_ts"

# Bits that mark hashed keys, as words of 64.  With more repeated keys than
# bits, more rows are shuffled than need be; the result is the same.
_MARK_WORDS = 1 << 20


def latest_version(df: DataFrame, keys: Mapping[str, Column],
                   raw_columns: Sequence[str] | None = None,
                   ts_column: str = LOAD_TS) -> DataFrame:
    """One raw row per cleaned key, chosen by the latest-load rule.

    ``keys`` maps names to the cleaned key expressions over the raw columns.
    ``raw_columns`` are the columns used for ties and returned, by default all
    columns but the load timestamp, in table order.  The result holds the
    winning row's raw columns and its load timestamp, but each key under its
    name as cleaned, in place of a raw column of that name.  Filters on keys
    thus reach the rows before the shuffle.
    """
    key_names = {name: f"_key{i}" for i, name in enumerate(keys)}
    best, columns = _picked(df, dict(zip(key_names.values(), keys.values())), raw_columns, ts_column)
    columns |= {name: F.col(key) for name, key in key_names.items()}
    return best.select(*[value.alias(name) for name, value in columns.items()])


def _picked(df: DataFrame, keys: Mapping[str, Column], raw_columns: Sequence[str] | None,
            ts_column: str) -> tuple[DataFrame, dict[str, Column]]:
    """The winning row of each key as a struct, and the raw columns in it."""
    if raw_columns is None:
        raw_columns = [c for c in df.columns if c != ts_column]
    # A row without a load time loses to every dated one.
    order_fields = [F.coalesce(-F.unix_micros(F.col(ts_column)), F.lit((1 << 63) - 1)).alias("t")]
    for i, name in enumerate(raw_columns):
        order_fields.append(F.col(name).isNull().alias(f"n{i}"))
        order_fields.append(F.col(name).alias(f"v{i}"))
    order_fields.append(F.col(ts_column).alias("ts"))
    keyed = df.select(*[expr.alias(name) for name, expr in keys.items()], F.struct(*order_fields).alias("_pick"))
    best = keyed.groupBy(*keys).agg(F.min("_pick").alias("_pick"))
    columns = {name: F.col(f"_pick.v{i}") for i, name in enumerate(raw_columns)}
    return best, columns | {ts_column: F.col("_pick.ts")}


def _key_hash(keys: Mapping[str, Column]) -> Column:
    # 32 bits are enough to find rivals, and half as much to shuffle as 64.
    return F.hash(*keys.values()).alias("_hash")


def _word() -> Column:
    return F.shiftrightunsigned("_hash", 6).bitwiseAND(F.lit(_MARK_WORDS - 1))


def _marks(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(_word().alias("_word")).agg(F.expr("bit_or(shiftleft(1L, _hash & 63))").alias("_bits"))


def repeated_keys(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Marks of the hashed keys that occur more than once: 16 MB at most."""
    return _marks(df.select(_key_hash(keys)).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def _parted(df: DataFrame, keys: Mapping[str, Column], marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key is not marked, and all others.  The
    second may hold a few of the first kind, whose hashed keys fall on the same
    bit."""
    marked = (_word() == F.col("_word")) & F.expr("getbit(_bits, _hash & 63) = 1")
    hashed = df.select("*", _key_hash(keys))
    return tuple(hashed.join(F.broadcast(marks), marked, how).drop("_hash") for how in ("left_anti", "left_semi"))


def latest_where_repeated(df: DataFrame, keys: Mapping[str, Column], marks: DataFrame | None = None) -> DataFrame:
    """``latest_version`` for whole tables: only rows whose key occurs again
    are shuffled.  ``marks`` are the table's ``repeated_keys``, if at hand."""
    once, repeated = _parted(df, keys, repeated_keys(df, keys) if marks is None else marks)
    picked = latest_version(repeated, keys)
    return with_clean_keys(once, keys).select(*picked.columns).unionByName(picked)


def latest_rows(df: DataFrame, keys: Mapping[str, Column], ts_column: str = LOAD_TS) -> DataFrame:
    """The rows that the latest-load rule picks, as they were extracted.
    Applied again to its own results and newer rows, in any order, it gives
    what it would have given for all rows at once."""
    once, repeated = _parted(df, keys, repeated_keys(df, keys))
    best, columns = _picked(repeated, {f"_key{i}": expr for i, expr in enumerate(keys.values())}, None, ts_column)
    return once.unionByName(best.select(*[columns[name].alias(name) for name in df.columns]))


def with_clean_keys(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Like ``latest_version`` for rows of which every key has only one."""
    return df.withColumns(dict(keys))


def merged_latest(stored: DataFrame, new: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """``latest_rows`` of both tables, where ``stored`` has one row per key.
    Stored rows whose keys do not occur in ``new`` are neither compared nor
    shuffled."""
    untouched, again = _parted(stored, keys, _marks(new.select(_key_hash(keys))))
    return untouched.unionByName(latest_rows(again.unionByName(new), keys))
