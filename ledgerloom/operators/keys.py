"""Surrogate keys, unknown members and natural-key look-ups.

Surrogate-key rule: members get keys 1..n, dense, in ascending binary order
of the natural key with NULL natural keys last, and every dimension carries
one unknown row with key -1.  Keys are therefore repeatable from run to run,
whatever the partitioning.

The ranking is distributed: members are range-partitioned on the natural key
and sorted within partitions, that layout is checkpointed once to the shared
checkpoint folder (so the sampled range bounds cannot change between the two
passes below, even after an executor is lost), each row takes its position
inside its partition, and per-partition offsets -- one number per partition,
computed from the partition row counts -- turn positions into global ranks.  No step sorts all
members in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

UNKNOWN_KEY = -1
UNKNOWN_CODE = "UNKNOWN"


def dense_rank_keys(members: DataFrame, order: Sequence[str], key_name: str, repeated: bool = False) -> DataFrame:
    """Adds ``key_name`` = 1..n over distinct ``members``, ascending on
    ``order`` (binary order, NULLs last).  ``members`` must be unique on
    ``order``, except that with ``repeated`` whole rows may occur again and are
    dropped after the shuffle by ranges.  Where most rows are distinct, this
    saves a shuffle."""
    spark = members.sparkSession
    checkpoint_root(spark)
    sort_cols = [F.col(c).asc_nulls_last() for c in order]
    laid_out = members.repartitionByRange(*sort_cols)
    if repeated:
        laid_out = laid_out.distinct()
    laid_out = laid_out.sortWithinPartitions(*sort_cols)
    laid_out = laid_out.checkpoint(eager=True)
    # Rows per partition: one small row per partition, bounded by the
    # partition count rather than the data, so it may come to the driver.
    counts = dict(
        laid_out.groupBy(F.spark_partition_id().alias("p")).count().select("p", "count").collect()
    )
    offsets, running = [], 0
    for part in range(laid_out.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(part, 0)
    part = F.spark_partition_id()
    local_position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), part + 1)
    return laid_out.select(
        *[F.col(c) for c in members.columns],
        (offset + local_position + F.lit(1)).cast("long").alias(key_name),
    )


def with_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Appends the unknown row.  ``values`` gives its non-NULL columns; every
    other column is NULL of the dimension's type."""
    one_row = dim.sparkSession.range(1)
    unknown = one_row.select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields
    ])
    return dim.unionByName(unknown)


def lookup_key(df: DataFrame, dim: DataFrame | None, on: Mapping[str, str], dim_key: str,
               alias: str | None = None, unmatched: str = "unknown") -> DataFrame:
    """Lookup rule: maps natural-key columns of ``df`` (keys of ``on``) to the
    surrogate key ``dim_key`` of the dimension row whose columns (values of
    ``on``) are equal.  NULL or unmatched natural keys give -1, or NULL with
    ``unmatched="null"`` (for a model whose dimensions carry no unknown
    rows).  The row count of ``df`` is unchanged because dimension members
    are unique.  Without a dimension the key is NULL and nothing is looked up,
    for jobs that do not read it."""
    out = alias or dim_key
    if dim is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    tmp = {f: f"_lk_{out}_{i}" for i, f in enumerate(on)}
    side = dim.filter(F.col(dim_key) != UNKNOWN_KEY).select(
        *[F.col(d).alias(tmp[f]) for f, d in on.items()],
        F.col(dim_key).alias(f"_lk_{out}_key"),
    )
    cond = [df[f] == side[tmp[f]] for f in on]
    joined = df.join(side, on=cond, how="left")
    key = F.col(f"_lk_{out}_key")
    if unmatched != "null":
        key = F.coalesce(key, F.lit(UNKNOWN_KEY))
    return joined.select(*[df[c] for c in df.columns], key.cast("long").alias(out))


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` with every part non-NULL."""
    return df.select(*columns).dropna(how="any").distinct()


def unknown_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNKNOWN_KEY)).cast("long")
