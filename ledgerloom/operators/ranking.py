"""Ranks with running totals over a whole table, without one task that holds
all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def ranked_with_totals(rows: DataFrame, order: Sequence[Column], value: str, rank_name: str, before_name: str) -> DataFrame:
    """Adds each row's rank (1, 2, 3, ...) and the sum of ``value`` over the
    rows ranked before it.  ``order`` must tell all rows apart.

    Rows are dealt to partitions by ranges of the order, and that layout is
    checkpointed once.  Ranks and sums are taken inside each partition; the rows
    and sums of the partitions before it are added.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    # One row per partition is ordered here.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("_part").alias("_of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows"),
                          F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_sum"))
    inside = Window.partitionBy("_part").orderBy(*order)
    own_sum = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumns({"_n": F.row_number().over(inside), "_before": own_sum}).join(offsets, F.col("_part") == F.col("_of"))
    return placed.select(*rows.columns, (F.col("_rows") + F.col("_n")).cast("bigint").alias(rank_name),
                         (F.col("_sum") + F.col("_before")).cast(rows.schema[value].dataType).alias(before_name))
