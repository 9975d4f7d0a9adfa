"""Data-quality checks.  Each returns a DataFrame of findings, so that the
results can be stored and asserted on instead of printed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import UNKNOWN_KEY

TOTAL = "decimal(38,4)"

# Required keys per fact for the null-key check.
NULL_KEY_CHECKS = {
    "fact_demand_actual": ("product_key", "customer_key"),
    "fact_purchase_order": ("product_key", "supplier_key", "location_key"),
    "fact_batch_release_extern": ("product_key", "location_key", "batch_key"),
}
# Grain of the facts whose duplicate key groups are counted.
GRAIN_CHECKS = {
    "fact_demand_actual": ("date_key", "product_key", "customer_key"),
    "fact_batch_release_extern": ("date_key", "product_key", "location_key", "batch_key"),
}
# Measures that must not be negative.
NEGATIVE_CHECKS = (("fact_demand_actual", "actual_quantity"), ("fact_inventory", "total_stock_qty"))


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table; one aggregation per table, run as one job."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def check_null_keys(facts: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]] = NULL_KEY_CHECKS) -> DataFrame:
    """Rows whose required keys are NULL or unknown (-1), per fact."""
    frames = []
    for name, keys in checks.items():
        bad = None
        for k in keys:
            cond = F.col(k).isNull() | (F.col(k) == UNKNOWN_KEY)
            bad = cond if bad is None else bad | cond
        frames.append(facts[name].agg(
            F.count_if(bad).alias("bad_rows"), F.count(F.lit(1)).alias("total_rows"),
        ).select(F.lit(name).alias("fact_name"), F.lit(",".join(keys)).alias("checked_keys"), "bad_rows", "total_rows"))
    return _union_all(frames)


def check_duplicate_grain(facts: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]] = GRAIN_CHECKS) -> DataFrame:
    """Key groups holding more than one row (a key three times is one
    group), and the rows in them.  Counting is partial per key, so a hot key
    costs one row per map task."""
    frames = []
    for name, keys in checks.items():
        groups = facts[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        frames.append(groups.agg(
            F.count(F.lit(1)).alias("duplicate_groups"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_in_duplicates"),
        ).select(F.lit(name).alias("fact_name"), "duplicate_groups", "rows_in_duplicates"))
    return _union_all(frames)


def check_negative_measures(facts: Mapping[str, DataFrame], checks: Sequence[tuple[str, str]] = NEGATIVE_CHECKS) -> DataFrame:
    """Rows whose measure is below 0, per (fact, measure)."""
    return _union_all([
        facts[name].agg(F.count_if(F.col(measure) < 0).alias("negative_rows")).select(
            F.lit(name).alias("fact_name"), F.lit(measure).alias("measure"), "negative_rows")
        for name, measure in checks
    ])


def check_orphan_keys(fact: DataFrame, dim: DataFrame, key: str = "date_key") -> DataFrame:
    """Fact rows whose key has no row in the dimension, and all fact rows.
    The dimension's keys are unique, so the left join keeps the fact's row
    count; unmatched rows are the orphans (an anti-join counted in the same
    pass)."""
    known = dim.select(key).withColumn("_known", F.lit(True))
    return fact.select(key).join(known, key, "left").agg(
        F.count_if(F.col("_known").isNull()).alias("orphan_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def control_totals(fact_demand_actual: DataFrame) -> DataFrame:
    """Total quantity, total revenue and rows of the actuals fact."""
    return fact_demand_actual.agg(
        F.coalesce(F.sum("actual_quantity"), F.lit(0)).cast(TOTAL).alias("total_qty"),
        F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("row_count"),
    )


def quality_findings(null_keys: DataFrame, duplicate_grain: DataFrame, negative: DataFrame,
                     orphan: DataFrame, totals: DataFrame) -> DataFrame:
    """All checks as one result table (check, table, measure, value)."""
    def v(c: str):
        return F.col(c).cast(TOTAL).alias("value")

    return _union_all([
        null_keys.select(F.lit("null_keys").alias("check_name"), F.col("fact_name").alias("table_name"),
                         F.col("checked_keys").alias("measure"), v("bad_rows")),
        duplicate_grain.select(F.lit("duplicate_grain").alias("check_name"), F.col("fact_name").alias("table_name"),
                               F.lit("groups").alias("measure"), v("duplicate_groups")),
        negative.select(F.lit("negative").alias("check_name"), F.col("fact_name").alias("table_name"),
                        "measure", v("negative_rows")),
        orphan.select(F.lit("orphan_dates").alias("check_name"), F.lit("fact_demand_actual").alias("table_name"),
                      F.lit("date_key").alias("measure"), v("orphan_rows")),
        totals.select(F.lit("control_total").alias("check_name"), F.lit("fact_demand_actual").alias("table_name"),
                      F.lit("total_qty").alias("measure"), v("total_qty")),
        totals.select(F.lit("control_total").alias("check_name"), F.lit("fact_demand_actual").alias("table_name"),
                      F.lit("total_revenue").alias("measure"), v("total_revenue")),
    ])
