"""Demand-planning transformations of the wide forecast extract: vintages in
long form and consensus movement against earlier vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import period_text_minus_months
from ledgerloom.functions.cleaning import to_decimal
from ledgerloom.functions.measures import safe_ratio

SNAPSHOT_COLUMNS = tuple(f"fcst_snapshot_{k}" for k in range(1, 13))


def unpivot_snapshots(demand_forecast: DataFrame) -> DataFrame:
    """Every raw forecast row (repeats included, no cleaning) as one row per
    non-NULL ``fcst_snapshot_k``: snapshot ``k`` is taken as made ``k``
    months before the target month, whose ``yyyyMM`` text it carries."""
    vintages = F.array(*[
        F.struct(F.lit(k).alias("lag_months"), F.col(c).alias("value"))
        for k, c in enumerate(SNAPSHOT_COLUMNS, start=1)
    ])
    return (
        demand_forecast.select("period", "material", "market", F.inline(vintages))
        .filter(F.col("value").isNotNull())
        .select(
            "period", "material", "market",
            F.col("lag_months").cast("int").alias("lag_months"),
            period_text_minus_months(F.col("period"), F.col("lag_months")).alias("snapshot_period"),
            "value",
        )
    )


def snapshot_variance(latest_forecast: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Consensus minus the consensus planned 1, 2 and 3 months earlier, and
    that variance relative to the earlier figure (NULL for a zero or missing
    earlier figure).  Takes the cleaned forecast rows with their snapshot
    columns."""
    rows = latest_forecast.filter(F.col("period_date").isNotNull()).select(
        "material", "market", "period_date",
        to_decimal("consensus_demand").alias("_c"),
        *[to_decimal(f"fcst_snapshot_{k}").alias(f"_s{k}") for k in lags],
    )
    variances = {f"fcst_variance_snapshot_{k}": (F.col("_c") - F.col(f"_s{k}")) for k in lags}
    return rows.select(
        "material", "market", "period_date",
        *[v.alias(name) for name, v in variances.items()],
        *[safe_ratio(variances[f"fcst_variance_snapshot_{k}"], f"_s{k}").alias(f"fcst_variance_perc_snapshot_{k}")
          for k in lags],
    )
