"""Forecast KPIs over the demand tables.

A *cell* is (month, material, market) with a known month.  Actuals and
forecasts are never joined row to row: their measures are stacked and summed
per cell, a missing side counting as 0 (drill-across).  Every monthly KPI is
then a projection of one small monthly aggregate, so the whole KPI family
costs one shuffle on the cell key plus one on the month.

Accuracy rule: for a set of cells and a forecast F,
``FCA = max(0, 1 - sum|A - F| / sum A)`` with errors taken per cell before
summing, NULL when ``sum A <= 0``.  Sums are carried and the ratio is
recomputed at every level; ratios are never averaged.

Horizon rule: "months with actuals" are the months up to the latest month of
the cleansed actuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_index
from ledgerloom.functions.cleaning import pad_material
from ledgerloom.functions.measures import forecast_accuracy, safe_ratio

CELL = ["period_date", "material", "market"]
TOTAL = "decimal(38,4)"


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,4)")


def _ten_thousandths(measure: Column) -> Column:
    """A decimal with 4 places as a whole number.  Sums of these take a fraction
    of the memory that sums of long decimals take."""
    return (measure.cast("decimal(18,4)") * 10000).cast("bigint")


def _from_ten_thousandths(total: Column) -> Column:
    return (total.cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast("decimal(28,4)")


def _short_material() -> dict[str, Column]:
    """The material as a number if padding gives its text back, else as text.
    Most rows of a shuffle by cell are their keys, and most materials numbers."""
    number = F.col("material").try_cast("bigint")
    is_padded = pad_material(number.cast("string")).eqNullSafe(F.col("material"))
    return {"_number": F.when(is_padded, number), "_text": F.when(~is_padded, F.col("material"))}


def cell_measures(actuals: DataFrame, forecasts: DataFrame, snapshots: DataFrame | None = None,
                  lags: Sequence[int] = ()) -> DataFrame:
    """Drill-across cells: A, C, I, B (actual, consensus, planning forecast,
    budget; NULL and absent read as 0), ``in_actuals`` (the cell has an
    actual row) and, per requested lag k, the consensus planned k months
    before the month (``f_lagk``, 0 if absent) with ``has_lagk``."""
    key = {"period_date": F.col("period_date"), **_short_material(), "market": F.col("market")}
    sums = ["a", "c", "i", "b", *[f"f_lag{k}" for k in lags]]
    flags = ["in_actuals", *[f"has_lag{k}" for k in lags]]

    def stacked(df: DataFrame, **values: Column) -> DataFrame:
        return df.filter(F.col("period_date").isNotNull()).select(
            *[part.alias(name) for name, part in key.items()],
            *[_ten_thousandths(F.coalesce(values.get(m, _zero()), _zero())).alias(m) for m in sums],
            *[values.get(flag, F.lit(0)).alias(flag) for flag in flags],
        )

    rows = stacked(actuals, a=F.col("actual_qty"), in_actuals=F.lit(1)).unionByName(
        stacked(forecasts, c=F.col("consensus_demand"), i=F.col("ibp_forecast"), b=F.col("budget_volumes")))
    if lags:
        vintages = snapshots.filter(F.col("lag_months").isin(list(lags))).withColumnRenamed("target_date", "period_date")
        values = {}
        for k in lags:
            hit = F.col("lag_months") == k
            values |= {f"f_lag{k}": F.when(hit, F.col("forecast_consensus")), f"has_lag{k}": F.when(hit, 1).otherwise(0)}
        rows = rows.unionByName(stacked(vintages, **values))
    cells = rows.groupBy(*key).agg(*[F.sum(m).alias(m) for m in sums], *[F.max(flag).alias(flag) for flag in flags])
    return cells.select(
        "period_date", F.coalesce("_text", pad_material(F.col("_number").cast("string"))).alias("material"), "market",
        *[_from_ten_thousandths(F.col(m)).alias(m) for m in ("a", "c", "i", "b")], "in_actuals",
        *[c for k in lags for c in (_from_ten_thousandths(F.col(f"f_lag{k}")).alias(f"f_lag{k}"), f"has_lag{k}")],
    )


def drill_across(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals and forecasts side by side per cell."""
    cells = cell_measures(actuals, forecasts)
    return cells.select(
        *CELL,
        F.col("a").cast(TOTAL).alias("actual_qty"), F.col("c").cast(TOTAL).alias("consensus"),
        F.col("i").cast(TOTAL).alias("ibp"), F.col("b").cast(TOTAL).alias("budget"),
    )


def horizon(actuals: DataFrame) -> Column:
    """The latest month of the cleansed actuals, as a scalar subquery."""
    return actuals.select(F.max("period_date")).scalar()


def monthly_measures(cells: DataFrame, lags: Sequence[int] = ()) -> DataFrame:
    """Per month: sums of A, C, I, B, absolute errors of C and I and, per
    lag, the absolute error against that vintage and its cell count."""
    aggs = [
        F.sum("a").cast(TOTAL).alias("actual_total"),
        F.sum("c").cast(TOTAL).alias("consensus_total"),
        F.sum("i").cast(TOTAL).alias("ibp_total"),
        F.sum("b").cast(TOTAL).alias("budget_total"),
        F.sum(F.abs(F.col("a") - F.col("c"))).cast(TOTAL).alias("abs_error_consensus"),
        F.sum(F.abs(F.col("a") - F.col("i"))).cast(TOTAL).alias("abs_error_ibp"),
        F.sum("in_actuals").cast("long").alias("actual_cells"),
    ]
    for k in lags:
        aggs += [
            F.sum(F.abs(F.col("a") - F.col(f"f_lag{k}"))).cast(TOTAL).alias(f"abs_error_lag{k}"),
            F.sum(f"has_lag{k}").cast("long").alias(f"snapshot_cells_lag{k}"),
        ]
    return cells.groupBy("period_date").agg(*aggs)


def fca_monthly(monthly: DataFrame, forecast: str) -> DataFrame:
    """Monthly accuracy of ``consensus`` or ``ibp``."""
    err = f"abs_error_{forecast}"
    return monthly.select(
        "period_date", "actual_total", F.col(err).alias("abs_error"),
        forecast_accuracy(err, "actual_total").alias("fca"),
    )


def fca_lag(monthly: DataFrame, lag: int) -> DataFrame:
    """Monthly accuracy of the consensus as planned ``lag`` months earlier,
    for target months that have such a vintage."""
    err, n = f"abs_error_lag{lag}", f"snapshot_cells_lag{lag}"
    return monthly.filter(F.col(n) > 0).select(
        "period_date", "actual_total", F.col(err).alias("abs_error"), F.col(n).alias("snapshot_cells"),
        forecast_accuracy(err, "actual_total").alias("fca"),
    )


def budget_attainment(monthly: DataFrame) -> DataFrame:
    """Actual over budget per month, uncapped; NULL for a zero budget."""
    return monthly.select(
        "period_date", "actual_total", "budget_total",
        safe_ratio("actual_total", "budget_total").alias("attainment"),
    )


def actual_vs_forecast_trend(monthly: DataFrame) -> DataFrame:
    """Monthly actual, consensus, planning forecast and budget totals."""
    return monthly.select("period_date", "actual_total", "consensus_total", "ibp_total", "budget_total")


def variance_trend(monthly: DataFrame, last_month: Column) -> DataFrame:
    """Signed variance of actuals against consensus per month with actuals,
    and its ratio to the consensus."""
    return monthly.filter(F.col("period_date") <= last_month).select(
        "period_date", "actual_total", "consensus_total",
        (F.col("actual_total") - F.col("consensus_total")).cast(TOTAL).alias("variance"),
        safe_ratio(F.col("actual_total") - F.col("consensus_total"), "consensus_total").alias("variance_ratio"),
    )


def ibp_vs_consensus(monthly: DataFrame) -> DataFrame:
    """Planning forecast against consensus: totals, accuracies and gaps."""
    fca_c = forecast_accuracy("abs_error_consensus", "actual_total")
    fca_i = forecast_accuracy("abs_error_ibp", "actual_total")
    return monthly.select(
        "period_date", "consensus_total", "ibp_total",
        (F.col("ibp_total") - F.col("consensus_total")).cast(TOTAL).alias("total_gap"),
        fca_c.alias("fca_consensus"), fca_i.alias("fca_ibp"), (fca_i - fca_c).alias("fca_gap"),
    )


def fca_by(cells: DataFrame, last_month: Column, dimension: str) -> DataFrame:
    """Consensus and planning accuracy per ``material`` or ``market`` over
    all months with actuals."""
    return (
        cells.filter(F.col("period_date") <= last_month)
        .groupBy(dimension)
        .agg(
            F.sum("a").cast(TOTAL).alias("actual_total"),
            F.sum(F.abs(F.col("a") - F.col("c"))).cast(TOTAL).alias("abs_error_consensus"),
            F.sum(F.abs(F.col("a") - F.col("i"))).cast(TOTAL).alias("abs_error_ibp"),
        )
        .withColumns({
            "fca_consensus": forecast_accuracy("abs_error_consensus", "actual_total"),
            "fca_ibp": forecast_accuracy("abs_error_ibp", "actual_total"),
        })
    )


def forecast_kpi_dashboard(monthly: DataFrame, last_month: Column, lags: Sequence[int] = (3, 6)) -> DataFrame:
    """Headline KPIs per month plus one overall row (``period_date`` NULL)
    recomputed from sums over the months with actuals; the lag accuracies
    overall use the target months that have that vintage."""
    per_month = monthly.select(
        "period_date",
        F.col("actual_total").alias("total_sales"),
        forecast_accuracy("abs_error_consensus", "actual_total").alias("fca_consensus"),
        forecast_accuracy("abs_error_ibp", "actual_total").alias("fca_ibp"),
        safe_ratio("actual_total", "budget_total").alias("budget_attainment"),
        *[F.when(F.col(f"snapshot_cells_lag{k}") > 0,
                 forecast_accuracy(f"abs_error_lag{k}", "actual_total")).alias(f"fca_lag{k}") for k in lags],
    )
    sums = [
        F.sum("actual_total").alias("actual_total"),
        F.sum("abs_error_consensus").alias("abs_error_consensus"),
        F.sum("abs_error_ibp").alias("abs_error_ibp"),
        F.sum("budget_total").alias("budget_total"),
    ]
    for k in lags:
        kept = F.col(f"snapshot_cells_lag{k}") > 0
        sums += [
            F.sum(F.when(kept, F.col(f"abs_error_lag{k}"))).alias(f"abs_error_lag{k}"),
            F.sum(F.when(kept, F.col("actual_total"))).alias(f"actual_lag{k}"),
        ]
    overall = monthly.filter(F.col("period_date") <= last_month).agg(*sums).select(
        F.lit(None).cast("date").alias("period_date"),
        F.coalesce(F.col("actual_total"), F.lit(0)).cast(TOTAL).alias("total_sales"),
        forecast_accuracy("abs_error_consensus", "actual_total").alias("fca_consensus"),
        forecast_accuracy("abs_error_ibp", "actual_total").alias("fca_ibp"),
        safe_ratio("actual_total", "budget_total").alias("budget_attainment"),
        *[forecast_accuracy(f"abs_error_lag{k}", f"actual_lag{k}").alias(f"fca_lag{k}") for k in lags],
    )
    return per_month.unionByName(overall)


def kpis_by_material_group(cells: DataFrame, materials: DataFrame, last_month: Column, years: Sequence[int] | None = None,
                           months: Sequence[int] | None = None, lags: Sequence[int] = (3, 6)) -> DataFrame:
    """The dashboard's KPIs per material type (``level`` 'type') and per type
    and material group ('group') over the months with actuals, optionally
    only those of the given ``years`` and ``months`` (1..12).  Materials
    missing from the master form a group of their own.  Each lag accuracy
    uses the target months that have such a vintage for any material."""
    kept = cells.filter(F.col("period_date") <= last_month)
    if years is not None:
        kept = kept.filter(F.year("period_date").isin(list(years)))
    if months is not None:
        kept = kept.filter(F.month("period_date").isin(list(months)))
    groups = materials.select(F.col("matnr").alias("material"), "mtart", "matkl")
    sums = {"a": F.sum("a"), "b": F.sum("b"), "error_c": F.sum(F.abs(F.col("a") - F.col("c"))),
            "error_i": F.sum(F.abs(F.col("a") - F.col("i")))}
    for k in lags:
        sums |= {f"error_lag{k}": F.sum(F.abs(F.col("a") - F.col(f"f_lag{k}"))), f"has_lag{k}": F.max(f"has_lag{k}")}
    monthly = kept.join(groups, "material", "left").groupBy("period_date", "mtart", "matkl").agg(
        *[value.alias(name) for name, value in sums.items()])
    # One row per group and month is left, so a month is a small window.
    month = Window.partitionBy("period_date")
    for k in lags:
        has_vintage = F.max(f"has_lag{k}").over(month) > 0
        monthly = monthly.withColumns({
            f"a_lag{k}": F.when(has_vintage, F.col("a")), f"error_lag{k}": F.when(has_vintage, F.col(f"error_lag{k}"))})
    measures = ["a", "b", "error_c", "error_i", *[f"{m}_lag{k}" for k in lags for m in ("a", "error")]]
    type_, group = F.col("mtart"), F.col("matkl")
    return monthly.groupingSets([[type_], [type_, group]], type_, group).agg(
        F.grouping("matkl").alias("_all_groups"), *[F.sum(m).cast(TOTAL).alias(m) for m in measures],
    ).select(
        F.when(F.col("_all_groups") == 1, "type").otherwise("group").alias("level"), "mtart", "matkl",
        F.col("a").alias("total_sales"),
        forecast_accuracy("error_c", "a").alias("fca_consensus"),
        forecast_accuracy("error_i", "a").alias("fca_ibp"),
        safe_ratio("a", "b").alias("budget_attainment"),
        *[forecast_accuracy(f"error_lag{k}", f"a_lag{k}").alias(f"fca_lag{k}") for k in lags],
    )


def total_sales_history(actuals: DataFrame) -> DataFrame:
    """Sales history (actual quantity) per calendar year with actual cells."""
    return (
        actuals.filter(F.col("period_date").isNotNull())
        .groupBy(F.year("period_date").cast("int").alias("year"))
        .agg(
            F.sum(F.coalesce("actual_qty", _zero())).cast(TOTAL).alias("total_sales"),
            F.count(F.lit(1)).alias("actual_cells"),
        )
    )


def _month_totals(actuals: DataFrame) -> DataFrame:
    return (
        actuals.filter(F.col("period_date").isNotNull())
        .groupBy("period_date")
        .agg(F.sum(F.coalesce("actual_qty", _zero())).cast(TOTAL).alias("month_total"))
    )


def year_to_date(actuals: DataFrame) -> DataFrame:
    """Monthly actual quantity and its running total within the calendar
    year (the window is partitioned by year)."""
    months = _month_totals(actuals)
    running = Window.partitionBy(F.year("period_date")).orderBy("period_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return months.select("period_date", "month_total", F.sum("month_total").over(running).cast(TOTAL).alias("ytd_total"))


def trailing_period(actuals: DataFrame, n: int = 3) -> DataFrame:
    """Actual quantity over the trailing ``n`` calendar months of each month
    with actuals; months without rows count 0.

    Each month's total is sent to the ``n`` months whose window contains it
    and summed there, an equi-aggregation instead of a range join or an
    unpartitioned window.
    """
    months = _month_totals(actuals).withColumn("_m", month_index("period_date"))
    spread = months.select(
        "_m", "month_total", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_step"),
    ).select((F.col("_m") + F.col("_step")).alias("_m"), "month_total").groupBy("_m").agg(F.sum("month_total").cast(TOTAL).alias("trailing_total"))
    return months.join(spread, "_m").select("period_date", "month_total", "trailing_total")


def sliced_measure(actuals: DataFrame, materials: DataFrame, year: int = 2025, months: Sequence[int] = range(1, 7),
                   material_type: str = "FERT") -> DataFrame:
    """Actual quantity per market under dimension filters: a material type and
    a year and months slicer.  Materials missing from the master drop out."""
    months = list(months)
    sliced = actuals.filter(
        (F.year("period_date") == year) & F.month("period_date").isin(months)
    )
    kept = materials.filter(F.col("mtart") == material_type).select(F.col("matnr").alias("material"))
    return (
        sliced.join(kept, "material", "left_semi")
        .groupBy("market")
        .agg(
            F.sum(F.coalesce("actual_qty", _zero())).cast(TOTAL).alias("actual_total"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def drill_down(cells: DataFrame, last_month: Column) -> DataFrame:
    """Actuals and consensus accuracy with subtotals down year, quarter and
    month; accuracy is recomputed from the sums at every level.  Cells are
    summed per month first, so only months are rolled up."""
    monthly = cells.filter(F.col("period_date") <= last_month).groupBy("period_date").agg(
        F.sum("a").alias("a"), F.sum(F.abs(F.col("a") - F.col("c"))).alias("error"))
    rows = monthly.select(
        F.year("period_date").cast("int").alias("year"),
        F.quarter("period_date").cast("int").alias("quarter"),
        F.month("period_date").cast("int").alias("month"),
        "a", "error",
    )
    rolled = rows.rollup("year", "quarter", "month").agg(
        F.sum("a").cast(TOTAL).alias("actual_total"),
        F.sum("error").cast(TOTAL).alias("abs_error"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return rolled.select(
        level.alias("level"), "year", "quarter", "month", "actual_total", "abs_error",
        forecast_accuracy("abs_error", "actual_total").alias("fca"),
    )


def forecast_stability(snapshots: DataFrame) -> DataFrame:
    """How much the consensus for each target month moved between successive
    vintages of a cell: ``1 - sum|F - previous F| / sum previous F``, not
    floored; NULL when the previous total is not positive.  The window runs
    per cell and target month, so each group holds at most one row per
    vintage."""
    w = Window.partitionBy("material", "market", "target_date").orderBy("snapshot_date")
    pairs = snapshots.select(
        "target_date", "forecast_consensus",
        F.lag("forecast_consensus").over(w).alias("previous"),
    ).filter(F.col("previous").isNotNull())
    return (
        pairs.groupBy("target_date")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum(F.abs(F.col("forecast_consensus") - F.col("previous"))).cast(TOTAL).alias("total_change"),
            F.sum("previous").cast(TOTAL).alias("previous_total"),
        )
        .withColumn("stability", F.when(
            F.col("previous_total") > 0,
            F.lit(1.0) - F.col("total_change").cast("double") / F.col("previous_total").cast("double")))
    )
