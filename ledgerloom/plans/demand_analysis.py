"""Questions on demand that look at a product's own past, at its share of the
whole, or at summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_compact_date, trim_spaces
from ledgerloom.functions.measures import forecast_accuracy, safe_ratio, zero_fill
from ledgerloom.operators.ranking import ranked_with_totals

TOTAL = "decimal(38,4)"
PAIR = ("material", "market")

#: Weight of the newest month in the level that serves as baseline forecast.
SMOOTHING = 0.3


def baseline_forecast(cells: DataFrame, last_month: Column, smoothing: float = SMOOTHING) -> DataFrame:
    """A simple forecast for every drill-across cell up to ``last_month`` whose
    material and market had sales before: the exponentially smoothed level of
    the earlier months.

    The level starts as the first month's sales; each later month with sales
    rows moves it by ``smoothing`` towards them.  Written out, it is a weighted
    sum of the earlier months, so a running sum over them gives it.
    """
    past = Window.partitionBy(*PAIR).orderBy("period_date").rowsBetween(Window.unboundedPreceding, -1)
    keep = F.lit(1 - smoothing)
    # Of an actual month, the number of those before it; weights grow with it.
    weight = F.when(F.col("months") > 0, F.lit(smoothing)).otherwise(F.lit(1.0)) / F.pow(keep, F.col("months"))
    weighed = cells.withColumn("months", F.coalesce(F.sum("in_actuals").over(past), F.lit(0))).withColumn(
        "share", F.when(F.col("in_actuals") == 1, F.col("a").cast("double") * weight))
    level = F.sum("share").over(past) * F.pow(keep, F.col("months") - 1)
    return weighed.withColumn("baseline", level).where((F.col("months") > 0) & (F.col("period_date") <= last_month)).select(
        "period_date", *PAIR, F.col("a").cast(TOTAL).alias("actual_qty"), F.col("c").cast(TOTAL).alias("consensus"), "baseline")


def forecast_value_added(baseline: DataFrame) -> DataFrame:
    """Errors of the consensus and of the baseline per month, and what share of
    the sales planning saves; negative where the baseline was better."""
    error = lambda forecast: F.abs(F.col("actual_qty") - F.col(forecast))
    months = baseline.groupBy("period_date").agg(
        F.count(F.lit(1)).alias("rated_cells"), F.sum("actual_qty").cast(TOTAL).alias("actual_total"),
        F.sum(error("consensus")).cast(TOTAL).alias("consensus_error"), F.sum(error("baseline").cast("double")).alias("baseline_error"))
    saved = F.col("baseline_error") - F.col("consensus_error").cast("double")
    return months.select(
        "*", forecast_accuracy("consensus_error", "actual_total").alias("fca_consensus"), forecast_accuracy("baseline_error", "actual_total").alias("fca_baseline"),
        F.when(F.col("actual_total") > 0, saved / F.col("actual_total").cast("double")).alias("value_added"))


#: Percent of all revenue up to which products are in class A, and in B.
CLASS_LIMITS = (80, 95)


def product_abc_classes(clean_demand_actual: DataFrame, limits: tuple[int, int] = CLASS_LIMITS) -> DataFrame:
    """Products ranked by revenue, equal ones by material, with the cumulative
    share of all positive revenue.  A product is in class A while those ranked
    before it have less than the first limit, in B while they have less than
    the second.  Products without positive revenue are in C."""
    revenue = clean_demand_actual.groupBy("material").agg(F.sum(zero_fill("actual_revenue")).cast(TOTAL).alias("revenue"))
    revenue = revenue.withColumn("gain", F.greatest("revenue", F.lit(0)).cast(TOTAL))
    ranked = ranked_with_totals(revenue, [F.col("revenue").desc(), F.col("material").asc_nulls_last()], "gain", "sales_rank", "before")
    whole = ranked.agg(F.sum("gain").cast(TOTAL).alias("whole"))
    below = lambda percent: F.col("before") * 100 < F.col("whole") * percent
    return ranked.crossJoin(F.broadcast(whole)).select(
        "material", "revenue", "sales_rank", safe_ratio(F.col("before") + F.col("gain"), "whole").alias("cumulative_share"),
        F.when(F.col("revenue") <= 0, "C").when(below(limits[0]), "A").when(below(limits[1]), "B").otherwise("C").alias("abc_class"))


#: Months that a product needs in a market before any can be unusual.
LEAST_MONTHS = 12
#: Years that a calendar month needs to have a median of its own.
LEAST_YEARS = 3
#: The usual limit for scores built on the median absolute deviation, and the
#: factor that makes it comparable to a standard deviation.
SCORE_LIMIT, SCORE_FACTOR = 3.5, 0.6745


def sales_outliers(clean_demand_actual: DataFrame) -> DataFrame:
    """Months in which a material's sales in a market were unusual: far from
    the median of the same calendar month, measured by the median absolute
    deviation of all its months.  Calendar months with few years are compared
    with the median of all months.  A window holds the months of one material
    in one market."""
    rows = clean_demand_actual.where("period_date IS NOT NULL AND actual_qty IS NOT NULL").select(*PAIR, "period_date", "actual_qty")
    pair, season = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR, "season")
    judged = rows.withColumns({
        "season": F.month("period_date"), "months": F.count(F.lit(1)).over(pair), "middle": F.median("actual_qty").over(pair)}).where(F.col("months") >= LEAST_MONTHS)
    usual = F.when(F.count(F.lit(1)).over(season) >= LEAST_YEARS, F.median("actual_qty").over(season)).otherwise(F.col("middle"))
    apart = judged.withColumn("expected_qty", usual).withColumn("deviation", F.col("actual_qty").cast("double") - F.col("expected_qty"))
    spread = apart.withColumn("spread", F.median(F.abs("deviation")).over(pair))
    score = SCORE_FACTOR * F.col("deviation")
    return spread.where(F.abs(score) > SCORE_LIMIT * F.col("spread")).select(
        *PAIR, "period_date", "actual_qty", "expected_qty", "spread", F.when(F.col("spread") > 0, score / F.col("spread")).alias("score"))


#: Sketch sizes: about 0.8 % standard error of distinct counts, and about
#: 0.7 % error in the rank of quantiles.
DISTINCT_BITS, QUANTILE_SIZE = 14, 400


def monthly_activity(clean_demand_actual: DataFrame, order_history_lines: DataFrame, clean_po_header: DataFrame) -> DataFrame:
    """One summary per month that can be merged into longer periods: sketches
    of the customers with sales and of the days from order to goods receipt,
    and the number of receipts."""
    customers = clean_demand_actual.where("actual_qty > 0 AND period_date IS NOT NULL").groupBy(F.col("period_date").alias("month")).agg(
        F.hll_sketch_agg("market", DISTINCT_BITS).alias("customers"))
    received = order_history_lines.select("ebeln", parse_compact_date("budat").alias("day"), trim_spaces("vgabe").alias("kind"), trim_spaces("shkzg").alias("sign"))
    received = received.where((F.col("kind") == "1") & ~F.col("sign").eqNullSafe("H") & F.col("day").isNotNull())
    ordered = clean_po_header.where("aedat IS NOT NULL").select("ebeln", "aedat")
    delays = received.join(ordered, "ebeln").groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.kll_sketch_agg_bigint(F.date_diff("day", "aedat").cast("bigint"), QUANTILE_SIZE).alias("delays"))
    return customers.join(delays, "month", "full")


def calendar_activity_summary(monthly: DataFrame) -> DataFrame:
    """Active customers and delays of goods receipts per month, quarter and
    year, all from the monthly summaries.  A customer of several months counts
    once in a longer period."""
    levels = F.explode(F.array(*[F.struct(F.lit(x).alias("level"), F.trunc("month", x).alias("period_start")) for x in ("month", "quarter", "year")]))
    merged = monthly.select("*", levels.alias("at")).groupBy("at.level", "at.period_start").agg(
        F.hll_union_agg("customers").alias("customers"), F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"), F.kll_merge_agg_bigint("delays").alias("delays"))
    quantile = lambda q: F.when(F.col("receipts") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(q)))
    return merged.select("level", "period_start", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers"), "receipts",
                         quantile(0.5).alias("delay_p50"), quantile(0.9).alias("delay_p90"))
