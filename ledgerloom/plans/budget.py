"""Breaking a budget down to products in the proportions of the consensus.

The budget is fixed per month and per market.  Each consensus cell is scaled
by a factor of its market and a factor of its month so that both totals are
met.  Given the months' factors, those of the markets follow at once, so only
the few months are searched, by Newton's method.  A step needs one pass over
the markets, which returns a matrix of months by months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share by which a month's or market's total may differ from its budget.
TOLERANCE = 1e-6
MOST_STEPS = 200


def budget_cells(clean_demand_forecast: DataFrame, last_actual_month: Column) -> DataFrame:
    """Future cells with a consensus above 0 and a budget."""
    return clean_demand_forecast.where((F.col("period_date") > last_actual_month) & (F.col("consensus_demand") > 0) & F.col("budget_volumes").isNotNull()).select(
        "material", "market", "period_date", "consensus_demand", F.greatest("budget_volumes", F.lit(0)).cast("double").alias("budget"))


def _pass(batches: Iterator[pa.RecordBatch], factors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over markets: the function to be least, what each month gets, and
    how that changes with the months' factors."""
    n = len(factors)
    sums = np.zeros(1 + n + n * n)
    for batch in batches:
        shares = batch.column("consensus").flatten().to_numpy().reshape(-1, n) * factors
        budget, weight = batch.column("budget").to_numpy(), shares.sum(axis=1)
        shares /= weight[:, None]
        spread = budget[:, None] * shares
        sums += np.concatenate([[budget @ np.log(weight)], spread.sum(axis=0), (np.diag(spread.sum(axis=0)) - shares.T @ spread).ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "value"])


def month_factors(markets: DataFrame, totals: np.ndarray, tolerance: float = TOLERANCE, most_steps: int = MOST_STEPS) -> np.ndarray:
    """Factors for months with the given totals above 0.  ``markets`` has each
    market's ``budget`` above 0 and its ``consensus`` per month."""
    n = len(totals)

    def measure(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        factors = np.exp(logs)
        found = markets.mapInArrow(lambda b: _pass(b, factors), "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(1 + n + n * n)
        for at, value in found:  # one row per pair of months
            sums[at] = value
        return sums[0] - totals @ logs, sums[1:n + 1], sums[n + 1:].reshape(n, n)

    logs = np.zeros(n)
    value, reached, change = measure(logs)
    scale = 1 / np.sqrt(totals)
    for _ in range(most_steps):
        if (np.abs(reached - totals) <= tolerance / 10 * totals).all():
            break
        # Factors are free up to a common multiple, so the matrix is singular.
        step = scale * np.linalg.lstsq(change * np.outer(scale, scale), (totals - reached) * scale, rcond=1e-13)[0]
        step *= min(1.0, 5.0 / np.abs(step).max())
        gain = (reached - totals) @ step
        while True:
            new = logs + step
            new_value, new_reached, new_change = measure(new - new.max())
            if new_value <= value + 1e-4 * gain + 1e-12 * abs(value) or np.abs(step).max() < 1e-9:
                break
            step, gain = step / 2, gain / 2
        logs, value, reached, change = new - new.max(), new_value, new_reached, new_change
    return np.exp(logs)


def budget_breakdown(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (see ``budget_cells``) with ``fitted_qty``: the consensus
    scaled so that every month and market gets its budget.  Where only the
    limit of such scalings does, it is approached until all totals are met."""
    budgets = sorted(cells.groupBy("period_date").agg(F.sum("budget").alias("budget")).collect())  # one row per month
    months = [r.period_date for r in budgets if r.budget > 0]
    if not months:
        return cells.withColumn("fitted_qty", F.lit(0.0))
    per_month = [F.sum(F.when(F.col("period_date") == m, F.col("consensus_demand")).otherwise(0)).cast("double") for m in months]
    markets = cells.groupBy("market").agg(F.sum("budget").alias("budget"), F.array(*per_month).alias("consensus")).where("budget > 0").persist()
    try:
        factors = month_factors(markets, np.array([r.budget for r in budgets if r.budget > 0]), tolerance)
    finally:
        markets.unpersist()
    factor = F.element_at(F.create_map(*[F.lit(x) for pair in zip(months, factors.tolist()) for x in pair]), F.col("period_date"))
    scaled = cells.withColumn("scaled", F.coalesce(F.col("consensus_demand").cast("double") * factor, F.lit(0.0)))
    weights = scaled.groupBy("market").agg((F.sum("budget") / F.nullif(F.sum("scaled"), F.lit(0.0))).alias("per_scaled"))
    return scaled.join(weights, "market").select(*cells.columns, (F.col("scaled") * F.coalesce("per_scaled", F.lit(0.0))).alias("fitted_qty"))


def budget_totals(fitted: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Budget and fitted quantity per month and per market, and whether they
    agree."""
    sums = fitted.groupingSets([[F.col("period_date")], [F.col("market")]], "period_date", "market").agg(
        F.sum("budget").alias("budget"), F.sum("fitted_qty").alias("fitted_qty"))
    return sums.withColumn("is_met", F.abs(F.col("fitted_qty") - F.col("budget")) <= tolerance * F.col("budget"))
