"""Demand analysis, projected supply and the broken-down budget against plain
loops over the cleansed sample tables."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal as Dec
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import budget, demand_analysis, supply
from ledgerloom.plans.kpis import cell_measures
from ledgerloom.sources.catalog import Warehouse

QTY = "decimal(18,4)"
ACTUALS = f"period_date date, material string, market string, actual_qty {QTY}, actual_revenue {QTY}"


def month(n):
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


@pytest.fixture(scope="module")
def actuals(spark):
    """Made-up sales of 25 pairs over up to six years, with gaps."""
    rng = random.Random(6)
    rows = []
    for pair in range(25):
        usual = rng.randrange(1, 200)
        for n in range(rng.choice([3, 11, 12, 30, 72])):
            if rng.random() < 0.9:
                qty = rng.choice([None, 0, -3] + [usual + rng.randrange(5)] * 30 + [usual * 9])
                rows.append((month(n), f"m{pair % 9}", f"k{pair}", None if qty is None else Dec(qty), None if qty is None else Dec(7 * qty)))
    rows += [(None, "m1", "k1", Dec(5), Dec(10**6)), (month(3), "m20", "k1", Dec(0), Dec(-5)), (month(3), "m21", "k1", Dec(0), None)]
    return rows


def test_baseline_is_the_smoothed_level_of_earlier_months(spark, actuals):
    rng = random.Random(1)
    future = [(month(n), f"m{p % 9}", f"k{p}", Dec(rng.randrange(300))) for p in range(27) for n in range(0, 80, 3)]
    forecasts = spark.createDataFrame(future, f"period_date date, material string, market string, consensus_demand {QTY}").withColumns(
        {"ibp_forecast": F.lit(None).cast(QTY), "budget_volumes": F.lit(None).cast(QTY)})
    sales = spark.createDataFrame(actuals, ACTUALS)
    last = max(r[0] for r in actuals if r[0])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in demand_analysis.baseline_forecast(cell_measures(sales, forecasts), F.lit(last)).collect()}

    sold = {(m, a, k): q or 0 for m, a, k, q, _ in actuals if m}
    planned = {(m, a, k): q for m, a, k, q in future}
    want = {}
    for pair in {x[1:] for x in sold}:
        level = None
        for m in sorted(x[0] for x in set(sold) | set(planned) if x[1:] == pair and x[0] <= last):
            if level is not None:
                want[m, *pair] = (sold.get((m, *pair), 0), planned.get((m, *pair), 0), pytest.approx(level, abs=1e-9))
            if (m, *pair) in sold:
                new = float(sold[m, *pair])
                level = new if level is None else 0.3 * new + 0.7 * level
    assert got == want

    table = spark.createDataFrame([(month(1), Dec(10), Dec(8), 14.0), (month(1), Dec(10), Dec(13), 10.0), (month(2), Dec(0), Dec(1), 2.0)],
                                  "period_date date, actual_qty decimal(38,4), consensus decimal(38,4), baseline double")
    first, second = sorted(demand_analysis.forecast_value_added(table).collect())
    assert tuple(first) == (month(1), 2, 20, 5, 4.0, pytest.approx(0.75), pytest.approx(0.8), pytest.approx(-0.05))
    assert tuple(second)[1:] == (1, 0, 1, 2.0, None, None, None)


def test_classes_follow_the_running_share(spark, actuals):
    revenue = defaultdict(Dec)
    for _, material, _, _, value in actuals:
        revenue[material] += value or 0
    revenue["m22"] = revenue["m0"]  # equal revenues rank by material
    rows = actuals + [(None, "m22", "k1", None, revenue["m0"])]
    got = demand_analysis.product_abc_classes(spark.createDataFrame(rows, ACTUALS).repartition(5)).collect()
    before, whole, want = Dec(0), sum(max(v, 0) for v in revenue.values()), []
    for rank, (material, value) in enumerate(sorted(revenue.items(), key=lambda x: (-x[1], x[0])), 1):
        letter = "C" if value <= 0 else "A" if before < whole * 80 / 100 else "B" if before < whole * 95 / 100 else "C"
        before += max(value, 0)
        want.append((material, value, rank, pytest.approx(float(before / whole)), letter))
    assert sorted(map(tuple, got), key=lambda r: r[2]) == want and {r.abc_class for r in got} == {"A", "B", "C"}
    nothing = demand_analysis.product_abc_classes(spark.createDataFrame([(None, "m", "k", None, None)], ACTUALS)).collect()
    assert [tuple(r) for r in nothing] == [("m", 0, 1, None, "C")]


def test_unusual_months(spark, actuals):
    pairs = defaultdict(dict)
    for m, material, market, qty, _ in actuals:
        if m and qty is not None:
            pairs[material, market][m] = float(qty)
    want = {}
    for pair, sales in pairs.items():
        if len(sales) >= 12:
            season = lambda m: [q for n, q in sales.items() if n.month == m.month]
            usual = {m: median(season(m)) if len(season(m)) >= 3 else median(sales.values()) for m in sales}
            spread = median(abs(q - usual[m]) for m, q in sales.items())
            for m, q in sales.items():
                if 0.6745 * abs(q - usual[m]) > 3.5 * spread:
                    want[*pair, m] = (q, usual[m], spread, pytest.approx(0.6745 * (q - usual[m]) / spread) if spread else None)
    got = demand_analysis.sales_outliers(spark.createDataFrame(actuals, ACTUALS)).collect()
    assert {tuple(r)[:3]: (float(r.actual_qty), *r[4:]) for r in got} == want and len(want) > 20


def test_activity_of_longer_periods_comes_from_monthly_summaries(spark, sample_dir):
    got = {(r.level, r.period_start): tuple(r)[2:] for r in jobs.calendar_activity_summary(spark, sample_dir).collect()}
    assert len(Warehouse(spark).read("gold", "monthly_activity").collect()) == sum(k[0] == "month" for k in got)
    sales = jobs.clean_demand_actual(spark, sample_dir).where("actual_qty > 0 AND period_date IS NOT NULL").collect()
    ordered = {r.ebeln: r.aedat for r in jobs.clean_po_header(spark, sample_dir).collect() if r.aedat}
    from ledgerloom.plans.cleanse import order_history_lines
    history = order_history_lines(spark.read.parquet(f"{sample_dir}/ekbe.parquet")).where("trim(vgabe) = '1' AND NOT trim(shkzg) <=> 'H'")
    start = {"month": lambda d: d.replace(day=1), "quarter": lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1), "year": lambda d: dt.date(d.year, 1, 1)}
    customers, delays = defaultdict(set), defaultdict(list)
    posted = history.select("ebeln", F.try_to_date("budat", "yyyyMMdd").alias("day")).where("day IS NOT NULL").collect()
    for level, first in start.items():
        for r in sales:
            customers[level, first(r.period_date)].add(r.market)
        for r in posted:
            if r.ebeln in ordered:
                delays[level, first(r.day)].append((r.day - ordered[r.ebeln]).days)
    assert set(got) == set(customers) | set(delays)
    for key, (active, receipts, *quantiles) in got.items():
        exact, own = len(customers[key]), delays[key]
        assert abs(active - exact) <= math.ceil(0.05 * exact) and receipts == len(own)
        for q, found in zip((0.5, 0.9), quantiles):
            if own:
                assert sum(d < found for d in own) <= (q + 0.02) * len(own) and sum(d <= found for d in own) >= (q - 0.02) * len(own)
            else:
                assert found is None


def test_supply_projection(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema.replace("qty", QTY))
    plain = frame([("a", Dec(10), None), ("a", Dec(5), Dec(1)), ("idle", None, None)], "matnr string, labst qty, insme qty")
    batch = frame([("a", Dec(4), Dec(0))], "matnr string, clabs qty, cinsm qty")
    plants = frame([("a", Dec(15)), ("unused", Dec(9))], "matnr string, eisbe qty")
    forecast = frame([("a", month(0), Dec(99)), ("a", month(1), Dec(6)), ("a", month(3), Dec(20)), ("b", month(2), Dec(7)), ("b", month(2), None)],
                     "material string, period_date date, consensus_demand qty")
    items = frame([("1", "10", "a", Dec(10)), ("1", "20", "a", Dec(10)), ("2", "10", "c", None), ("3", "10", None, Dec(5)), ("4", "10", "a", Dec(50))],
                  "ebeln string, ebelp string, matnr string, menge qty")
    history = frame([("1", "10", "1 ", "S", Dec(7)), ("1", "10", "1", " H", Dec(3)), ("1", "10", "2", "S", Dec(9)), ("1", "20", "1", None, Dec(11))],
                    "ebeln string, ebelp string, vgabe string, shkzg string, menge qty")
    due = frame([("1", "10", dt.date(2020, 3, 9)), ("1", "20", dt.date(2020, 3, 9)), ("2", "10", dt.date(2020, 4, 30)), ("3", "10", dt.date(2020, 3, 1)),
                 ("4", "10", dt.date(2020, 1, 31)), ("9", "10", None)], "ebeln string, ebelp string, next_schedule_date date")
    got = supply.supply_projection(plain, batch, plants, forecast, supply.open_items(items, history, due), F.lit(month(0))).collect()
    assert sorted(map(tuple, got)) == [
        ("a", month(1), 6, 0, 14, True), ("a", month(2), 0, 6, 20, False), ("a", month(3), 20, 0, 0, True),
        ("b", month(1), 0, 0, 0, False), ("b", month(2), 7, 0, -7, True), ("b", month(3), 0, 0, -7, True),
        ("c", month(1), 0, 0, 0, False), ("c", month(2), 0, 0, 0, False), ("c", month(3), 0, 0, 0, False),
        ("idle", month(1), 0, 0, 0, False), ("idle", month(2), 0, 0, 0, False), ("idle", month(3), 0, 0, 0, False)]


CELLS = f"material string, market string, period_date date, consensus_demand {QTY}, budget double"


def scaled_in_turn(cells, rounds=3000):
    """Proportional fitting as it is usually done, months and markets in turn."""
    fitted = [float(c[3]) for c in cells]
    for n in range(2 * rounds):
        at, want, have = 1 + n % 2, defaultdict(float), defaultdict(float)
        for c, x in zip(cells, fitted):
            want[c[at]] += c[4]
            have[c[at]] += x
        fitted = [x * want[c[at]] / have[c[at]] if have[c[at]] else 0.0 for c, x in zip(cells, fitted)]
    return fitted


def test_budget_matches_proportional_fitting(spark):
    rng = random.Random(3)
    cells = [(f"m{a}", f"k{k}", month(m), Dec(rng.randrange(1, 90)), float(max(0, rng.randrange(-5, 200)) * (k != 5) * (m != 4)))
             for a in range(4) for k in range(12) for m in range(6) if rng.random() < 0.4]
    cells += [("m1", "alone", month(9), Dec(3), 12.0), ("m2", "alone", month(9), Dec(1), 0.0)]
    got = budget.budget_breakdown(spark.createDataFrame(cells, CELLS))
    fitted = {tuple(r)[:3]: r.fitted_qty for r in got.collect()}
    want = scaled_in_turn(cells)
    assert [fitted[c[:3]] for c in cells] == [pytest.approx(x, rel=1e-5, abs=1e-6) for x in want]
    assert fitted["m1", "alone", month(9)] == pytest.approx(9) and got.count() == len(cells)
    totals = budget.budget_totals(got).collect()
    assert all(r.is_met for r in totals) and len(totals) == len({c[1] for c in cells}) + len({c[2] for c in cells})


def test_budget_that_only_a_limit_meets(spark):
    # Market a needs all of its budget in the first month, though it has a consensus in both.
    cells = [("m", "a", month(1), Dec(5), 10.0), ("m", "a", month(2), Dec(5), 0.0), ("m", "b", month(2), Dec(5), 10.0)]
    got = budget.budget_breakdown(spark.createDataFrame(cells, CELLS))
    assert [r.fitted_qty for r in got.orderBy("market", "period_date").collect()] == [pytest.approx(x, abs=2e-5) for x in (10, 0, 10)]
    assert all(r.is_met for r in budget.budget_totals(got).collect())
    assert budget.budget_breakdown(spark.createDataFrame([], CELLS)).count() == 0
