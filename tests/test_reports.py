"""Reports, KPIs and planning sheets on small hand-made tables, with answers
worked out by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import kpis, planning, quality, rejects, reports
from ledgerloom.plans.cleanse import (clean_demand_actual, clean_demand_forecast, clean_forecast_snapshot,
                                      latest_demand_forecast, order_history_lines, po_delivery_rollup, usage_decision_rollup)

TS = dt.datetime(2026, 7, 1, 2, 0)
M1, M2, M3 = (f"{i:018d}" for i in (1, 2, 3))
SNAPSHOTS = [f"fcst_snapshot_{k}" for k in range(1, 13)]
HISTORY = ("ebeln string, ebelp string, vgabe string, gjahr string, belnr string, buzei string, budat string, "
           "shkzg string, menge string, ingestion_ts timestamp")


def raw_actual(spark, rows):
    return spark.createDataFrame(
        [(p, m, k, a, a, a, TS) for p, m, k, a in rows],
        "period string, material string, market string, actual_qty string, net_actual_qty string, actual_revenue string, "
        "ingestion_ts timestamp")


def raw_forecast(spark, rows):
    """Rows of (period, material, market, consensus, ibp, budget, {lag: vintage})."""
    return spark.createDataFrame(
        [(p, m, k, c, i, b, *[v.get(n) for n in range(1, 13)], TS) for p, m, k, c, i, b, v in rows],
        "period string, material string, market string, consensus_demand string, ibp_forecast string, budget_volumes string, "
        + ", ".join(f"{c} string" for c in SNAPSHOTS) + ", ingestion_ts timestamp")


@pytest.fixture()
def demand(spark):
    """Two months with actuals, one later month with forecasts only."""
    a = raw_actual(spark, [("202501", "1", "C1", "100"), ("202501", "2", "C1", "50"), ("202502", "1", "C2", "50")])
    f = raw_forecast(spark, [
        ("202501", "1", "C1", "80", "100", "100", {3: "90"}),
        ("202501", "2", "C1", "60", "40", "50", {}),
        ("202502", "1", "C2", "40", "60", "100", {6: "50"}),
        ("202503", "1", "C1", "70", "70", "70", {3: "70"}),
    ])
    return clean_demand_actual(a), clean_demand_forecast(f), clean_forecast_snapshot(f)


def test_dashboard_overall_row_covers_months_with_actuals(demand):
    a, f, s = demand
    monthly = kpis.monthly_measures(kpis.cell_measures(a, f, s, (3, 6)), (3, 6))
    rows = {r.period_date: r for r in kpis.forecast_kpi_dashboard(monthly, kpis.horizon(a)).collect()}
    assert len(rows) == 4
    overall = rows[None]
    assert overall.total_sales == Dec(200)
    assert overall.fca_consensus == pytest.approx(1 - 40 / 200)   # errors 20, 10, 10
    assert overall.fca_ibp == pytest.approx(1 - 20 / 200)         # errors 0, 10, 10
    assert overall.budget_attainment == pytest.approx(200 / 250)
    assert overall.fca_lag3 == pytest.approx(1 - 60 / 150)        # January: errors 10 and 50
    assert overall.fca_lag6 == pytest.approx(1.0)                 # February: no error
    assert rows[dt.date(2025, 3, 1)].fca_consensus is None


def test_kpis_per_material_type_and_group(spark, demand):
    a, f, s = demand
    materials = spark.createDataFrame([(M1, "FERT", "G1"), (M3, "ROH", "G3")], "matnr string, mtart string, matkl string")
    cells = kpis.cell_measures(a, f, s, (3, 6))
    got = {(r.level, r.mtart, r.matkl): r for r in kpis.kpis_by_material_group(cells, materials, kpis.horizon(a)).collect()}
    assert set(got) == {("type", "FERT", None), ("group", "FERT", "G1"), ("type", None, None), ("group", None, None)}
    fert, unknown = got["group", "FERT", "G1"], got["type", None, None]
    assert (fert.total_sales, unknown.total_sales) == (Dec(150), Dec(50))
    assert fert.fca_consensus == pytest.approx(1 - 30 / 150) and fert.budget_attainment == pytest.approx(150 / 200)
    assert fert.fca_lag3 == pytest.approx(1 - 10 / 100) and fert.fca_lag6 == pytest.approx(1.0)
    # January has a vintage of lag 3, though not for this material; February has none for it.
    assert unknown.fca_lag3 == 0.0 and unknown.fca_lag6 is None
    february = kpis.kpis_by_material_group(cells, materials, kpis.horizon(a), years=[2025], months=[2]).collect()
    assert {(r.level, r.total_sales) for r in february} == {("type", Dec(50)), ("group", Dec(50))}


def test_monthly_trends_and_accuracy_per_dimension(demand):
    a, f, _ = demand
    cells, last = kpis.cell_measures(a, f), kpis.horizon(a)
    monthly = kpis.monthly_measures(cells)
    side_by_side = {(r.period_date.month, r.material, r.market): (r.actual_qty, r.consensus) for r in kpis.drill_across(a, f).collect()}
    assert side_by_side == {(1, M1, "C1"): (100, 80), (1, M2, "C1"): (50, 60), (2, M1, "C2"): (50, 40), (3, M1, "C1"): (0, 70)}
    trend = {r.period_date.month: tuple(r)[1:] for r in kpis.actual_vs_forecast_trend(monthly).collect()}
    assert trend == {1: (150, 140, 140, 150), 2: (50, 40, 60, 100), 3: (0, 70, 70, 70)}
    variance = {r.period_date.month: (r.variance, r.variance_ratio) for r in kpis.variance_trend(monthly, last).collect()}
    assert variance == {1: (10, pytest.approx(10 / 140)), 2: (10, pytest.approx(0.25))}
    gap = {r.period_date.month: r.fca_gap for r in kpis.ibp_vs_consensus(monthly).collect()}
    assert gap == {1: pytest.approx(20 / 150), 2: pytest.approx(0.0), 3: None}
    assert {r.material: r.fca_consensus for r in kpis.fca_by(cells, last, "material").collect()} == {
        M1: pytest.approx(0.8), M2: pytest.approx(0.8)}
    assert {r.market: r.fca_ibp for r in kpis.fca_by(cells, last, "market").collect()} == {
        "C1": pytest.approx(1 - 10 / 150), "C2": pytest.approx(0.8)}
    assert [(r.year, r.total_sales, r.actual_cells) for r in kpis.total_sales_history(a).collect()] == [(2025, 200, 3)]


def test_sliced_measure_filters_before_the_shuffle(spark, demand):
    materials = spark.createDataFrame([(M1, "FERT"), (M2, "ROH")], "matnr string, mtart string")
    sliced = kpis.sliced_measure(demand[0], materials, 2025, [1], "FERT")
    assert [tuple(r) for r in sliced.collect()] == [("C1", 100, 1)]
    optimized = sliced._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Aggregate") < optimized.rindex("Aggregate") < optimized.index("2025")


def test_snapshot_sheets(spark):
    raw = raw_forecast(spark, [("202501", "1", "C1", "100", "0", "0", {1: "80", 3: "0"})])
    long = {r.lag_months: (r.snapshot_period, r.value) for r in planning.unpivot_snapshots(raw).collect()}
    assert long == {1: ("202412", "80"), 3: ("202410", "0")}
    r = planning.snapshot_variance(latest_demand_forecast(raw)).first()
    assert (r.fcst_variance_snapshot_1, r.fcst_variance_snapshot_2, r.fcst_variance_snapshot_3) == (20, None, 100)
    assert r.fcst_variance_perc_snapshot_1 == pytest.approx(0.25) and r.fcst_variance_perc_snapshot_3 is None


def test_supplier_delivery_performance(spark):
    items = spark.createDataFrame(
        [("45", "10", M1, "P1", Dec(10)), ("45", "20", M2, "P1", Dec(5)), ("46", "10", M1, "P1", None), ("99", "10", M1, "P1", Dec(1))],
        "ebeln string, ebelp string, matnr string, werks string, menge decimal(18,4)")
    headers = spark.createDataFrame([("45", "S1", dt.date(2025, 1, 30)), ("46", "S1", dt.date(2025, 1, 2))],
                                    "ebeln string, lifnr string, aedat date")
    plants = spark.createDataFrame([(M1, "P1", 5)], "matnr string, werks string, plifz int")
    history = spark.createDataFrame([
        ("45", "10", "1", "2025", "1", "1", "20250204", "S", "4", TS),    # on the due date
        ("45", "10", "1", "2025", "2", "1", "20250210", "S", "8", TS),    # six days late
        ("45", "10", "1", "2025", "3", "1", "20250210", "H", "2", TS),    # reversal
        ("45", "10", "1", "2025", "4", "1", "00000000", "S", "1", TS),    # no posting date
        ("45", "10", "2", "2025", "5", "1", "20250210", "S", "99", TS),   # invoice
        ("45", "20", "1", "2025", "6", "1", "20250210", "S", "5", TS),    # no planned days, so no due date
        ("77", "10", "1", "2025", "7", "1", "20250210", "S", "5", TS),    # no such item
    ], HISTORY)
    got = {r.supplier_id: tuple(r)[1:] for r in reports.supplier_delivery_performance(
        items, headers, plants, order_history_lines(history)).collect()}
    assert got == {
        "S1": (dt.date(2025, 1, 1), 3, 15, 16, pytest.approx(16 / 15), 2, 1, pytest.approx(3.0)),
        "UNKNOWN": (None, 1, 1, 0, 0.0, 0, 0, None),
    }


def test_inspection_quality_report(spark):
    lots = spark.createDataFrame(
        [("1", "P1", Dec(10), Dec(8), Dec(2), dt.date(2025, 1, 5)), ("2", "P1", Dec(10), Dec(2), None, dt.date(2025, 1, 9)),
         ("3", "P1", None, None, None, None), ("4", "P1", Dec(1), Dec(0), Dec(0), dt.date(2025, 1, 9))],
        "prueflos string, werk string, losmenge decimal(18,4), lmengeist decimal(18,4), lmengesch decimal(18,4), ersteldat date")
    decisions = spark.createDataFrame([("1", "A", dt.date(2025, 1, 9)), ("2", "A", dt.date(2025, 1, 7)), ("3", None, None), ("9", "A", None)],
                                      "prueflos string, ud_code string, ud_date date")
    got = {(r.lot_month, r.decided, r.ud_code): tuple(r)[4:] for r in reports.inspection_quality_report(lots, decisions).collect()}
    assert got == {
        (dt.date(2025, 1, 1), True, "A"): (2, 20, 10, 2, pytest.approx(0.2), pytest.approx(1.0)),
        (None, True, None): (1, 0, 0, 0, None, None),
        (dt.date(2025, 1, 1), False, None): (1, 1, 0, 0, None, None),
    }


def test_stock_coverage_finds_the_month_that_runs_out(spark):
    qty = "decimal(18,4)"
    plain = spark.createDataFrame([(M1, Dec(10), None)], f"matnr string, labst {qty}, insme {qty}")
    batch = spark.createDataFrame([(M1, Dec(5), Dec(5)), (M3, None, None)], f"matnr string, clabs {qty}, cinsm {qty}")
    plants = spark.createDataFrame([(M1, Dec(30)), ("unused", Dec(1))], f"matnr string, eisbe {qty}")
    forecast = spark.createDataFrame(
        [(M1, dt.date(2025, 1, 1), Dec(99)), (M1, dt.date(2025, 2, 1), Dec(20)), (M1, dt.date(2025, 3, 1), Dec(1)),
         (M1, dt.date(2025, 3, 1), Dec(1)), (M2, dt.date(2025, 4, 1), Dec(7))],
        f"material string, period_date date, consensus_demand {qty}")
    got = {r.material: tuple(r)[1:] for r in reports.stock_coverage(
        plain, batch, plants, forecast, F.lit(dt.date(2025, 1, 1))).collect()}
    assert got == {
        M1: (20, 30, 22, dt.date(2025, 3, 1), True),
        M2: (0, 0, 7, dt.date(2025, 4, 1), False),
        M3: (0, 0, 0, None, False),
    }


def test_rejects_list_unreadable_values_of_all_loads(spark):
    later = TS + dt.timedelta(days=1)
    mara = spark.createDataFrame([("1", "00000000", TS), ("1", "00000000", later), ("2", "20250102", TS), ("3", None, TS), ("4", " ", TS)],
                                 "matnr string, ersda string, ingestion_ts timestamp")
    marc = spark.createDataFrame([("5", "5.000-", TS)], "plifz string, eisbe string, ingestion_ts timestamp")
    rules = {"mara": rejects.TYPED_COLUMNS["mara"], "marc": {c: rejects.TYPED_COLUMNS["marc"][c] for c in ("plifz", "eisbe")}}
    got = {tuple(r) for r in rejects.cleansing_rejects({"mara": mara, "marc": marc}.get, rules).collect()}
    assert got == {("mara", "ersda", "00000000", 2, TS, later), ("mara", "ersda", " ", 1, TS, TS), ("marc", "eisbe", "5.000-", 1, TS, TS)}


def test_roll_ups_and_checks(spark):
    history = spark.createDataFrame([("45", "10", "1", "2025", "1", "1", None, "S", "4", TS), ("45", " 10", "2", "2025", "2", "1", None, "H", "3", TS),
                                     ("45", "10", "1", "2025", "1", "1", None, "S", "4", TS), ("45", "10", "1", "2025", "3", "1", None, "S", "1,0", TS)], HISTORY)
    assert [tuple(r) for r in po_delivery_rollup(history).collect()] == [("45", "10", 7, 3)]
    decisions = spark.createDataFrame([("1", "L", "1", "A", "20250105"), (" 1", "L", "2", "R", "20250101"), ("1", "L", "2", "R", "20250101")],
                                      "prueflos string, kzart string, zaehler string, vcode string, vdatum string")
    assert [tuple(r) for r in usage_decision_rollup(decisions).collect()] == [("1", "R", dt.date(2025, 1, 5), 2)]
    sales = spark.createDataFrame([(Dec(5), Dec(50)), (Dec(-2), Dec(-20)), (Dec(0), Dec(1))], "actual_quantity decimal(18,4), actual_revenue decimal(18,4)")
    negative = quality.check_negative_measures({"sales": sales}, (("sales", "actual_quantity"),)).first()
    assert 1 in tuple(negative)
    totals = quality.control_totals(sales).first()
    assert {3, 31} <= set(totals)


def test_month_end_stock_is_stored_with_its_histories(spark, sample_dir):
    fact = jobs.inventory_month_end_stock(spark, sample_dir)
    stored = {name: spark.table(f"silver.{name}").count() for name in ("clean_stock_history", "clean_batch_stock_history")}
    assert fact.count() == sum(stored.values()) > 0
