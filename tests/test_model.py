"""Facts, KPIs and checks on small hand-made tables with answers worked out
by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import dimensions, facts, kpis, quality, reports
from ledgerloom.plans.cleanse import clean_demand_actual, clean_demand_forecast, clean_forecast_snapshot

TS = dt.datetime(2026, 7, 1, 2, 0)
M1 = "000000000000000001"
M2 = "000000000000000002"


@pytest.fixture()
def tiny_dims(spark):
    material = spark.createDataFrame(
        [(M1, "FERT", "G1", "EA", None, TS), (M2, "ROH", "G2", "KG", None, TS)],
        "matnr string, mtart string, matkl string, meins string, ersda date, ingestion_ts timestamp")
    plants = spark.createDataFrame([(M1, "P1"), (M1, "P2")], "matnr string, werks string")
    stock = spark.createDataFrame([(M1, "P1", "S1")], "matnr string, werks string, lgort string")
    batches = spark.createDataFrame([(M1, "P1", "S1", "B1")], "matnr string, werks string, lgort string, charg string")
    product = dimensions.dim_product(material)
    location = dimensions.dim_location(plants)
    return {
        "product": product, "location": location,
        "storage": dimensions.dim_storage(stock, location),
        "batch": dimensions.dim_batch(batches),
        "material": material,
    }


def test_inventory_fact_zero_fills_and_values_by_plant(spark, tiny_dims):
    d = tiny_dims
    plain = spark.createDataFrame([(M1, "P1", "S1", Dec(10), None, Dec(2))],
                                  "matnr string, werks string, lgort string, labst decimal(18,4), insme decimal(18,4), speme decimal(18,4)")
    batch = spark.createDataFrame([], "matnr string, werks string, lgort string, charg string, clabs decimal(18,4), cinsm decimal(18,4), cspem decimal(18,4)")
    prices = spark.createDataFrame([(M1, "P1", Dec("2.5")), (M1, "P2", Dec(3))], "matnr string, bwkey string, effective_unit_cost decimal(38,6)")
    row = facts.fact_inventory(plain, batch, prices, d["product"], d["location"], d["storage"], d["batch"]).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.available_stock_qty, r.total_stock_qty, r.total_stock_value) == (Dec(10), Dec(12), Dec(30))
    assert r.batch_key == -1 and r.product_key == 1 and r.date_key == 20260715


def test_purchase_order_fact_adds_all_deliveries(spark, tiny_dims):
    d = tiny_dims
    items = spark.createDataFrame([("4500", "00010", M1, "P1", "S1", "EA", Dec(10), Dec(3)),
                                   ("4501", "00010", M2, "P9", None, "EA", Dec(1), None)],
                                  "ebeln string, ebelp string, matnr string, werks string, lgort string, meins string, menge decimal(18,4), netpr decimal(18,4)")
    header = spark.createDataFrame([("4500", "0000100001", "USD", dt.date(2024, 5, 17))],
                                   "ebeln string, lifnr string, waers string, aedat date")
    deliveries = spark.createDataFrame([("4500", "00010", Dec(12))], "ebeln string, ebelp string, delivered_qty decimal(38,4)")
    supplier = dimensions.dim_supplier(header)
    currency = dimensions.dim_currency(header)
    uom = dimensions.dim_uom(d["material"], items)
    rows = {r.ebeln: r for r in facts.fact_purchase_order(items, header, deliveries, d["product"], supplier, d["location"],
                                                          d["storage"], currency, uom).collect()}
    a, orphan = rows["4500"], rows["4501"]
    assert (a.delivered_quantity, a.open_quantity, a.net_order_value, a.date_key) == (Dec(12), Dec(-2), Dec(30), 20240517)
    assert (orphan.date_key, orphan.supplier_key, orphan.currency_key, orphan.location_key) == (-1, -1, -1, -1)
    assert orphan.net_order_value == Dec(0)


def test_lot_facts_split_by_origin(spark, tiny_dims):
    d = tiny_dims
    lots = spark.createDataFrame(
        [("L1", "01", M1, "P1", "B1", Dec(100), Dec(80), None), ("L2", "04", M1, "P1", None, Dec(5), None, None),
         ("L3", None, M2, "P1", "B1", None, None, None), ("L4", " 01", M1, "P1", "B1", Dec(1), Dec(1), None)],
        "prueflos string, art string, matnr string, werk string, charg string, losmenge decimal(18,4), lmengeist decimal(18,4), ersteldat date")
    ext = {r.prueflos: r for r in facts.fact_batch_release_extern(lots, d["product"], d["location"], d["batch"]).collect()}
    internal = {r.prueflos for r in facts.fact_batch_release_internal(lots, d["product"], d["location"], d["batch"]).collect()}
    assert set(ext) == {"L1", "L2", "L3", "L4"}
    assert internal == {"L2", "L4"}
    assert ext["L1"].defective_qty == Dec(20) and ext["L1"].batch_key == 1
    assert ext["L3"].batch_key == -1 and ext["L3"].date_key == -1


def _raw_demand(spark, actual_rows, forecast_rows):
    actual = spark.createDataFrame(
        [(p, m, k, a, a, a, TS) for p, m, k, a in actual_rows],
        "period string, material string, market string, actual_qty string, net_actual_qty string, actual_revenue string, ingestion_ts timestamp")
    snaps = ", ".join(f"fcst_snapshot_{k} string" for k in range(1, 13))
    forecast = spark.createDataFrame(
        [(p, m, k, c, i, b, None, *s, TS) for p, m, k, c, i, b, s in forecast_rows],
        f"period string, material string, market string, consensus_demand string, ibp_forecast string, budget_volumes string, statistical_forecast string, {snaps}, ingestion_ts timestamp")
    return clean_demand_actual(actual), clean_demand_forecast(forecast), clean_forecast_snapshot(forecast)


NO_SNAPSHOTS = [None] * 12


def test_accuracy_takes_errors_per_cell(spark):
    a, f, s = _raw_demand(spark, [("202401", "1", "C1", "100"), ("202401", "2", "C1", "100"),
                                  ("202402", "1", "C1", "10"), ("202403", "1", "C1", "0")],
                          [("202401", "1", "C1", "80", "80", "100", NO_SNAPSHOTS), ("202401", "2", "C1", "120", "100", "100", NO_SNAPSHOTS),
                           ("202402", "1", "C1", "50", "10", "0", NO_SNAPSHOTS), ("202403", "1", "C1", "5", "5", "0", NO_SNAPSHOTS)])
    monthly = kpis.monthly_measures(kpis.cell_measures(a, f))
    fca = {r.period_date.month: r.fca for r in kpis.fca_monthly(monthly, "consensus").collect()}
    assert fca[1] == pytest.approx(0.8) and fca[2] == 0.0 and fca[3] is None
    attain = {r.period_date.month: r.attainment for r in kpis.budget_attainment(monthly).collect()}
    assert attain[1] == pytest.approx(1.0) and attain[2] is None


def test_lag_accuracy_uses_the_vintage_of_that_lag(spark):
    snaps = [None, None, "90", None, None, "70"] + [None] * 6
    a, f, s = _raw_demand(spark, [("202406", "1", "C1", "100")], [("202406", "1", "C1", "100", "100", "100", snaps)])
    monthly = kpis.monthly_measures(kpis.cell_measures(a, f, s, (3, 6)), (3, 6))
    lag3 = kpis.fca_lag(monthly, 3).first()
    lag6 = kpis.fca_lag(monthly, 6).first()
    assert lag3.fca == pytest.approx(0.9) and lag6.fca == pytest.approx(0.7)
    assert s.filter(F.col("lag_months") == 3).first().snapshot_date == dt.date(2024, 3, 1)


def test_cells_keep_materials_as_written_but_shuffle_numbers(spark):
    materials = ["7", M1, "00000000000000000A", "0000000000000000-1", "00000000000000001\n", " " * 17 + "1", "9" * 18, "9" * 19, "", None]
    month = dt.date(2024, 1, 1)
    a = spark.createDataFrame([(month, m, "C1", Dec("99999999999999.9999")) for m in materials],
                              "period_date date, material string, market string, actual_qty decimal(18,4)")
    f = spark.createDataFrame([(month, m, "C1", Dec("-0.0001"), None, Dec(3)) for m in materials],
                              "period_date date, material string, market string, consensus_demand decimal(18,4), "
                              "ibp_forecast decimal(18,4), budget_volumes decimal(18,4)")
    cells = kpis.cell_measures(a, f)
    got = {r.material: (r.a, r.c, r.i, r.b, r.in_actuals) for r in cells.collect()}
    assert got == {m: (Dec("99999999999999.9999"), Dec("-0.0001"), 0, 3, 1) for m in materials}
    shuffled = cells._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1]
    assert "_number" in shuffled.split(")")[0] and "decimal" not in shuffled.split("Project")[0]


def test_budget_above_plan_is_not_capped(spark):
    a, f, _ = _raw_demand(spark, [("202401", "1", "C1", "120")], [("202401", "1", "C1", "0", "0", "100", NO_SNAPSHOTS)])
    row = kpis.budget_attainment(kpis.monthly_measures(kpis.cell_measures(a, f))).first()
    assert row.attainment == pytest.approx(1.2)


def test_trailing_months_count_gaps_as_zero(spark):
    a, _, _ = _raw_demand(spark, [("202401", "1", "C1", "1"), ("202402", "1", "C1", "2"), ("202404", "1", "C1", "4")], [])
    got = {r.period_date.month: r.trailing_total for r in kpis.trailing_period(a, 3).collect()}
    assert got == {1: Dec(1), 2: Dec(3), 4: Dec(6)}
    ytd = {r.period_date.month: r.ytd_total for r in kpis.year_to_date(a).collect()}
    assert ytd == {1: Dec(1), 2: Dec(3), 4: Dec(7)}


def test_drill_down_recomputes_accuracy_per_level(spark):
    a, f, _ = _raw_demand(spark, [("202401", "1", "C1", "100"), ("202404", "1", "C1", "100")],
                          [("202401", "1", "C1", "50", "0", "0", NO_SNAPSHOTS), ("202404", "1", "C1", "100", "0", "0", NO_SNAPSHOTS)])
    cells = kpis.cell_measures(a, f)
    rows = {(r.level, r.quarter, r.month): r.fca for r in kpis.drill_down(cells, kpis.horizon(a)).collect()}
    assert rows[("month", 1, 1)] == pytest.approx(0.5) and rows[("month", 2, 4)] == pytest.approx(1.0)
    assert rows[("year", None, None)] == pytest.approx(0.75) and rows[("total", None, None)] == pytest.approx(0.75)


def test_forecast_stability_pairs_successive_vintages(spark):
    snaps = ["110", "100", None, "50"] + [None] * 8
    _, _, s = _raw_demand(spark, [], [("202406", "1", "C1", "100", "0", "0", snaps)])
    row = kpis.forecast_stability(s).first()
    # Vintages in time order: 50 (lag 4), 100 (lag 2), 110 (lag 1).
    assert row.pairs == 2 and row.total_change == Dec(60) and row.previous_total == Dec(150)
    assert row.stability == pytest.approx(0.6)


def test_forecast_only_market_is_unknown_and_reported(spark):
    a, f, _ = _raw_demand(spark, [("202401", "1", "C1", "5")], [("202401", "1", "C9", "5", "5", "5", NO_SNAPSHOTS)])
    material = spark.createDataFrame([("000000000000000001", "FERT", None, None, None, TS)],
                                     "matnr string, mtart string, matkl string, meins string, ersda date, ingestion_ts timestamp")
    product, customer = dimensions.dim_product(material), dimensions.dim_customer(a)
    fc = facts.fact_demand_forecast(f, product, customer)
    assert fc.first().customer_key == -1
    fa = facts.fact_demand_actual(a, product, customer)
    nulls = quality.check_null_keys({"fact_demand_actual": fc.select("product_key", "customer_key")},
                                    {"fact_demand_actual": ("product_key", "customer_key")}).first()
    assert nulls.bad_rows == 1
    assert fa.first().customer_key == 1


def test_duplicate_grain_counts_groups(spark):
    fact = spark.createDataFrame([(1, 1, 1)] * 3 + [(1, 2, 1), (2, 2, 2), (2, 2, 2)], "date_key int, product_key bigint, customer_key bigint")
    row = quality.check_duplicate_grain({"f": fact}, {"f": ("date_key", "product_key", "customer_key")}).first()
    assert (row.duplicate_groups, row.rows_in_duplicates) == (2, 5)


def test_orphan_dates_follow_the_calendar(spark):
    fact = spark.createDataFrame([(20230101,), (20240101,), (-1,)], "date_key int")
    cal = dimensions.dim_date(spark, dt.date(2015, 1, 1), dt.date(2023, 12, 31))
    row = quality.check_orphan_keys(fact, cal).first()
    assert (row.orphan_rows, row.total_rows) == (1, 3)


def test_supplier_master_summarises_latest_headers(spark):
    from ledgerloom.plans.cleanse import clean_supplier_master
    rows = [("1", "1000", "NB", "100001", "USD", "20240105", TS), ("1", "1000", "NB", "100001", "EUR", "20240106", TS + dt.timedelta(days=1)),
            ("2", "2000", "NB", " 100001", "eur", "20230101", TS), ("3", "1000", "FO", None, "USD", "20230101", TS)]
    ekko = spark.createDataFrame(rows, "ebeln string, bukrs string, bsart string, lifnr string, waers string, aedat string, ingestion_ts timestamp")
    got = clean_supplier_master(ekko).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.supplier_id, r.order_count, r.first_order_date, r.last_order_date) == ("0000100001", 2, dt.date(2023, 1, 1), dt.date(2024, 1, 6))
    assert (r.company_codes, r.currencies) == ("1000,2000", "EUR,eur")


def test_ledger_prices_per_load_month(spark):
    from ledgerloom.plans.cleanse import clean_material_ledger_price
    jan, jan_later, feb = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 20), dt.datetime(2024, 2, 2)
    rows = [("7", "1000", "10.00", "12.00", "10", jan), ("007", "1000", "10.00", "11.00", "10", jan_later),
            ("7", "1000", "10.00", "9.00", "0", feb)]
    mbew = spark.createDataFrame(rows, "matnr string, bwkey string, stprs string, verpr string, peinh string, ingestion_ts timestamp")
    got = {r.period: r for r in clean_material_ledger_price(mbew).collect()}
    assert set(got) == {"202401", "202402"}
    assert (got["202401"].actual_unit_cost, got["202401"].standard_unit_cost) == (Dec("1.1"), Dec("1"))
    assert got["202401"].variance_ratio == pytest.approx(0.1)
    assert got["202402"].actual_unit_cost is None


def test_valuation_by_material_only_multiplies_rows(spark, tiny_dims):
    d = tiny_dims
    plain = spark.createDataFrame([(M1, "P1", "S1", Dec(10), None, None)],
                                  "matnr string, werks string, lgort string, labst decimal(18,4), insme decimal(18,4), speme decimal(18,4)")
    batch = spark.createDataFrame([], "matnr string, werks string, lgort string, charg string, clabs decimal(18,4), cinsm decimal(18,4), cspem decimal(18,4)")
    prices = spark.createDataFrame([(M1, "P1", Dec(2)), (M1, "P2", Dec(3))], "matnr string, bwkey string, effective_unit_cost decimal(38,6)")
    by_plant = [r.total_stock_value for r in facts.fact_inventory(plain, batch, prices, d["product"], d["location"], d["storage"], d["batch"]).collect()]
    by_material = sorted(r.total_stock_value for r in facts.fact_inventory(
        plain, batch, prices, d["product"], d["location"], d["storage"], d["batch"], valuation_on="material").collect())
    assert by_plant == [Dec(20)] and by_material == [Dec(20), Dec(30)]


def test_month_end_stock_values_exact_period_only(spark, tiny_dims):
    from ledgerloom.plans.cleanse import clean_batch_stock_history, clean_stock_history, clean_valuation_history
    d = tiny_dims
    mardh = spark.createDataFrame([("1", "P1", "S1", "2024", "2", "10.000", None, "2.000", TS), ("1", "P1", "S1", "2024", "3", "5.000", None, None, TS)],
                                  "matnr string, werks string, lgort string, lfgja string, lfmon string, labst string, insme string, speme string, ingestion_ts timestamp")
    mchbh = spark.createDataFrame([], "matnr string, werks string, lgort string, charg string, lfgja string, lfmon string, clabs string, cinsm string, cspem string, ingestion_ts timestamp")
    mbewh = spark.createDataFrame([("1", "P1", "2024", "2", "1.00", "2.50", "1", TS)],
                                  "matnr string, bwkey string, lfgja string, lfmon string, stprs string, verpr string, peinh string, ingestion_ts timestamp")
    fact = facts.fact_inventory_month_end_stock(clean_stock_history(mardh), clean_batch_stock_history(mchbh), clean_valuation_history(mbewh),
                                                d["product"], d["location"], d["storage"], d["batch"])
    got = {r.date_key: (r.total_stock_qty, r.total_stock_value) for r in fact.collect()}
    assert got == {20240229: (Dec(12), Dec(30)), 20240331: (Dec(5), Dec(0))}


def test_schedule_and_transit_rollups(spark):
    from ledgerloom.plans.cleanse import in_transit_by_period, po_schedule_rollup
    later = TS + dt.timedelta(hours=1)
    eket = spark.createDataFrame([("45", "10", "1", "3.000", "20240105", TS), ("45", "10", "1", "4.000", "20240105", later),
                                  ("45 ", "10", "2", "6.000", "20240102", TS), ("45", "10", "3", "1,0", "20240230", TS)],
                                 "ebeln string, ebelp string, etenr string, menge string, eindt string, ingestion_ts timestamp")
    r = po_schedule_rollup(eket).first()
    assert tuple(r) == ("45", "10", Dec(10), dt.date(2024, 1, 5), 3)
    march = spark.createDataFrame([("1", "P1 ", "2024", "01", "3.000", TS), ("001", "P1", "2024", "01", "4.000", TS + dt.timedelta(hours=1))],
                                  "matnr string, werks string, lfgja string, lfmon string, trame string, ingestion_ts timestamp")
    t = in_transit_by_period(march).collect()
    assert len(t) == 1 and t[0].in_transit_qty == Dec(4)


def test_unmatched_keys_can_stay_null(spark):
    from ledgerloom.operators.keys import lookup_key
    dim = spark.createDataFrame([(1, "A")], "k bigint, code string")
    facts_df = spark.createDataFrame([("A",), ("B",)], "code string")
    got = sorted((r.code, r.k) for r in lookup_key(facts_df, dim, {"code": "code"}, "k", unmatched="null").collect())
    assert got == [("A", 1), ("B", None)]


def test_receipts_and_invoices_are_signed(spark):
    from ledgerloom.plans.cleanse import order_history_lines
    from ledgerloom.plans.reports import receipt_invoice_balance
    cols = "ebeln string, ebelp string, vgabe string, gjahr string, belnr string, buzei string, shkzg string, menge string, ingestion_ts timestamp"
    ekbe = spark.createDataFrame([
        ("45", "10", "1", "2024", "5001", "1", "S", "10.000", TS),
        ("45", "10", "1", "2024", "5002", "1", "H", "4.000", TS),    # reversal of part of the receipt
        ("45", "10", "2", "2024", "6001", "1", "S", "6.000", TS),
        ("45", "10", "2", "2024", "6001", "1", "S", "6.000", TS),    # the same line loaded twice
    ], cols)
    items = spark.createDataFrame([("45", "10", Dec(8)), ("46", "10", Dec(3))], "ebeln string, ebelp string, menge decimal(18,4)")
    got = {r.ebeln: r for r in receipt_invoice_balance(items, order_history_lines(ekbe)).collect()}
    a, b = got["45"], got["46"]
    assert (a.received_qty, a.invoiced_qty, a.open_receipt_qty, a.uninvoiced_qty) == (Dec(6), Dec(6), Dec(2), Dec(0))
    assert (a.receipt_lines, a.invoice_lines) == (2, 1)
    assert (b.received_qty, b.open_receipt_qty, b.receipt_lines) == (Dec(0), Dec(3), 0)


def test_bridges_and_vintages_carry_the_keys_of_their_members(spark, tiny_dims):
    d = tiny_dims
    sales = spark.createDataFrame([("C2", M1), ("C1", M2), ("C2", M1), ("C1", "no master"), (None, M1)], "market string, material string")
    customers = dimensions.dim_customer(sales)
    bridge = dimensions.dim_customer_product(sales, customers, d["product"])
    assert sorted(map(tuple, bridge.collect())) == [(-1, -1, -1), (1, 1, 2), (2, 1, -1), (3, 2, 1)]
    plants = spark.createDataFrame([("P2", M1), ("P1", M2), ("P1", M1), ("P1", M1)], "werks string, matnr string")
    assert sorted(map(tuple, dimensions.dim_location_product(plants, d["location"], d["product"]).collect())) == [
        (-1, -1, -1), (1, 1, 1), (2, 1, 2), (3, 2, 1)]
    day = lambda m: dt.date(2025, m, 1)
    vintages = spark.createDataFrame([(M1, "C2", day(6), day(3), 3, Dec(9)), (M2, "elsewhere", day(6), day(5), 1, Dec(-1))],
                                     "material string, market string, target_date date, snapshot_date date, lag_months int, forecast_consensus decimal(18,4)")
    assert sorted(map(tuple, facts.fact_demand_forecast_snapshot(vintages, d["product"], customers).collect())) == [
        (20250601, 20250301, 1, 2, 9), (20250601, 20250501, 2, -1, -1)]


def test_reports_name_keys_and_never_mix_currencies(spark):
    orders = spark.createDataFrame(
        [(1, 1, Dec(10), Dec(4), Dec(6), Dec(100)), (1, 1, Dec(5), Dec(7), Dec(-2), Dec(50)), (1, 2, Dec(1), Dec(0), Dec(1), Dec(9)), (-1, -1, Dec(2), Dec(2), Dec(0), Dec(3))],
        "supplier_key long, currency_key long, order_quantity decimal(18,4), delivered_quantity decimal(38,4), open_quantity decimal(38,4), net_order_value decimal(38,4)")
    suppliers = spark.createDataFrame([(1, "S1"), (-1, "UNKNOWN")], "supplier_key long, supplier_id string")
    currencies = spark.createDataFrame([(1, "EUR"), (2, "USD"), (-1, "UNKNOWN")], "currency_key long, currency_code string")
    assert sorted(map(tuple, reports.open_po_by_supplier_currency(orders, suppliers, currencies).collect())) == [
        ("S1", "EUR", 2, 1, 15, 11, 4, 150), ("S1", "USD", 1, 1, 1, 0, 1, 9), ("UNKNOWN", "UNKNOWN", 1, 0, 2, 2, 0, 3)]
    stock = spark.createDataFrame([(1, 1, Dec(5), Dec(4), Dec(50)), (1, 2, Dec(3), Dec(3), Dec(0)), (1, 1, Dec(0), Dec(0), Dec(0)), (-1, -1, Dec(1), Dec(1), Dec(2))],
                                  "location_key long, product_key long, total_stock_qty decimal(20,4), available_stock_qty decimal(20,4), total_stock_value decimal(38,4)")
    plants = spark.createDataFrame([(1, "P1"), (-1, "UNKNOWN")], "location_key long, plant_code string")
    products = spark.createDataFrame([(1, "FERT"), (2, "FERT"), (-1, None)], "product_key long, mtart string")
    assert sorted(map(tuple, reports.inventory_value_by_plant(stock, plants, products).collect()), key=repr) == sorted(
        [("P1", "FERT", 3, 8, 7, 50, 1), ("UNKNOWN", None, 1, 1, 1, 2, 0)], key=repr)
