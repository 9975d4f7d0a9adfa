"""Runnable jobs: one function per warehouse query.

Each job takes a session and the folder holding the raw extracts (one
``<table>.parquet`` per extract) and returns a DataFrame.  Jobs that store
tables write them to the session's warehouse (see
:class:`ledgerloom.sources.catalog.Warehouse`) and return what they stored,
read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import LOAD_TS
from ledgerloom.operators.layout import table_statistics as record_statistics
from ledgerloom.plans import (
    budget,
    cleanse,
    demand_analysis,
    facts,
    history,
    incremental,
    kpis,
    order_flow,
    pipeline,
    planning,
    quality,
    rejects,
    reports,
    supply,
)
from ledgerloom.plans.model import DIMENSION_TABLES, FACT_TABLES, SILVER_TABLES, WarehouseModel
from ledgerloom.sources.catalog import Warehouse
from ledgerloom.session import scratch_dir
from ledgerloom.sources.raw import TableSource, parquet_folder
from ledgerloom.streaming import monthly_sales


def model_for(spark: SparkSession, source_dir: str, **kwargs) -> WarehouseModel:
    return WarehouseModel(parquet_folder(spark, source_dir), **kwargs)


def storing_model(spark: SparkSession, source_dir: str, warehouse: Warehouse, only: Collection[str] | None = None) -> WarehouseModel:
    """A model that stores each dimension on first use and goes on with the
    stored one.  Spark then knows its true size and broadcasts small ones,
    however large the tables they were derived from.  ``only`` names the
    dimensions that the job reads; facts get no keys of the others."""
    model = model_for(spark, source_dir)

    def stored(name: str) -> DataFrame | None:
        if only is not None and name not in only:
            return None
        kept = warehouse.overwrite(model.dimension(name), "gold", name)
        setattr(model, name, kept)
        return kept

    return WarehouseModel(model.raw, dims=stored)


# -- cleansed tables ------------------------------------------------------

def _silver(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Warehouse(spark).overwrite(model_for(spark, source_dir).silver_table(name), "silver", name)

    job.__name__ = name
    job.__doc__ = f"Stores the cleansed table {name} and returns it."
    return job


clean_material = _silver("clean_material")
clean_material_plant = _silver("clean_material_plant")
clean_stock = _silver("clean_stock")
clean_batch_stock = _silver("clean_batch_stock")
clean_valuation = _silver("clean_valuation")
clean_po_item = _silver("clean_po_item")
clean_po_header = _silver("clean_po_header")
po_delivery_rollup = _silver("po_delivery_rollup")
clean_demand_actual = _silver("clean_demand_actual")
clean_demand_forecast = _silver("clean_demand_forecast")
clean_inspection_lot = _silver("clean_inspection_lot")
usage_decision_rollup = _silver("usage_decision_rollup")
clean_forecast_snapshot = _silver("clean_forecast_snapshot")


def po_schedule_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and returns scheduled quantity and latest schedule date per order
    item."""
    rollup = cleanse.po_schedule_rollup(parquet_folder(spark, source_dir)("eket"))
    return Warehouse(spark).overwrite(rollup, "silver", "po_schedule_rollup")


def clean_supplier_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers seen on order headers, described from their orders."""
    return cleanse.clean_supplier_master(parquet_folder(spark, source_dir)("ekko"))


def clean_material_ledger_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and standard unit prices per material, valuation area and load
    month."""
    return cleanse.clean_material_ledger_price(parquet_folder(spark, source_dir)("mbew"))


# -- dimensions and facts -------------------------------------------------

def _dimension(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return storing_model(spark, source_dir, Warehouse(spark)).dimension(name)

    job.__name__ = name
    job.__doc__ = f"Stores the dimension {name}, with surrogate keys and its unknown row, and returns it."
    return job


dim_date = _dimension("dim_date")
dim_product = _dimension("dim_product")
dim_location = _dimension("dim_location")
dim_storage = _dimension("dim_storage")
dim_supplier = _dimension("dim_supplier")
dim_currency = _dimension("dim_currency")
dim_uom = _dimension("dim_uom")
dim_batch = _dimension("dim_batch")
dim_customer = _dimension("dim_customer")
dim_customer_product = _dimension("dim_customer_product")
dim_location_product = _dimension("dim_location_product")


def _fact(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        warehouse = Warehouse(spark)
        fact = storing_model(spark, source_dir, warehouse).fact(name)
        return warehouse.overwrite(fact, "gold", name, partition_by=("date_key",))

    job.__name__ = name
    job.__doc__ = f"Stores the fact {name}, partitioned by date key, and returns it."
    return job


fact_inventory = _fact("fact_inventory")
fact_purchase_order = _fact("fact_purchase_order")
fact_demand_actual = _fact("fact_demand_actual")
fact_demand_forecast = _fact("fact_demand_forecast")
fact_batch_release_extern = _fact("fact_batch_release_extern")
fact_batch_release_internal = _fact("fact_batch_release_internal")
fact_demand_forecast_snapshot = _fact("fact_demand_forecast_snapshot")


def inventory_month_end_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the cleansed stock and valuation histories and the month-end
    stock fact built from them, and returns the fact."""
    wh, raw = Warehouse(spark), parquet_folder(spark, source_dir)
    histories = pipeline.in_parallel({
        "clean_stock_history": lambda: wh.overwrite(cleanse.clean_stock_history(raw("mardh")), "silver", "clean_stock_history"),
        "clean_batch_stock_history": lambda: wh.overwrite(
            cleanse.clean_batch_stock_history(raw("mchbh")), "silver", "clean_batch_stock_history"),
        "clean_valuation_history": lambda: wh.overwrite(
            cleanse.clean_valuation_history(raw("mbewh")), "silver", "clean_valuation_history"),
    })
    m = storing_model(spark, source_dir, wh)
    fact = facts.fact_inventory_month_end_stock(
        *histories.values(), m.dim_product, m.dim_location, m.dim_storage, m.dim_batch)
    return wh.overwrite(fact, "gold", "fact_inventory_month_end_stock", partition_by=("date_key",))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and returns the product dimension with all earlier versions."""
    wh = Warehouse(spark)
    periods = history.product_history(parquet_folder(spark, source_dir)("mara"), storing_model(spark, source_dir, wh).dim_product)
    return wh.overwrite(periods, "gold", "product_history")


# -- reports --------------------------------------------------------------

def open_po_by_supplier_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open order quantity and value per supplier and currency."""
    m = storing_model(spark, source_dir, Warehouse(spark), only=("dim_supplier", "dim_currency"))
    return reports.open_po_by_supplier_currency(m.fact_purchase_order, m.dim_supplier, m.dim_currency)


def inventory_value_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock quantity and value per plant and material type."""
    m = storing_model(spark, source_dir, Warehouse(spark), only=("dim_location", "dim_product"))
    return reports.inventory_value_by_plant(m.fact_inventory, m.dim_location, m.dim_product)


def receipt_invoice_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received and invoiced quantity per order item, signed by debit/credit."""
    m = model_for(spark, source_dir)
    return reports.receipt_invoice_balance(m.clean_po_item, cleanse.order_history_lines(m.raw("ekbe")))


def supplier_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered quantity and lateness of receipts per supplier and month."""
    m = model_for(spark, source_dir)
    return reports.supplier_delivery_performance(
        m.clean_po_item, m.clean_po_header, m.clean_material_plant, cleanse.order_history_lines(m.raw("ekbe")))


def receipt_to_invoice_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts matched with invoices per order item, first in first out."""
    return order_flow.receipt_to_invoice_days(cleanse.order_history_lines(parquet_folder(spark, source_dir)("ekbe")))


def stock_value_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes in month-end stock value, explained by quantity and price."""
    raw = parquet_folder(spark, source_dir)
    return history.stock_value_change(
        cleanse.clean_stock_history(raw("mardh")), cleanse.clean_batch_stock_history(raw("mchbh")), cleanse.clean_valuation_history(raw("mbewh")))


def inspection_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect rate and days to decision per plant, month and usage decision."""
    m = model_for(spark, source_dir)
    return reports.inspection_quality_report(m.clean_inspection_lot, m.usage_decision_rollup)


def stock_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock against safety stock and future demand per material."""
    m = model_for(spark, source_dir)
    return reports.stock_coverage(
        m.clean_stock, m.clean_batch_stock, m.clean_material_plant, m.clean_demand_forecast, m.last_actual_month)


def supply_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per material and future month, from orders due and demand."""
    m = model_for(spark, source_dir)
    due = supply.open_items(m.clean_po_item, cleanse.order_history_lines(m.raw("ekbe")), cleanse.po_schedule_rollup(m.raw("eket")))
    return supply.supply_projection(
        m.clean_stock, m.clean_batch_stock, m.clean_material_plant, m.clean_demand_forecast, due, m.last_actual_month)


def calendar_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one mergeable summary per month and derives active customers and
    receipt delays per month, quarter and year from these."""
    m = model_for(spark, source_dir)
    monthly = demand_analysis.monthly_activity(m.clean_demand_actual, cleanse.order_history_lines(m.raw("ekbe")), m.clean_po_header)
    return demand_analysis.calendar_activity_summary(Warehouse(spark).overwrite(monthly, "gold", "monthly_activity"))


# -- KPIs -----------------------------------------------------------------

def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals and forecasts side by side per month, material and market."""
    m = model_for(spark, source_dir)
    return kpis.drill_across(m.clean_demand_actual, m.clean_demand_forecast)


def total_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history per calendar year."""
    return kpis.total_sales_history(model_for(spark, source_dir).clean_demand_actual)


def fca_consensus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly accuracy of the consensus forecast."""
    return kpis.fca_monthly(model_for(spark, source_dir).monthly, "consensus")


def fca_ibp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly accuracy of the planning (IBP) forecast."""
    return kpis.fca_monthly(model_for(spark, source_dir).monthly, "ibp")


def budget_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly actual over budget."""
    return kpis.budget_attainment(model_for(spark, source_dir).monthly)


def _lag_monthly(spark: SparkSession, source_dir: str, lag: int) -> DataFrame:
    m = model_for(spark, source_dir)
    cells = kpis.cell_measures(m.clean_demand_actual, m.clean_demand_forecast, m.clean_forecast_snapshot, (lag,))
    return kpis.monthly_measures(cells, (lag,))


def fca_lag3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly accuracy of the consensus as planned three months earlier."""
    return kpis.fca_lag(_lag_monthly(spark, source_dir, 3), 3)


def fca_lag6(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly accuracy of the consensus as planned six months earlier."""
    return kpis.fca_lag(_lag_monthly(spark, source_dir, 6), 6)


def actual_vs_forecast_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly actual, consensus, planning forecast and budget."""
    return kpis.actual_vs_forecast_trend(model_for(spark, source_dir).monthly)


def fca_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consensus and planning accuracy per material."""
    m = model_for(spark, source_dir)
    return kpis.fca_by(m.cells, m.last_actual_month, "material")


def fca_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consensus and planning accuracy per market."""
    m = model_for(spark, source_dir)
    return kpis.fca_by(m.cells, m.last_actual_month, "market")


def variance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly variance of actuals against consensus."""
    m = model_for(spark, source_dir)
    return kpis.variance_trend(m.monthly, m.last_actual_month)


def ibp_vs_consensus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planning forecast against consensus per month."""
    return kpis.ibp_vs_consensus(model_for(spark, source_dir).monthly)


def forecast_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement of the consensus between successive vintages."""
    return kpis.forecast_stability(model_for(spark, source_dir).clean_forecast_snapshot)


def year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly actuals with their running total in the year."""
    return kpis.year_to_date(model_for(spark, source_dir).clean_demand_actual)


def trailing_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals over the trailing three calendar months."""
    return kpis.trailing_period(model_for(spark, source_dir).clean_demand_actual, 3)


def sliced_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals per market for finished products in the first half of 2025."""
    m = model_for(spark, source_dir)
    return kpis.sliced_measure(m.clean_demand_actual, m.clean_material, 2025, range(1, 7), "FERT")


def drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals and consensus accuracy down year, quarter and month."""
    m = model_for(spark, source_dir)
    return kpis.drill_down(m.cells, m.last_actual_month)


def forecast_kpi_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline forecast KPIs per month plus an overall row."""
    m = model_for(spark, source_dir)
    return kpis.forecast_kpi_dashboard(m.monthly_with_lags, m.last_actual_month)


def forecast_kpis_by_material_group(spark: SparkSession, source_dir: str, years: Sequence[int] | None = None,
                                    months: Sequence[int] | None = None) -> DataFrame:
    """Headline forecast KPIs per material type and group, for all months
    with actuals or only those of the given years and months."""
    m = model_for(spark, source_dir)
    return kpis.kpis_by_material_group(m.cells_with_lags, m.clean_material, m.last_actual_month, years, months)


def forecast_value_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a baseline forecast made from earlier sales and compares the
    consensus with it."""
    m = model_for(spark, source_dir)
    baseline = Warehouse(spark).overwrite(demand_analysis.baseline_forecast(m.cells, m.last_actual_month), "gold", "baseline_forecast")
    return demand_analysis.forecast_value_added(baseline)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in classes A, B and C by their share of revenue."""
    return demand_analysis.product_abc_classes(model_for(spark, source_dir).clean_demand_actual)


def sales_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months with unusual sales of a product in a market."""
    return demand_analysis.sales_outliers(model_for(spark, source_dir).clean_demand_actual)


def budget_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the budget broken down to products, and beside it which month and
    market totals are met."""
    m, wh = model_for(spark, source_dir), Warehouse(spark)
    cells = wh.overwrite(budget.budget_cells(m.clean_demand_forecast, m.last_actual_month), "gold", "budget_cells")
    fitted = wh.overwrite(budget.budget_breakdown(cells), "gold", "budget_breakdown")
    wh.overwrite(budget.budget_totals(fitted), "gold", "budget_totals")
    return fitted.select("material", "market", "period_date", "consensus_demand", "fitted_qty")


# -- planning transformations ---------------------------------------------

def unpivot_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw forecast vintages in long form."""
    return planning.unpivot_snapshots(parquet_folder(spark, source_dir)("demand_forecast"))


def snapshot_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consensus against the vintages of one to three months earlier."""
    return planning.snapshot_variance(model_for(spark, source_dir).latest_demand_forecast)


# -- quality checks -------------------------------------------------------

def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every cleansed table."""
    m = model_for(spark, source_dir)
    return quality.check_row_counts({name: m.silver_table(name) for name in SILVER_TABLES})


class _Facts(Mapping):
    """Facts of a model, built only when a check asks for them."""

    def __init__(self, model: WarehouseModel):
        self._model = model

    def __getitem__(self, name: str) -> DataFrame:
        return self._model.fact(name)

    def __iter__(self):
        return iter(FACT_TABLES)

    def __len__(self) -> int:
        return len(FACT_TABLES)


def _facts(m: WarehouseModel) -> Mapping[str, DataFrame]:
    return _Facts(m)


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with missing or unknown required keys."""
    m = storing_model(spark, source_dir, Warehouse(spark),
                      only=("dim_product", "dim_customer", "dim_supplier", "dim_location", "dim_batch"))
    return quality.check_null_keys(_facts(m))


def check_duplicate_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key groups with more than one fact row."""
    m = storing_model(spark, source_dir, Warehouse(spark))
    return quality.check_duplicate_grain(_facts(m))


def check_negative_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative sales quantities and negative total stock."""
    m = storing_model(spark, source_dir, Warehouse(spark), only=())
    return quality.check_negative_measures(_facts(m))


def check_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals whose date key is missing from the calendar."""
    m = model_for(spark, source_dir)
    return quality.check_orphan_keys(facts.demand_actual_rows(m.clean_demand_actual), m.dim_date)


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total quantity and revenue of the actuals fact."""
    return quality.control_totals(facts.demand_actual_rows(model_for(spark, source_dir).clean_demand_actual))


def cleansing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and returns the raw values that cleansing reads as NULL."""
    return Warehouse(spark).overwrite(
        rejects.cleansing_rejects(parquet_folder(spark, source_dir)), "silver", "cleansing_rejects")


# -- stored layers --------------------------------------------------------

def silver_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores every cleansed table and returns their row counts."""
    return pipeline.silver_cleanse(parquet_folder(spark, source_dir), Warehouse(spark))


#: Load times (UTC) at which the incremental job splits the raw rows by default.
LOAD_ENDS = (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 9), dt.datetime(2026, 7, 15, 12))


def loads_by_time(raw: TableSource, ends: Sequence[dt.datetime]) -> list[TableSource]:
    """The raw tables as one load up to each of ``ends`` (itself excluded) and
    one for the rest."""
    at = [F.timestamp_micros(F.lit(int(end.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)) for end in ends]

    def load(first: int) -> TableSource:
        def read(name: str) -> DataFrame:
            rows = raw(name)
            if first > 0:
                rows = rows.where(F.col(LOAD_TS) >= at[first - 1])
            return rows.where(F.col(LOAD_TS) < at[first]) if first < len(at) else rows

        return read

    return [load(i) for i in range(len(ends) + 1)]


def silver_incremental_load(spark: SparkSession, source_dir: str, ends: Sequence[dt.datetime] = LOAD_ENDS) -> DataFrame:
    """Builds the cleansed layer from the first load and brings it up to date
    with each later one; returns rows and totals of every table after each."""
    return incremental.run_loads(loads_by_time(parquet_folder(spark, source_dir), ends), Warehouse(spark))


def monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales kept current from a stream of raw actuals."""
    folder, schema = scratch_dir(spark, "monthly-sales"), parquet_folder(spark, source_dir)("demand_actual").schema
    # As a pattern, the path may be a single file; a stream's plain path may not.
    monthly_sales.update_monthly_sales(spark, f"{source_dir.rstrip('/')}/{{demand_actual.parquet}}", folder, schema)
    return monthly_sales.read_monthly_sales(spark, folder)


def gold_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores every dimension and returns rows and greatest key of each."""
    return pipeline.gold_dimensions(model_for(spark, source_dir), Warehouse(spark))


def _stored_facts(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    """Stores the cleansed layer and builds dimensions and facts from it, so
    that every extract is cleaned once."""
    wh = Warehouse(spark)
    pipeline.silver_cleanse(parquet_folder(spark, source_dir), wh).collect()
    m = pipeline.stored_model(wh)
    pipeline.gold_dimensions(m, wh).collect()
    return wh, pipeline.gold_facts(m, wh)


def gold_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores every fact, partitioned by date key, and returns their sizes."""
    return _stored_facts(spark, source_dir)[1]


def gold_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the model, then stores and returns the quality findings."""
    wh, built = _stored_facts(spark, source_dir)
    built.collect()
    return pipeline.gold_quality_checks(wh)


def gold_layout_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the model, clusters five facts and analyses three."""
    wh, built = _stored_facts(spark, source_dir)
    built.collect()
    return pipeline.gold_layout_maintenance(wh)


def cluster_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the actuals fact, rewrites it clustered on product and
    customer, and returns the rows read back from the new copy."""
    wh = Warehouse(spark)
    fact = storing_model(spark, source_dir, wh).fact_demand_actual
    wh.overwrite(fact, "gold", "fact_demand_actual", partition_by=("date_key",))
    return pipeline.cluster_fact(wh, "fact_demand_actual", pipeline.CLUSTER_KEYS["fact_demand_actual"], fact.columns)


def table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the three analysed facts, records their statistics and returns
    the recorded row counts."""
    wh = Warehouse(spark)
    m = storing_model(spark, source_dir, wh)
    frames = {name: m.fact(name) for name in pipeline.ANALYSED_FACTS}

    def store_and_analyse(name: str) -> DataFrame:
        wh.overwrite(frames[name], "gold", name, partition_by=("date_key",))
        return record_statistics(spark, wh.qualified("gold", name))

    analysed = pipeline.in_parallel({name: (lambda n=name: store_and_analyse(n)) for name in frames})
    return pipeline.union_all(list(analysed.values()))


def audit_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the cleansed layer, dimensions and facts, then audits every
    stored column."""
    wh, built = _stored_facts(spark, source_dir)
    built.collect()
    return pipeline.audit_tables(wh, {"silver": SILVER_TABLES, "gold": DIMENSION_TABLES + FACT_TABLES})

