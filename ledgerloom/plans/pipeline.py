"""The layer pipeline: raw extracts -> cleansed tables -> dimensions ->
facts -> quality checks and KPIs, each layer reading only what the previous
one stored.

Every layer replaces its tables whole, and no transformation reads the
clock (the load timestamp and the ``as_of`` date are parameters), so a run
stopped after any layer can be restarted from the beginning or from the
failed layer and leaves the same stored tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.layout import clustered, table_statistics
from ledgerloom.plans import kpis, quality
from ledgerloom.plans.cleanse import stored_versions
from ledgerloom.plans.dimensions import DEFAULT_AS_OF, DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from ledgerloom.plans.model import DIMENSION_TABLES, FACT_TABLES, SILVER_TABLES, WarehouseModel
from ledgerloom.sources.catalog import Warehouse, open_folders
from ledgerloom.sources.csv import ingest_directories
from ledgerloom.sources.raw import TableSource

# Facts with a date for every day.  Their rows are shuffled before they are
# written, so that few tasks write to the same of several thousand folders.  The
# others have a date a month or a single one: each task writes its own rows there.
DAILY_FACTS = ("fact_purchase_order", "fact_batch_release_extern", "fact_batch_release_internal")
# Dates that a task writes to at once: more than ten years of months.
OPEN_DATES = 128
# Keys each fact is clustered on.
CLUSTER_KEYS = {
    "fact_demand_actual": ("product_key", "customer_key"),
    "fact_demand_forecast": ("product_key", "customer_key"),
    "fact_purchase_order": ("product_key", "supplier_key", "location_key"),
    "fact_batch_release_extern": ("product_key", "location_key", "batch_key"),
    "fact_inventory": ("product_key", "location_key"),
}
# Facts whose table statistics are recorded for the optimiser.
ANALYSED_FACTS = ("fact_demand_actual", "fact_purchase_order", "fact_batch_release_extern")

DIMENSION_KEYS = {
    "dim_date": "date_key", "dim_product": "product_key", "dim_location": "location_key",
    "dim_storage": "storage_key", "dim_supplier": "supplier_key", "dim_currency": "currency_key",
    "dim_uom": "uom_key", "dim_batch": "batch_key", "dim_customer": "customer_key",
    "dim_customer_product": "customer_product_key", "dim_location_product": "location_product_key",
}

# Dimensions that look members up in other dimensions; they are built after
# the others are stored.
DEPENDENT_DIMENSIONS = ("dim_storage", "dim_customer_product", "dim_location_product")
# Independent table writes submitted at once.  Spark runs jobs from separate
# threads concurrently, which overlaps the per-file work of partitioned
# writes and the small jobs of the surrogate-key layouts.
PARALLEL_WRITES = 4

LAYER_ORDER = ("bronze", "silver", "gold_dimensions", "gold_facts", "gold_quality", "kpis")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_cleanse(raw: TableSource, warehouse: Warehouse) -> DataFrame:
    """Builds and stores every cleansed table, then stores and returns their
    row counts computed on the stored tables."""
    frames = stored_versions(raw)
    in_parallel({name: (lambda n=name: warehouse.overwrite(frames[n], "silver", n)) for name in SILVER_TABLES})
    counts = quality.check_row_counts({n: warehouse.read("silver", n) for n in SILVER_TABLES})
    return warehouse.overwrite(counts, "silver", "check_row_counts")


def in_parallel(tasks: dict[str, Callable[[], DataFrame]], workers: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    """Runs independent write jobs from a small thread pool; results keep the
    order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def gold_dimensions(model: WarehouseModel, warehouse: Warehouse) -> DataFrame:
    """Builds and stores every dimension and bridge of ``model``; returns per
    dimension its rows and greatest key.  Independent dimensions are built
    together; the ones that look up other dimensions follow, reading the
    stored copies."""
    stored = {}
    for wave in ([n for n in DIMENSION_TABLES if n not in DEPENDENT_DIMENSIONS], list(DEPENDENT_DIMENSIONS)):
        built = in_parallel({
            name: (lambda n=name: warehouse.overwrite(model.dimension(n), "gold", n)) for name in wave
        })
        for name, df in built.items():
            setattr(model, name, df)
        stored.update(built)
    return union_all([
        stored[name].agg(F.count(F.lit(1)).alias("row_count"), F.max(DIMENSION_KEYS[name]).cast("long").alias("max_key"))
        .select(F.lit(name).alias("dimension_name"), "row_count", "max_key")
        for name in DIMENSION_TABLES
    ])


def gold_facts(model: WarehouseModel, warehouse: Warehouse) -> DataFrame:
    """Rewrites every fact of ``model``, partitioned by
    ``date_key`` (facts are written concurrently); returns per fact its rows
    and distinct date keys.  Only daily facts are shuffled for the write."""
    frames = {name: model.fact(name) for name in FACT_TABLES}

    def store(names: Sequence[str], balance: bool) -> dict[str, DataFrame]:
        return in_parallel({
            name: (lambda n=name: warehouse.overwrite(frames[n], "gold", n, partition_by=("date_key",), balance=balance))
            for name in names
        })

    stored = store(DAILY_FACTS, balance=True)
    with open_folders(warehouse.spark, OPEN_DATES):
        stored |= store([n for n in FACT_TABLES if n not in DAILY_FACTS], balance=False)
    stored = {name: stored[name] for name in FACT_TABLES}
    for name, df in stored.items():
        setattr(model, name, df)
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("date_key").alias("date_keys"))
        .select(F.lit(name).alias("fact_name"), "row_count", "date_keys")
        for name, df in stored.items()
    ])


def stored_model(warehouse: Warehouse, as_of: dt.date = DEFAULT_AS_OF, with_dimensions: bool = False,
                 calendar_start: dt.date = DEFAULT_CALENDAR_START,
                 calendar_end: dt.date = DEFAULT_CALENDAR_END) -> WarehouseModel:
    """A model over the stored cleansed layer (and stored dimensions)."""
    return WarehouseModel(None, as_of, calendar_start, calendar_end, silver=warehouse.source("silver"),
                          dims=warehouse.source("gold") if with_dimensions else None)


def quality_checks(facts: dict[str, DataFrame], dim_date: DataFrame) -> dict[str, DataFrame]:
    return {
        "check_null_keys": quality.check_null_keys(facts),
        "check_duplicate_grain": quality.check_duplicate_grain(facts),
        "check_negative_measures": quality.check_negative_measures(facts),
        "check_orphan_keys": quality.check_orphan_keys(facts["fact_demand_actual"], dim_date),
        "control_totals": quality.control_totals(facts["fact_demand_actual"]),
    }


def gold_quality_checks(warehouse: Warehouse) -> DataFrame:
    """Runs the data-quality checks on the stored model and stores them as
    one result table.  Findings are reported, never raised."""
    facts = {n: warehouse.read("gold", n) for n in FACT_TABLES}
    checks = quality_checks(facts, warehouse.read("gold", "dim_date"))
    findings = quality.quality_findings(
        checks["check_null_keys"], checks["check_duplicate_grain"], checks["check_negative_measures"],
        checks["check_orphan_keys"], checks["control_totals"])
    return warehouse.overwrite(findings, "gold", "quality_checks")


def cluster_fact(warehouse: Warehouse, name: str, keys: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Rewrites a stored fact with rows clustered on ``keys`` inside each
    ``date_key`` partition.  The result has ``columns`` in that order (by
    default the stored table's)."""
    current = warehouse.read("gold", name)
    if columns:
        current = current.select(*columns)
    return warehouse.overwrite(clustered(current, keys), "gold", name, partition_by=("date_key",), balance=False)


def gold_layout_maintenance(warehouse: Warehouse, cluster_keys: dict[str, Sequence[str]] = CLUSTER_KEYS,
                            analysed: Sequence[str] = ANALYSED_FACTS) -> DataFrame:
    """Clusters facts on their main keys (concurrently) and records
    statistics; returns per clustered fact the rows before and after and
    whether statistics were recorded."""
    spark = warehouse.spark

    def maintain(name: str):
        before = warehouse.read("gold", name).count()
        after = cluster_fact(warehouse, name, cluster_keys[name]).count()
        if name in analysed:
            table_statistics(spark, warehouse.qualified("gold", name)).collect()
        return name, before, after, name in analysed

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        results = list(pool.map(maintain, cluster_keys))
    return spark.createDataFrame(
        results, "fact_name string, rows_before bigint, rows_after bigint, statistics_recorded boolean")


def audit_tables(warehouse: Warehouse, tables: dict[str, Sequence[str]]) -> DataFrame:
    """One row per stored column: Spark type, partition flag, the table's
    rows and the column's NULLs.  ``tables`` maps a layer to table names.
    Each table is scanned once; all tables run as one job."""
    spark = warehouse.spark
    frames = []
    for layer, names in tables.items():
        for name in names:
            columns = spark.catalog.listColumns(warehouse.qualified(layer, name))
            df = warehouse.read(layer, name)
            per_column = F.array(*[
                F.struct(F.lit(c.name).alias("column_name"), F.lit(c.dataType).alias("data_type"),
                         F.lit(bool(c.isPartition)).alias("is_partition"),
                         F.col(f"_n{i}").alias("null_count"))
                for i, c in enumerate(columns)
            ])
            counted = df.agg(F.count(F.lit(1)).alias("row_count"),
                             *[F.count_if(F.col(c.name).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
            frames.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.inline(per_column)).select(
                "table_name", "column_name", "data_type", "is_partition", "row_count", "null_count"))
    return warehouse.overwrite(union_all(frames), "gold", "audit_tables")


def stored_dashboard(warehouse: Warehouse) -> DataFrame:
    """The headline forecast KPIs computed from the stored cleansed layer.  The
    measures of each month are stored first: the rows per month and the overall
    row both need them, and would otherwise each aggregate all cells."""
    model = stored_model(warehouse)
    monthly = warehouse.overwrite(model.monthly_with_lags, "gold", "monthly_measures")
    return kpis.forecast_kpi_dashboard(monthly, model.last_actual_month)


def run_warehouse(spark: SparkSession, landing_folders: Sequence[str], warehouse: Warehouse,
                  load_ts: dt.datetime, as_of: dt.date = DEFAULT_AS_OF, start_at: str = "bronze") -> DataFrame:
    """End-to-end run from landed CSV extracts to the forecast KPIs.

    ``start_at`` resumes from a layer (one of ``LAYER_ORDER``) after a stop;
    earlier layers are taken as stored.  Returns the dashboard rows read from
    the stored layers.
    """
    steps = LAYER_ORDER[LAYER_ORDER.index(start_at):]
    if "bronze" in steps:
        ingest_directories(spark, landing_folders, warehouse, load_ts).collect()
    if "silver" in steps:
        silver_cleanse(warehouse.source("bronze"), warehouse).collect()
    if "gold_dimensions" in steps:
        gold_dimensions(stored_model(warehouse, as_of), warehouse).collect()
    if "gold_facts" in steps:
        gold_facts(stored_model(warehouse, as_of, with_dimensions=True), warehouse).collect()
    if "gold_quality" in steps:
        gold_quality_checks(warehouse).collect()
    return stored_dashboard(warehouse)
