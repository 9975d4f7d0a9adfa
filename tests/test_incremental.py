"""Loads merged one by one, and as a stream, against a rebuild from all rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import incremental
from ledgerloom.plans.cleanse import SILVER_BUILDERS
from ledgerloom.sources.catalog import Warehouse
from ledgerloom.sources.raw import parquet_folder
from ledgerloom.streaming import monthly_sales

ENDS = (dt.datetime(2026, 7, 9), dt.datetime(2026, 7, 15, 12))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tables_equal_a_rebuild_whatever_the_order_of_loads(spark, odd_dir, scratch):
    raw = parquet_folder(spark, odd_dir)
    old, middle, new = jobs.loads_by_time(raw, ENDS)
    wh = Warehouse(spark, root=scratch, prefix="late_")
    for number, load in enumerate((new, old, middle, new)):  # the newest comes first, and again
        incremental.apply_load(load, wh, first=number == 0)
    for name, (source, builder) in SILVER_BUILDERS.items():
        assert rows_of(wh.read("silver", name)) == rows_of(builder(raw(source))), name


def test_controls_after_each_load(spark, sample_dir):
    got = {(r.load_no, r.table_name): (r.row_count, r.control_total) for r in jobs.silver_incremental_load(spark, sample_dir).collect()}
    assert len(got) == 4 * len(SILVER_BUILDERS)
    raw = parquet_folder(spark, sample_dir)
    for load_no, end in enumerate([*jobs.LOAD_ENDS, dt.datetime(2100, 1, 1)], start=1):
        for name, amounts in (("clean_po_item", ["menge", "netpr", "netwr"]), ("usage_decision_rollup", []), ("po_delivery_rollup", ["delivered_qty"])):
            source, builder = SILVER_BUILDERS[name]
            clean = builder(raw(source).where(F.col("ingestion_ts") < F.lit(end)))
            sums = clean.agg(F.count("*"), *[F.sum(c) for c in amounts]).first()
            assert got[load_no, name] == (sums[0], sum(x or 0 for x in sums[1:])), (load_no, name)


def test_stream_survives_restarts_and_late_loads(spark, odd_dir, scratch):
    actuals = parquet_folder(spark, odd_dir)("demand_actual")
    landing, folder = f"{scratch}/landing", f"{scratch}/sales"
    oldest, *_, newest = parts = [actuals.where(F.pmod(F.hash("material", "ingestion_ts"), F.lit(4)) == i) for i in range(4)]
    for part in (newest, *parts[1:-1], newest, oldest):
        part.coalesce(2).write.mode("append").parquet(landing)
        monthly_sales.update_monthly_sales(spark, landing, folder, actuals.schema, max_files_per_trigger=1)
    assert rows_of(monthly_sales.read_monthly_sales(spark, folder)) == rows_of(monthly_sales.monthly_totals(actuals))
    clean = SILVER_BUILDERS["clean_demand_actual"][1](actuals).where("period_date IS NOT NULL")
    want = clean.groupBy("period_date").agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).alias("q"), F.count("*").alias("n"))
    assert [r[:3] for r in rows_of(monthly_sales.monthly_totals(actuals))] == rows_of(want)


def test_stream_job_counts_restated_cells(spark, sample_dir):
    rows = jobs.monthly_sales_stream(spark, sample_dir).collect()
    assert len({r.period_date for r in rows}) == len(rows) and sum(r.restated_cells for r in rows) > 0
