"""Sources, sinks and stored layers: CSV ingestion, the append stream,
clustering, statistics and the layer pipeline."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import pipeline
from ledgerloom.plans.model import FACT_TABLES
from ledgerloom.sources.catalog import Warehouse
from ledgerloom.sources.raw import ERP_TABLES, PLANNING_TABLES, parquet_folder
from ledgerloom.streaming.bronze_stream import ingest_landed_files

LOAD = dt.datetime(2026, 7, 15, 2, 0)


def _land(spark, folder, root):
    read = parquet_folder(spark, folder)
    for sub, tables in (("erp", ERP_TABLES), ("planning", PLANNING_TABLES)):
        for t in tables:
            df = read(t).drop("ingestion_ts")
            df.toDF(*[f" {c.upper()} " for c in df.columns]).write.options(
                header="true", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false",
                ignoreTrailingWhiteSpace="false").csv(f"{root}/{sub}/{t.upper()}.csv")
    return [f"{root}/erp", f"{root}/planning"]


def test_append_stream_restarts_without_loss_or_repeats(spark, scratch):
    cols = ["period", "material", "market", "actual_qty", "net_actual_qty", "actual_revenue"]
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    os.makedirs(landing)
    # Made-up daily extracts; the last line of the second file is malformed.
    days = {
        "d1.csv": 'period,material,market,actual_qty,net_actual_qty,actual_revenue\n202401,1,C1,5.000,5.000,1.00\n202401,1,C1,5.000,5.000,1.00\n',
        "d2.csv": 'period,material,market,actual_qty,net_actual_qty,actual_revenue\n202402,2,C2,"1,5",1,1\n202402,broken\n',
        "d3.csv": 'period,material,market,actual_qty,net_actual_qty,actual_revenue\n202403,3,C3,3,3,3\n',
    }
    for name in ("d1.csv", "d2.csv"):
        with open(f"{landing}/{name}", "w") as fh:
            fh.write(days[name])
    ingest_landed_files(spark, landing, cols, table, ckpt)
    assert spark.read.parquet(table).count() == 4
    with open(f"{landing}/d3.csv", "w") as fh:
        fh.write(days["d3.csv"])
    ingest_landed_files(spark, landing, cols, table, ckpt)
    ingest_landed_files(spark, landing, cols, table, ckpt)
    rows = spark.read.parquet(table)
    assert rows.count() == 5
    assert rows.filter(F.col("material") == "broken").first().market is None
    assert rows.filter(F.col("actual_qty") == "1,5").count() == 1


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    sample = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    wh = Warehouse(spark, root=root, prefix="t2_")
    pipeline.silver_cleanse(parquet_folder(spark, sample), wh).collect()
    model = pipeline.stored_model(wh)
    pipeline.gold_dimensions(model, wh).collect()
    pipeline.gold_facts(model, wh).collect()
    return wh


def test_facts_are_partitioned_by_date_key(spark, built):
    for name in FACT_TABLES:
        cols = spark.catalog.listColumns(built.qualified("gold", name))
        assert [c.name for c in cols if c.isPartition] == ["date_key"]


def test_clustering_keeps_rows(spark, built):
    before = built.read("gold", "fact_purchase_order")
    snapshot = spark.createDataFrame(before.collect(), before.schema)
    after = pipeline.cluster_fact(built, "fact_purchase_order", pipeline.CLUSTER_KEYS["fact_purchase_order"])
    assert after.count() == snapshot.count()
    assert after.exceptAll(snapshot.select(after.columns)).count() == 0
    assert snapshot.select(after.columns).exceptAll(after).count() == 0


def test_statistics_record_row_counts(spark, built):
    from ledgerloom.operators.layout import table_statistics
    row = table_statistics(spark, built.qualified("gold", "fact_demand_actual")).first()
    assert row.row_count == built.read("gold", "fact_demand_actual").count()


def test_quality_checks_and_audit(spark, built):
    checks = {(r.check_name, r.table_name, r.measure): r.value for r in pipeline.gold_quality_checks(built).collect()}
    assert len(checks) == 10
    audit = pipeline.audit_tables(built, {"gold": ("fact_demand_actual", "dim_customer")})
    rows = {(r.table_name, r.column_name): r for r in audit.collect()}
    assert rows[("fact_demand_actual", "date_key")].is_partition
    assert rows[("dim_customer", "customer_key")].data_type == "bigint"
    assert rows[("dim_customer", "customer_id")].null_count == 0


def test_full_run_resumes_from_a_layer(spark, sample_dir, scratch):
    folders = _land(spark, sample_dir, f"{scratch}/landing")
    wh = Warehouse(spark, root=f"{scratch}/wh", prefix="t3_")
    full = sorted(map(tuple, pipeline.run_warehouse(spark, folders, wh, LOAD).collect()), key=repr)
    facts_before = wh.read("gold", "fact_purchase_order").count()
    resumed = sorted(map(tuple, pipeline.run_warehouse(spark, folders, wh, LOAD, start_at="gold_facts").collect()), key=repr)
    assert resumed == full and len(full) > 1
    assert wh.read("gold", "fact_purchase_order").count() == facts_before
    assert wh.read("gold", "quality_checks").count() == 10


def test_earlier_results_outlive_a_rewrite(spark, scratch):
    first, second = (Warehouse(spark, root=f"{scratch}/wh", prefix="t4_") for _ in range(2))
    old = first.overwrite(spark.range(5), "gold", "numbers")
    new = second.overwrite(spark.range(9), "gold", "numbers")
    assert (old.count(), new.count(), first.read("gold", "numbers").count()) == (5, 9, 5)
    assert spark.table("t4_gold.numbers").count() == 9


def test_new_process_finds_stored_tables(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh", prefix="t5_")
    wh.overwrite(spark.range(3), "silver", "numbers")
    wh.overwrite(spark.range(4).selectExpr("id", "id % 2 AS date_key"), "silver", "numbers", partition_by=("date_key",))
    os.makedirs(f"{scratch}/wh/t5_silver/numbers/build-00000009-stopped")
    # The catalog of a new process does not know the table; its files are there.
    spark.sql("DROP TABLE t5_silver.numbers")
    again = Warehouse(spark, root=f"{scratch}/wh", prefix="t5_")
    assert sorted(map(tuple, again.read("silver", "numbers").collect())) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    with pytest.raises(ValueError):
        again.read("silver", "other")


def test_jobs_store_what_they_return(spark, sample_dir):
    from ledgerloom import jobs
    fact = jobs.fact_purchase_order(spark, sample_dir)
    stored = spark.table("gold.fact_purchase_order")
    assert stored.select(fact.columns).exceptAll(fact).count() == 0 and stored.count() == fact.count() > 0
    assert [c.name for c in spark.catalog.listColumns("gold.fact_purchase_order") if c.isPartition] == ["date_key"]
    assert jobs.clean_stock(spark, sample_dir).count() == spark.table("silver.clean_stock").count() > 0


def test_large_stock_values_are_rounded_once(spark):
    from ledgerloom.plans.facts import stock_value
    row = spark.sql("SELECT 100000000000049.9999BD AS q, 0.000001BD AS c, -2.50005BD AS n, 1.0BD AS one").select(
        stock_value(F.col("q"), F.col("c")), stock_value(F.col("one"), F.col("n"))).first()
    assert [str(v) for v in row] == ["100000000.0000", "-2.5001"]


def test_clustering_follows_the_row_count_and_splits_equal_keys(spark):
    from ledgerloom.operators.layout import clustered
    rows = spark.range(4000).selectExpr("20250101 AS date_key", "-1L AS product_key", "-1L AS customer_key", "id AS qty")
    out = clustered(rows, ("product_key", "customer_key"), rows_per_range=200)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000
    assert out.exceptAll(rows).isEmpty()


def test_layout_maintenance_keeps_every_row(spark, sample_dir):
    from ledgerloom import jobs
    warehouse = Warehouse(spark)
    jobs.gold_facts(spark, sample_dir).collect()
    before = {name: warehouse.read("gold", name) for name in pipeline.CLUSTER_KEYS}
    # An earlier build stays readable while and after it is replaced.
    report = {r.fact_name: r for r in pipeline.gold_layout_maintenance(warehouse).collect()}
    assert set(report) == set(before)
    for name, old in before.items():
        new = warehouse.read("gold", name).select(*old.columns)
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
        assert report[name].rows_before == report[name].rows_after == old.count()
        assert report[name].statistics_recorded == (name in pipeline.ANALYSED_FACTS)


def test_partitioned_table_without_rows(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh", prefix="t7_")
    nothing = spark.createDataFrame([], "qty decimal(18,4), date_key int, name string")
    stored = wh.overwrite(nothing, "gold", "fact", partition_by=("date_key",))
    assert stored.dtypes == nothing.dtypes and stored.count() == 0 == spark.table(wh.qualified("gold", "fact")).count()


def test_dates_are_shared_evenly_and_a_hot_one_is_split(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh", prefix="t8_")
    rows = spark.range(40_000).selectExpr("id", "CAST(IF(id % 2 = 0, 20250101, 20250101 + id % 300) AS INT) AS date_key")
    stored = wh.overwrite(rows, "gold", "fact", partition_by=("date_key",))
    per_task = {}
    for r in stored.groupBy(F.input_file_name().alias("file")).count().collect():
        task = r.file.rsplit("/", 1)[1].split("-")[1]
        per_task[task] = per_task.get(task, 0) + r["count"]
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(per_task.values()) < 10_000
    assert len([f for f in stored.inputFiles() if "date_key=20250101/" in f]) > 1
    assert stored.exceptAll(rows).count() == 0 == rows.exceptAll(stored).count()


def test_jobs_build_only_the_dimensions_that_they_read(spark, sample_dir, monkeypatch):
    built = []
    monkeypatch.setattr(Warehouse, "overwrite", lambda self, df, layer, name, **_: built.append(name) or df)
    for job, read in ((jobs.check_negative_measures, set()), (jobs.open_po_by_supplier_currency, {"dim_supplier", "dim_currency"}),
                      (jobs.inventory_value_by_plant, {"dim_location", "dim_product"})):
        built.clear()
        job(spark, sample_dir)
        assert set(built) == read


def test_only_daily_facts_are_shuffled_for_the_write(spark, scratch):
    class Model:
        def fact(self, name):
            return spark.range(0, 3000, 1, 3).selectExpr("id", "CAST(20250101 + id % 5 AS INT) AS date_key")

    wh = Warehouse(spark, root=f"{scratch}/wh", prefix="t9_")
    report = {r.fact_name: r for r in pipeline.gold_facts(Model(), wh).collect()}
    for name in FACT_TABLES:
        writers = {f.rsplit("/", 1)[1].split("-")[1] for f in wh.read("gold", name).inputFiles()}
        assert (len(writers) == 3) == (name not in pipeline.DAILY_FACTS)
        assert (report[name].row_count, report[name].date_keys) == (3000, 5)


def test_dashboard_reads_each_month_from_stored_measures(built):
    read = pipeline.stored_dashboard(built).inputFiles()
    assert read and not [f for f in read if "clean_forecast_snapshot" in f]


def test_repeated_forecast_keys_are_looked_for_once(spark, sample_dir, monkeypatch):
    from ledgerloom.operators import dedupe
    from ledgerloom.plans import cleanse
    seen, look = [], dedupe.repeated_keys
    for module in (dedupe, cleanse):
        monkeypatch.setattr(module, "repeated_keys", lambda df, keys: seen.append(tuple(keys)) or look(df, keys), raising=False)
    raw = parquet_folder(spark, sample_dir)
    tables = cleanse.stored_versions(raw)
    # Actuals have the same keys as forecasts.
    assert seen.count(("material", "market", "period_date")) == 2
    for name in ("clean_demand_forecast", "clean_forecast_snapshot"):
        rebuilt = cleanse.SILVER_BUILDERS[name][1](raw("demand_forecast"))
        assert tables[name].exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(tables[name]).isEmpty()


def test_clustering_reads_the_keys_once(spark):
    from ledgerloom.operators.layout import clustered
    rows = spark.range(100).selectExpr("20250101 AS date_key", "id * 1000000007 AS product_key", "CAST(NULL AS LONG) AS customer_key")
    plan = clustered(rows, ("product_key", "customer_key"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "subquery" not in text and plan.exceptAll(rows).isEmpty()


def test_monthly_facts_are_written_without_sorting_their_rows(spark, scratch):
    spark.sql(f"CREATE TABLE dated (id BIGINT, date_key INT) USING parquet PARTITIONED BY (date_key) LOCATION '{scratch}/dated'")
    insert = "EXPLAIN INSERT INTO dated SELECT id, CAST(id % 3 AS INT) FROM range(6)"
    plans = {}

    class Recording(Warehouse):
        def overwrite(self, df, layer, name, **how):
            plans[name] = spark.sql(insert).first()[0]
            return super().overwrite(df, layer, name, **how)

    class Model:
        def fact(self, name):
            return spark.range(6).selectExpr("id", "CAST(id % 3 AS INT) AS date_key")

    report = pipeline.gold_facts(Model(), Recording(spark, root=f"{scratch}/wh", prefix="t10_")).collect()
    assert [tuple(r) for r in report] == [(name, 6, 3) for name in FACT_TABLES]
    assert all("WriteFiles" in plan for plan in plans.values())
    assert {name for name, plan in plans.items() if "Sort [date_key" in plan} == set(pipeline.DAILY_FACTS)
    assert "Sort [date_key" in spark.sql(insert).first()[0]
