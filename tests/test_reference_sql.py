"""Each query against its DuckDB reference SQL, on the smallest sample and
on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from ledgerloom import jobs
from ledgerloom.operators.mapping import MappingRule, apply_column_mapping
from ledgerloom.sources.raw import parquet_folder
from tests.oracle import SQL_DIR, compare, duckdb_rows, reference_sql

# Queries that store tables are covered by the pipeline tests instead.
STORED = {"silver_cleanse", "gold_dimensions", "gold_facts", "gold_quality_checks", "gold_layout_maintenance",
          "cluster_table", "table_statistics"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in STORED | {"apply_column_mapping"})


def _check(spark, name, folder, df):
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(reference_sql(name), folder)
    assert compare(df.columns, rows, ref_cols, ref_rows) == []


@pytest.mark.parametrize("name", NAMES)
def test_sample_matches_reference(spark, sample_dir, name):
    _check(spark, name, sample_dir, getattr(jobs, name)(spark, sample_dir))


@pytest.mark.parametrize("name", [n for n in NAMES if n.startswith(("clean_", "dim_", "fact_", "fca_", "check_"))
                                  or n in ("po_delivery_rollup", "usage_decision_rollup", "forecast_kpi_dashboard")])
def test_odd_rows_match_reference(spark, odd_dir, name):
    _check(spark, name, odd_dir, getattr(jobs, name)(spark, odd_dir))


def test_column_mapping_matches_reference(spark, sample_dir):
    sheet = [MappingRule("demand_actual", "PERIOD", "period", True), MappingRule("demand_actual", "MATERIAL", "material", True),
             MappingRule("demand_actual", "Market", "market", True), MappingRule("demand_actual", "ACTUAL_QTY", "sales_history", True),
             MappingRule("demand_actual", "NET_ACTUAL_QTY", "net_sales", False)]
    df = apply_column_mapping(parquet_folder(spark, sample_dir)("demand_actual"), sheet, "demand_actual")
    _check(spark, "apply_column_mapping", sample_dir, df)
