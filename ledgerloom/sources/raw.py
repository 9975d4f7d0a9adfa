"""Readers for raw extracts.

A *table source* is any callable from a table name to a DataFrame.  Raw
extracts may come from a folder of Parquet files (one ``<name>.parquet`` per
extract) or from the raw layer of the catalog; the builders do not care.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TableSource = Callable[[str], DataFrame]

ERP_TABLES = ("mara", "marc", "mard", "mchb", "mbew", "ekko", "ekpo", "ekbe", "qals", "qave")
PLANNING_TABLES = ("demand_actual", "demand_forecast")
RAW_TABLES = ERP_TABLES + PLANNING_TABLES


def parquet_folder(spark: SparkSession, folder: str) -> TableSource:
    """Reads ``<folder>/<name>.parquet``; column pruning and filters reach
    the Parquet scan."""
    base = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}.parquet")

    return read


def catalog_layer(spark: SparkSession, database: str) -> TableSource:
    """Reads ``<database>.<name>`` from the session catalog."""

    def read(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    return read
