"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared checkpoint
    folder and returns it read back.  What follows then starts from files that
    outlive any executor, and Spark plans its joins by their real size."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
