"""Append-only ingestion of extract files as they land.

The landing folder is read as a file stream with a declared all-string
schema (no inference); malformed lines keep their rows with NULL fields.
Each row is stamped with its micro-batch time and appended to a Parquet
table.  Progress lives in the checkpoint folder and the file sink's commit
log, so a stopped job restarts where it left off: no file is loaded twice or
skipped, and readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.operators.dedupe import LOAD_TS
from ledgerloom.sources.csv import CSV_OPTIONS


def string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def start_append_stream(spark: SparkSession, landing: str, columns: list[str], table_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the append stream.  With ``available_now`` it processes every
    file landed so far and stops by itself; otherwise it keeps running."""
    reader = spark.readStream.schema(string_schema(columns)).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(landing).withColumn(LOAD_TS, F.current_timestamp())
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_landed_files(spark: SparkSession, landing: str, columns: list[str], table_path: str,
                        checkpoint: str) -> None:
    """Loads the files landed since the last run and returns when done."""
    query = start_append_stream(spark, landing, columns, table_path, checkpoint, available_now=True)
    query.awaitTermination()
