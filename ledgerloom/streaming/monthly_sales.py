"""Monthly sales totals that stay current while actuals arrive.

The actuals are read as a stream of files.  Each micro-batch adds its rows to
a table partitioned by month and computes the totals of the months it touched
anew, from all their rows so far.  So a restatement replaces the earlier
figure however late it comes, an older load that arrives late replaces
nothing, and no state has to be kept in memory or expired.

A batch that was interrupted is processed again after a restart.  It may then
add its rows twice, which the latest-load rule does not mind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerloom.functions.cleaning import period_to_date, to_decimal
from ledgerloom.functions.measures import zero_fill
from ledgerloom.operators.dedupe import LOAD_TS, latest_version
from ledgerloom.plans.cleanse import business_key

TOTALS = "period_date date, total_sales decimal(38,4), sales_cells bigint, restated_cells bigint, last_load timestamp, batch_id bigint"


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Sales per month from raw actuals.  A restated cell has rows of more than
    one load."""
    keys = business_key("demand_actual")
    current = latest_version(rows, keys).select(*keys, "actual_qty")
    loads = rows.select(*[expr.alias(f"_{name}") for name, expr in keys.items()], LOAD_TS).groupBy(*[f"_{name}" for name in keys]).agg(
        F.min(LOAD_TS).alias("first_load"), F.max(LOAD_TS).alias("last_load"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys]
    cells = current.where("period_date IS NOT NULL").join(loads, same)
    return cells.groupBy("period_date").agg(
        F.sum(zero_fill(to_decimal("actual_qty"))).cast("decimal(38,4)").alias("total_sales"), F.count(F.lit(1)).alias("sales_cells"),
        F.count_if(F.col("first_load") < F.col("last_load")).alias("restated_cells"), F.max("last_load").alias("last_load"))


def _process(batch: DataFrame, batch_id: int, folder: str, schema: StructType) -> None:
    spark = batch.sparkSession
    dated = batch.withColumn("month", period_to_date("period")).where("month IS NOT NULL").persist()
    try:
        months = [r.month for r in dated.select("month").distinct().collect()]  # one row per calendar month
        if not months:
            return
        dated.write.mode("append").partitionBy("month").parquet(f"{folder}/rows")
    finally:
        dated.unpersist()
    rows = spark.read.schema(StructType([*schema.fields, StructField("month", DateType())])).parquet(f"{folder}/rows")
    touched = rows.where(F.col("month").isin(months)).drop("month")
    monthly_totals(touched).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{folder}/totals")


def update_monthly_sales(spark: SparkSession, actuals: str, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> None:
    """Processes the files of raw actuals that landed since the last run and
    returns.  ``folder`` holds the progress and the tables; ``actuals`` is a
    folder or pattern of Parquet files with the given columns."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(actuals).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(lambda batch, batch_id: _process(batch, batch_id, folder, schema)).trigger(availableNow=True).start())
    query.awaitTermination()


def read_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals, one row per month; readable at any time after the
    first batch."""
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals")
    columns = [c for c in totals.columns if c not in ("period_date", "batch_id")]
    latest = totals.groupBy("period_date").agg(F.max_by(F.struct(*columns), "batch_id").alias("t"))
    return latest.select("period_date", "t.*")
