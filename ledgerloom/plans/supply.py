"""Stock projected into the months that have a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import trim_spaces
from ledgerloom.functions.measures import zero_fill

TOTAL = "decimal(38,4)"
MEASURES = ("available", "safety", "demand", "receipts")


def open_items(clean_po_item: DataFrame, order_history_lines: DataFrame, po_schedule_rollup: DataFrame) -> DataFrame:
    """Order items of known materials with the quantity still to be received
    and the date of their last schedule line."""
    signed = F.when(trim_spaces("shkzg").eqNullSafe("H"), -F.col("menge")).otherwise(F.col("menge"))
    received = order_history_lines.where(trim_spaces("vgabe") == "1").select("ebeln", "ebelp", signed.alias("qty")).groupBy("ebeln", "ebelp").agg(
        F.sum("qty").cast(TOTAL).alias("received"))
    items = clean_po_item.where("matnr IS NOT NULL").select("ebeln", "ebelp", F.col("matnr").alias("material"), "menge")
    joined = items.join(po_schedule_rollup.select("ebeln", "ebelp", F.col("next_schedule_date").alias("due")), ["ebeln", "ebelp"]).join(
        received, ["ebeln", "ebelp"], "left")
    left = F.greatest(zero_fill("menge").cast(TOTAL) - zero_fill("received"), F.lit(0).cast(TOTAL))
    return joined.select("material", "due", left.cast(TOTAL).alias("open_qty"))


def supply_projection(clean_stock: DataFrame, clean_batch_stock: DataFrame, clean_material_plant: DataFrame,
                      clean_demand_forecast: DataFrame, open_items: DataFrame, last_actual_month: Column) -> DataFrame:
    """Each material's stock month by month: current stock plus the open order
    quantities due, less the consensus demand, both accumulated.

    The months run from the one after ``last_actual_month`` to the last one with
    a forecast.  Materials are those with stock rows, or with demand or items due
    in these months.  Items due earlier, later or at no date never count.  All
    sides are stacked and summed per material and month, so a material's window
    holds one row per month.
    """
    def side(df: DataFrame, material: str, month: Column, measure: str, value: Column, listed: bool = True) -> DataFrame:
        return df.select(F.col(material).alias("material"), month.cast("date").alias("month"), F.lit(listed).alias("listed"),
                         *[(value if m == measure else F.lit(0)).cast(TOTAL).alias(m) for m in MEASURES])

    bounds = clean_demand_forecast.agg(F.add_months(last_actual_month, 1).alias("first"), F.max("period_date").alias("last"))
    months = F.broadcast(bounds.where("first <= last").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    none = F.lit(None)
    dated = side(clean_demand_forecast, "material", F.col("period_date"), "demand", zero_fill("consensus_demand")).unionByName(
        side(open_items, "material", F.trunc("due", "month"), "receipts", F.col("open_qty"))).join(months, "month", "left_semi")
    events = (
        side(clean_stock, "matnr", none, "available", zero_fill("labst") + zero_fill("insme"))
        .unionByName(side(clean_batch_stock, "matnr", none, "available", zero_fill("clabs") + zero_fill("cinsm")))
        .unionByName(side(clean_material_plant, "matnr", none, "safety", zero_fill("eisbe"), listed=False))
        .unionByName(dated)
        .groupBy("material", "month").agg(F.max("listed").alias("listed"), *[F.sum(m).cast(TOTAL).alias(m) for m in MEASURES])
    )
    # Every listed material has a row for every month, also without events.
    zeros = events.where("listed").select("material").distinct().crossJoin(months).select(
        "material", "month", F.lit(True).alias("listed"), *[F.lit(0).cast(TOTAL).alias(m) for m in MEASURES])
    grid = events.unionByName(zeros).groupBy("material", "month").agg(*[F.sum(m).cast(TOTAL).alias(m) for m in MEASURES], F.max("listed").alias("listed"))
    material = Window.partitionBy("material")
    # Stock sits in the row without a month, which comes first.
    so_far = material.orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    projected = F.sum(F.col("available") + F.col("receipts") - F.col("demand")).over(so_far)
    return grid.withColumns({"projected": projected, "buffer": F.sum("safety").over(material)}).where("month IS NOT NULL").select(
        "material", F.col("month").alias("period_date"), F.col("demand").alias("demand_qty"), F.col("receipts").alias("expected_receipts"),
        F.col("projected").cast(TOTAL).alias("projected_stock"), (F.col("projected") < F.col("buffer")).alias("below_safety_stock"))
