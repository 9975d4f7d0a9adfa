"""Operational reports.  The ones over facts aggregate a fact on its surrogate
keys first and attach dimension attributes afterwards, so only the small
aggregate is joined; the others read the cleansed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_compact_date, trim_spaces
from ledgerloom.functions.measures import safe_ratio, zero_fill

TOTAL = "decimal(38,4)"


def open_po_by_supplier_currency(fact_purchase_order: DataFrame, dim_supplier: DataFrame,
                                 dim_currency: DataFrame) -> DataFrame:
    """Open order quantity and order value per supplier and currency; values
    are never added across currencies.  Quantities are summed across units of
    measure, as the source system reports them."""
    per_key = fact_purchase_order.groupBy("supplier_key", "currency_key").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("open_quantity") > 0).alias("open_items"),
        F.sum("order_quantity").cast(TOTAL).alias("ordered_qty"),
        F.sum("delivered_quantity").cast(TOTAL).alias("delivered_qty"),
        F.sum("open_quantity").cast(TOTAL).alias("open_qty"),
        F.sum("net_order_value").cast(TOTAL).alias("net_order_value"),
    )
    named = (
        per_key.join(dim_supplier.select("supplier_key", "supplier_id"), "supplier_key", "left")
        .join(dim_currency.select("currency_key", "currency_code"), "currency_key", "left")
    )
    return named.select(
        F.coalesce("supplier_id", F.lit("UNKNOWN")).alias("supplier_id"),
        F.coalesce("currency_code", F.lit("UNKNOWN")).alias("currency_code"),
        "items", "open_items", "ordered_qty", "delivered_qty", "open_qty", "net_order_value",
    )


def inventory_value_by_plant(fact_inventory: DataFrame, dim_location: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Current stock quantity and value per plant and material type, with the
    number of stock rows that carry quantity but no value (unpriced)."""
    per_key = fact_inventory.groupBy("location_key", "product_key").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.sum("total_stock_qty").alias("total_stock_qty"),
        F.sum("available_stock_qty").alias("available_stock_qty"),
        F.sum("total_stock_value").alias("total_stock_value"),
        F.count_if((F.col("total_stock_qty") != 0) & (F.col("total_stock_value") == 0)).alias("unpriced_rows"),
    )
    named = (
        per_key.join(dim_location.select("location_key", "plant_code"), "location_key", "left")
        .join(dim_product.select("product_key", "mtart"), "product_key", "left")
        .withColumn("plant_code", F.coalesce("plant_code", F.lit("UNKNOWN")))
    )
    return named.groupBy("plant_code", "mtart").agg(
        F.sum("stock_rows").cast("long").alias("stock_rows"),
        F.sum("total_stock_qty").cast(TOTAL).alias("total_stock_qty"),
        F.sum("available_stock_qty").cast(TOTAL).alias("available_stock_qty"),
        F.sum("total_stock_value").cast(TOTAL).alias("total_stock_value"),
        F.sum("unpriced_rows").cast("long").alias("unpriced_rows"),
    )


def receipt_invoice_balance(clean_po_item: DataFrame, order_history_lines: DataFrame) -> DataFrame:
    """Goods received and invoiced per order item, signed by the history
    line's debit/credit indicator (``S`` adds, ``H`` subtracts, so reversals
    cancel receipts), with what is still to be received and still to be
    invoiced.  One row per cleansed order item; items without history show
    zeros.  ``order_history_lines`` are the history lines after the
    latest-load rule, with trimmed order and item numbers."""
    signed = F.when(F.col("shkzg") == "H", -F.col("qty")).otherwise(F.col("qty"))
    per_item = (
        order_history_lines.select("ebeln", "ebelp", "vgabe", "shkzg", F.col("menge").alias("qty"))
        .groupBy("ebeln", "ebelp")
        .agg(
            F.sum(F.when(F.col("vgabe") == "1", signed)).alias("received"),
            F.sum(F.when(F.col("vgabe") == "2", signed)).alias("invoiced"),
            F.count_if(F.col("vgabe") == "1").alias("receipt_lines"),
            F.count_if(F.col("vgabe") == "2").alias("invoice_lines"),
        )
    )
    items = clean_po_item.select("ebeln", "ebelp", F.coalesce("menge", F.lit(0).cast("decimal(18,4)")).alias("ordered"))
    joined = items.join(per_item, ["ebeln", "ebelp"], "left")
    zero = F.lit(0).cast(TOTAL)
    received = F.coalesce(F.col("received").cast(TOTAL), zero)
    invoiced = F.coalesce(F.col("invoiced").cast(TOTAL), zero)
    return joined.select(
        "ebeln", "ebelp",
        F.col("ordered").cast(TOTAL).alias("ordered_qty"),
        received.alias("received_qty"),
        invoiced.alias("invoiced_qty"),
        (F.col("ordered") - received).cast(TOTAL).alias("open_receipt_qty"),
        (received - invoiced).cast(TOTAL).alias("uninvoiced_qty"),
        F.coalesce("receipt_lines", F.lit(0)).cast("long").alias("receipt_lines"),
        F.coalesce("invoice_lines", F.lit(0)).cast("long").alias("invoice_lines"),
    )


def supplier_delivery_performance(clean_po_item: DataFrame, clean_po_header: DataFrame,
                                  clean_material_plant: DataFrame, order_history_lines: DataFrame) -> DataFrame:
    """Delivered against ordered quantity and lateness of goods receipts, per
    supplier and order month.

    An item is due its material's planned delivery days after the order date.
    Reversed receipts lower the delivered quantity and are not rated for
    lateness; early and punctual receipts count as 0 days late.  Items without
    a header belong to supplier ``UNKNOWN`` and no month.  Receipts are summed
    per item and day before they meet the items, so an item with very many
    receipts adds few rows to the join.
    """
    reversal = trim_spaces("shkzg").eqNullSafe("H")
    receipts = (
        order_history_lines.filter(trim_spaces("vgabe") == "1")
        .select("ebeln", "ebelp", parse_compact_date("budat").alias("posted"),
                F.when(reversal, -F.col("menge")).otherwise(F.col("menge")).alias("qty"),
                F.when(reversal, 0).otherwise(1).alias("rated"))
        .groupBy("ebeln", "ebelp", "posted")
        .agg(F.sum("qty").cast(TOTAL).alias("qty"), F.sum("rated").alias("rated"))
    )
    headers = clean_po_header.select("ebeln", "lifnr", "aedat")
    plans = clean_material_plant.select("matnr", "werks", "plifz")
    items = (
        clean_po_item.select("ebeln", "ebelp", "matnr", "werks", "menge")
        .join(headers, "ebeln", "left")
        .join(plans, ["matnr", "werks"], "left")
        .select("ebeln", "ebelp", "menge", F.coalesce("lifnr", F.lit("UNKNOWN")).alias("supplier_id"),
                F.trunc("aedat", "month").alias("order_month"), F.date_add("aedat", F.col("plifz")).alias("due"))
    )
    days_past_due = F.date_diff("posted", "due")
    days_late = F.when(days_past_due > 0, days_past_due).when(days_past_due <= 0, 0)
    rated = F.when(days_late.isNotNull(), F.col("rated")).otherwise(0)
    item = ["ebeln", "ebelp", "supplier_id", "order_month", "menge"]
    per_item = items.join(receipts, ["ebeln", "ebelp"], "left").groupBy(*item).agg(
        F.sum("qty").alias("delivered"),
        F.sum(rated).alias("rated"),
        F.sum(F.when(days_late > 0, F.col("rated")).otherwise(0)).alias("late"),
        F.sum(days_late * F.col("rated")).alias("days_late"),
    )
    totals = per_item.groupBy("supplier_id", "order_month").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(zero_fill("menge")).cast(TOTAL).alias("ordered_qty"),
        F.sum(zero_fill("delivered")).cast(TOTAL).alias("delivered_qty"),
        F.sum("rated").cast("long").alias("rated_receipts"),
        F.sum("late").cast("long").alias("late_receipts"),
        F.sum("days_late").alias("days_late"),
    )
    return totals.select(
        "supplier_id", "order_month", "items", "ordered_qty", "delivered_qty",
        safe_ratio("delivered_qty", "ordered_qty").alias("delivery_ratio"),
        "rated_receipts", "late_receipts", safe_ratio("days_late", "rated_receipts").alias("avg_days_late"),
    )


def inspection_quality_report(clean_inspection_lot: DataFrame, usage_decision_rollup: DataFrame) -> DataFrame:
    """Inspection lots per plant, creation month and usage decision: recorded
    quantities, defect rate and mean days from creation to decision.  The
    defective quantity is the one recorded at inspection, not the uninspected
    remainder that the lot facts carry under that name."""
    decisions = usage_decision_rollup.select("prueflos", "ud_code", "ud_date", F.lit(True).alias("has_decision"))
    lots = clean_inspection_lot.join(decisions, "prueflos", "left").withColumns({
        "lot_month": F.trunc("ersteldat", "month"),
        "decided": F.coalesce("has_decision", F.lit(False)),
    })
    sums = lots.groupBy(F.col("werk").alias("plant_code"), "lot_month", "decided", "ud_code").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(zero_fill("losmenge")).cast(TOTAL).alias("lot_qty"),
        F.sum(zero_fill("lmengeist")).cast(TOTAL).alias("inspected_qty"),
        F.sum(zero_fill("lmengesch")).cast(TOTAL).alias("defective_qty"),
        F.avg(F.date_diff("ud_date", "ersteldat")).alias("avg_days_to_decision"),
    )
    return sums.select(
        "plant_code", "lot_month", "decided", "ud_code", "lots", "lot_qty", "inspected_qty", "defective_qty",
        safe_ratio("defective_qty", "inspected_qty").alias("defect_rate"), "avg_days_to_decision",
    )


def stock_coverage(clean_stock: DataFrame, clean_batch_stock: DataFrame, clean_material_plant: DataFrame,
                   clean_demand_forecast: DataFrame, last_month) -> DataFrame:
    """Current stock against safety stock and the consensus demand after
    ``last_month`` (the latest month with actuals), per material that has
    stock rows or future demand.  ``shortage_month`` is the first month by
    whose end accumulated demand exceeds the available stock.

    The sides are stacked and summed per material and month, so the window
    that accumulates demand holds one row per month of a material.
    """
    zero = F.lit(0).cast(TOTAL)

    def side(df: DataFrame, material: str, month=None, available=zero, safety=zero, demand=zero, listed=True) -> DataFrame:
        return df.select(
            F.col(material).alias("material"), (F.lit(None) if month is None else F.col(month)).cast("date").alias("month"),
            available.cast(TOTAL).alias("available"), safety.cast(TOTAL).alias("safety"),
            demand.cast(TOTAL).alias("demand"), F.lit(listed).alias("listed"))

    future = clean_demand_forecast.filter(F.col("period_date") > last_month)
    stacked = (
        side(clean_stock, "matnr", available=zero_fill("labst") + zero_fill("insme"))
        .unionByName(side(clean_batch_stock, "matnr", available=zero_fill("clabs") + zero_fill("cinsm")))
        .unionByName(side(clean_material_plant, "matnr", safety=zero_fill("eisbe"), listed=False))
        .unionByName(side(future, "material", "period_date", demand=zero_fill("consensus_demand")))
    )
    months = stacked.groupBy("material", "month").agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("available", "safety", "demand")], F.max("listed").alias("listed"))
    # Stock sits in the row without a month, which comes first.
    so_far = Window.partitionBy("material").orderBy(F.col("month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.sum(F.col("available") - F.col("demand")).over(so_far)
    return (
        months.withColumn("left", left)
        .groupBy("material")
        .agg(
            F.sum("available").cast(TOTAL).alias("available_qty"),
            F.sum("safety").cast(TOTAL).alias("safety_stock"),
            F.sum("demand").cast(TOTAL).alias("future_demand"),
            F.min(F.when(F.col("left") < 0, F.col("month"))).alias("shortage_month"),
            F.max("listed").alias("listed"),
        )
        .filter("listed")
        .select("material", "available_qty", "safety_stock", "future_demand", "shortage_month",
                (F.col("available_qty") < F.col("safety_stock")).alias("below_safety_stock"))
    )
