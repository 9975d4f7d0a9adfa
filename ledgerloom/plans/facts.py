"""Fact tables of the star schema.

Facts are never aggregated: each keeps the grain of its cleansed source.
Natural keys become surrogate keys by the lookup rule (NULL or unmatched give
-1), input measures are read as 0 when NULL (except forecast vintages), and
every fact carries an integer ``date_key`` (-1 for a missing date) that the
stored tables are partitioned on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import UNKNOWN_KEY, date_key, date_key_or_unknown, fiscal_period_end
from ledgerloom.functions.measures import round_half_up, zero_fill
from ledgerloom.operators.keys import lookup_key
from ledgerloom.plans.dimensions import DEFAULT_AS_OF

QTY = "decimal(18,4)"


def stock_value(total_qty, unit_cost):
    """Quantity times unit cost rounded half up to 4 decimals, 0 when the
    cost is missing.  The whole and the fractional part of the cost are
    multiplied apart: neither product outgrows Spark's decimals, and only the
    second has digits to round."""
    whole = F.when(unit_cost < 0, F.ceil(unit_cost)).otherwise(F.floor(unit_cost)).cast("decimal(18,0)")
    part = (unit_cost - whole).cast("decimal(10,10)")
    value = total_qty.cast("decimal(20,4)") * whole + F.round(total_qty.cast("decimal(20,4)") * part, 4)
    return F.coalesce(value.cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)"))


def fact_inventory(clean_stock: DataFrame, clean_batch_stock: DataFrame, clean_valuation: DataFrame,
                   dim_product: DataFrame, dim_location: DataFrame, dim_storage: DataFrame,
                   dim_batch: DataFrame, as_of: dt.date = DEFAULT_AS_OF, valuation_on: str = "plant") -> DataFrame:
    """Current stock: plain and batch stock stacked without an overlap test
    (a material in both counts twice), valued at the unit cost of its
    material in the valuation area equal to the plant.

    ``valuation_on="material"`` matches prices on the material alone,
    ignoring the valuation area; a material priced in several valuation areas
    then yields one stock row per price."""
    plain = clean_stock.select(
        "matnr", "werks", "lgort", F.lit(None).cast("string").alias("charg"),
        F.col("labst").alias("u"), F.col("insme").alias("q"), F.col("speme").alias("b"),
    )
    batch = clean_batch_stock.select(
        "matnr", "werks", "lgort", "charg",
        F.col("clabs").alias("u"), F.col("cinsm").alias("q"), F.col("cspem").alias("b"),
    )
    stock = plain.unionByName(batch)
    prices = clean_valuation.select(
        F.col("matnr").alias("_v_matnr"), F.col("bwkey").alias("_v_plant"), "effective_unit_cost",
    )
    match = stock["matnr"] == prices["_v_matnr"]
    if valuation_on == "plant":
        match = match & (stock["werks"] == prices["_v_plant"])
    valued = stock.join(prices, match, "left").drop("_v_matnr", "_v_plant")
    keyed = lookup_key(valued, dim_product, {"matnr": "matnr"}, "product_key")
    keyed = lookup_key(keyed, dim_location, {"werks": "plant_code"}, "location_key")
    keyed = lookup_key(keyed, dim_storage, {"werks": "plant_code", "lgort": "storage_location_code"}, "storage_key")
    keyed = lookup_key(keyed, dim_batch, {"matnr": "matnr", "charg": "batch_code"}, "batch_key")
    u, q, b = zero_fill("u").cast(QTY), zero_fill("q").cast(QTY), zero_fill("b").cast(QTY)
    measured = keyed.select(
        F.lit(int(as_of.strftime("%Y%m%d"))).cast("int").alias("date_key"),
        "product_key", "location_key", "storage_key", "batch_key",
        u.alias("unrestricted_qty"), q.alias("quality_qty"), b.alias("blocked_qty"),
        (u + q).alias("available_stock_qty"),
        (u + q + b).alias("total_stock_qty"),
        "effective_unit_cost",
    )
    return measured.select(
        "date_key", "product_key", "location_key", "storage_key", "batch_key",
        "unrestricted_qty", "quality_qty", "blocked_qty", "available_stock_qty", "total_stock_qty",
        stock_value(F.col("total_stock_qty"), F.col("effective_unit_cost")).alias("total_stock_value"),
    )


def fact_purchase_order(clean_po_item: DataFrame, clean_po_header: DataFrame, po_delivery_rollup: DataFrame,
                        dim_product: DataFrame, dim_supplier: DataFrame, dim_location: DataFrame,
                        dim_storage: DataFrame, dim_currency: DataFrame, dim_uom: DataFrame) -> DataFrame:
    """One row per order item, orphans included, dated by its header.  The
    delivery roll-up is already at item grain, so the join cannot multiply
    rows.  Order value is quantity times net price in the order's currency."""
    header = clean_po_header.select(F.col("ebeln").alias("_h_ebeln"), "lifnr", "waers", "aedat")
    deliveries = po_delivery_rollup.select(
        F.col("ebeln").alias("_d_ebeln"), F.col("ebelp").alias("_d_ebelp"), "delivered_qty",
    )
    items = clean_po_item.select("ebeln", "ebelp", "matnr", "werks", "lgort", "meins", "menge", "netpr")
    rows = items.join(header, items["ebeln"] == header["_h_ebeln"], "left").drop("_h_ebeln")
    rows = rows.join(
        deliveries, (rows["ebeln"] == deliveries["_d_ebeln"]) & (rows["ebelp"] == deliveries["_d_ebelp"]), "left",
    ).drop("_d_ebeln", "_d_ebelp")
    rows = lookup_key(rows, dim_product, {"matnr": "matnr"}, "product_key")
    rows = lookup_key(rows, dim_supplier, {"lifnr": "supplier_id"}, "supplier_key")
    rows = lookup_key(rows, dim_location, {"werks": "plant_code"}, "location_key")
    rows = lookup_key(rows, dim_storage, {"werks": "plant_code", "lgort": "storage_location_code"}, "storage_key")
    rows = lookup_key(rows, dim_currency, {"waers": "currency_code"}, "currency_key")
    rows = lookup_key(rows, dim_uom, {"meins": "uom_code"}, "uom_key")
    ordered = zero_fill("menge").cast(QTY)
    delivered = zero_fill("delivered_qty").cast("decimal(38,4)")
    return rows.select(
        "ebeln", "ebelp",
        date_key_or_unknown("aedat").alias("date_key"),
        "product_key", "supplier_key", "location_key", "storage_key", "currency_key", "uom_key",
        ordered.alias("order_quantity"),
        delivered.alias("delivered_quantity"),
        (ordered - delivered).cast("decimal(38,4)").alias("open_quantity"),
        round_half_up(ordered * zero_fill("netpr").cast(QTY), 4, "decimal(38,4)").alias("net_order_value"),
    )


def demand_actual_rows(clean_demand_actual: DataFrame) -> DataFrame:
    """The rows of the sales fact before their keys are looked up, for jobs
    that need only dates and measures."""
    return clean_demand_actual.select(
        "material", "market", date_key_or_unknown("period_date").alias("date_key"),
        zero_fill("actual_qty").cast(QTY).alias("actual_quantity"),
        zero_fill("net_actual_qty").cast(QTY).alias("net_actual_quantity"),
        zero_fill("actual_revenue").cast(QTY).alias("actual_revenue"),
    )


def fact_demand_actual(clean_demand_actual: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly sales per product and customer, dated on the month's first
    day; measures stay exact decimals."""
    rows = lookup_key(demand_actual_rows(clean_demand_actual), dim_product, {"material": "matnr"}, "product_key")
    rows = lookup_key(rows, dim_customer, {"market": "customer_id"}, "customer_key")
    return rows.select("date_key", "product_key", "customer_key", "actual_quantity", "net_actual_quantity", "actual_revenue")


def fact_demand_forecast(clean_demand_forecast: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly consensus, planning forecast and budget per product and
    customer; markets without actuals get customer -1."""
    rows = lookup_key(clean_demand_forecast, dim_product, {"material": "matnr"}, "product_key")
    rows = lookup_key(rows, dim_customer, {"market": "customer_id"}, "customer_key")
    return rows.select(
        date_key_or_unknown("period_date").alias("date_key"),
        "product_key", "customer_key",
        zero_fill("consensus_demand").cast(QTY).alias("forecast_consensus"),
        zero_fill("ibp_forecast").cast(QTY).alias("forecast_ibp"),
        zero_fill("budget_volumes").cast(QTY).alias("forecast_budget"),
    )


def _inspection_lot_rows(clean_inspection_lot: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                         dim_batch: DataFrame) -> DataFrame:
    rows = lookup_key(clean_inspection_lot, dim_product, {"matnr": "matnr"}, "product_key")
    rows = lookup_key(rows, dim_location, {"werk": "plant_code"}, "location_key")
    rows = lookup_key(rows, dim_batch, {"matnr": "matnr", "charg": "batch_code"}, "batch_key")
    lot = zero_fill("losmenge").cast(QTY)
    inspected = zero_fill("lmengeist").cast(QTY)
    return rows.select(
        "prueflos",
        date_key_or_unknown("ersteldat").alias("date_key"),
        "product_key", "location_key", "batch_key",
        lot.alias("inspection_lot_qty"),
        inspected.alias("inspected_qty"),
        # The modelled "defective" quantity is the uninspected remainder.
        (lot - inspected).alias("defective_qty"),
        "art",
    )


LOT_COLUMNS = ["prueflos", "date_key", "product_key", "location_key", "batch_key",
               "inspection_lot_qty", "inspected_qty", "defective_qty"]


def fact_batch_release_extern(clean_inspection_lot: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                              dim_batch: DataFrame, external_only: bool = False) -> DataFrame:
    """All inspection lots, whatever their origin, as the modelled system
    loads them; ``external_only=True`` keeps purchasing-receipt lots
    (origin ``01``) only."""
    lots = clean_inspection_lot.filter(F.col("art") == F.lit("01")) if external_only else clean_inspection_lot
    return _inspection_lot_rows(lots, dim_product, dim_location, dim_batch).select(*LOT_COLUMNS)


def fact_batch_release_internal(clean_inspection_lot: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                                dim_batch: DataFrame) -> DataFrame:
    """Inspection lots not originating from purchasing receipts (origin not
    ``01``; lots with no origin are left out).  The filter runs before the
    look-ups."""
    lots = clean_inspection_lot.filter(F.col("art") != F.lit("01"))
    return _inspection_lot_rows(lots, dim_product, dim_location, dim_batch).select(*LOT_COLUMNS)


def fact_demand_forecast_snapshot(clean_forecast_snapshot: DataFrame, dim_product: DataFrame,
                                  dim_customer: DataFrame) -> DataFrame:
    """Forecast vintages: consensus per target month, snapshot month, product
    and customer, kept as planned (no zero fill)."""
    rows = lookup_key(clean_forecast_snapshot, dim_product, {"material": "matnr"}, "product_key")
    rows = lookup_key(rows, dim_customer, {"market": "customer_id"}, "customer_key")
    return rows.select(
        date_key("target_date").alias("date_key"),
        date_key("snapshot_date").alias("snapshot_key"),
        "product_key", "customer_key", "forecast_consensus",
    )


def fact_inventory_month_end_stock(clean_stock_history: DataFrame, clean_batch_stock_history: DataFrame,
                                   clean_valuation_history: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                                   dim_storage: DataFrame, dim_batch: DataFrame) -> DataFrame:
    """Stock per fiscal period dated on the period's last day: plain and batch
    history stacked, valued at the moving price of exactly that material,
    plant and period (not the latest earlier one), 0 where the period has no
    price.  The moving price is used without its price unit, as in the
    modelled system."""
    plain = clean_stock_history.select(
        "matnr", "werks", "lgort", F.lit(None).cast("string").alias("charg"), "lfgja", "lfmon",
        F.col("labst").alias("u"), F.col("insme").alias("q"), F.col("speme").alias("b"))
    batch = clean_batch_stock_history.select(
        "matnr", "werks", "lgort", "charg", "lfgja", "lfmon",
        F.col("clabs").alias("u"), F.col("cinsm").alias("q"), F.col("cspem").alias("b"))
    stock = plain.unionByName(batch)
    prices = clean_valuation_history.select(
        F.col("matnr").alias("_v_matnr"), F.col("bwkey").alias("_v_plant"),
        F.col("lfgja").alias("_v_year"), F.col("lfmon").alias("_v_period"), "verpr")
    valued = stock.join(prices, (stock["matnr"] == prices["_v_matnr"]) & (stock["werks"] == prices["_v_plant"])
                        & (stock["lfgja"] == prices["_v_year"]) & (stock["lfmon"] == prices["_v_period"]), "left")
    valued = valued.drop("_v_matnr", "_v_plant", "_v_year", "_v_period")
    keyed = lookup_key(valued, dim_product, {"matnr": "matnr"}, "product_key")
    keyed = lookup_key(keyed, dim_location, {"werks": "plant_code"}, "location_key")
    keyed = lookup_key(keyed, dim_storage, {"werks": "plant_code", "lgort": "storage_location_code"}, "storage_key")
    keyed = lookup_key(keyed, dim_batch, {"matnr": "matnr", "charg": "batch_code"}, "batch_key")
    u, q, b = zero_fill("u").cast(QTY), zero_fill("q").cast(QTY), zero_fill("b").cast(QTY)
    total = (u + q + b)
    return keyed.select(
        date_key_or_unknown(fiscal_period_end("lfgja", "lfmon")).alias("date_key"),
        "product_key", "location_key", "storage_key", "batch_key",
        u.alias("unrestricted_qty"), q.alias("quality_qty"), b.alias("blocked_qty"),
        total.alias("total_stock_qty"),
        stock_value(total, F.col("verpr")).alias("total_stock_value"),
    )


__all__ = [
    "UNKNOWN_KEY", "fact_inventory", "fact_purchase_order", "fact_demand_actual", "fact_demand_forecast",
    "fact_batch_release_extern", "fact_batch_release_internal", "fact_demand_forecast_snapshot",
    "fact_inventory_month_end_stock",
]
