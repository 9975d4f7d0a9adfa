"""Dimensions and bridges of the star schema.

All dimensions use the surrogate-key rule of :mod:`ledgerloom.operators.keys`
(dense keys 1..n in natural-key order, NULLs last, plus one unknown row -1);
the date dimension is keyed by its integer ``yyyyMMdd`` date key instead.
Members come from one cleansed table each, as in the modelled source system,
so for example forecast-only markets are not customers and map to -1 in the
facts (the null-key check reports them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import calendar_attributes
from ledgerloom.operators.keys import (
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    dense_rank_keys,
    distinct_members,
    lookup_key,
    with_unknown_member,
)

# Calendar range of the date dimension and the model's default "as of" date.
DEFAULT_CALENDAR_START = dt.date(2015, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2035, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 7, 15)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in
    parallel from a range rather than exploded from one row."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date")
    )


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR_START,
             end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Daily calendar keyed by ``date_key`` (``yyyyMMdd``), with an unknown
    row (-1, month name ``UNKNOWN``, month-end flag false)."""
    days = date_spine(spark, start, end)
    attrs = calendar_attributes("calendar_date")
    dim = days.select(
        "calendar_date",
        *[expr.cast("int").alias(name) if name not in ("month_name", "is_month_end") else expr.alias(name)
          for name, expr in attrs.items()],
    )
    return with_unknown_member(dim, {"date_key": UNKNOWN_KEY, "month_name": UNKNOWN_CODE, "is_month_end": False})


def dim_product(clean_material: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Products: one row per cleansed material (a NULL material number is a
    member), with validity columns fixed at ``as_of``; no history is kept."""
    members = clean_material.select("matnr", "mtart", "matkl", "meins", "ersda")
    keyed = dense_rank_keys(members, ["matnr"], "product_key")
    dim = keyed.select(
        "product_key", "matnr", "mtart", "matkl", "meins", "ersda",
        F.lit(as_of).alias("effective_from_date"),
        F.lit(None).cast("date").alias("effective_to_date"),
        F.lit(True).alias("is_current_flag"),
    )
    return with_unknown_member(dim, {
        "product_key": UNKNOWN_KEY, "matnr": UNKNOWN_CODE,
        "effective_from_date": as_of, "is_current_flag": True,
    })


def _code_dimension(source: DataFrame, column: str, key_name: str, code_name: str,
                    key_first: bool = True) -> DataFrame:
    members = distinct_members(source, [column])
    keyed = dense_rank_keys(members, [column], key_name).select(key_name, F.col(column).alias(code_name))
    if not key_first:
        keyed = keyed.select(code_name, key_name)
    return with_unknown_member(keyed, {key_name: UNKNOWN_KEY, code_name: UNKNOWN_CODE})


def dim_location(clean_material_plant: DataFrame) -> DataFrame:
    """Plants of the cleansed plant view."""
    return _code_dimension(clean_material_plant, "werks", "location_key", "plant_code")


def dim_storage(clean_stock: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Plant and storage-location pairs of plain stock, linked to plants."""
    members = distinct_members(clean_stock, ["werks", "lgort"])
    keyed = dense_rank_keys(members, ["werks", "lgort"], "storage_key")
    linked = lookup_key(keyed, dim_location_df, {"werks": "plant_code"}, "location_key")
    dim = linked.select(
        "storage_key", "location_key",
        F.col("werks").alias("plant_code"), F.col("lgort").alias("storage_location_code"),
    )
    return with_unknown_member(dim, {
        "storage_key": UNKNOWN_KEY, "location_key": UNKNOWN_KEY,
        "plant_code": UNKNOWN_CODE, "storage_location_code": UNKNOWN_CODE,
    })


def dim_supplier(clean_po_header: DataFrame) -> DataFrame:
    """Suppliers seen on order headers."""
    return _code_dimension(clean_po_header, "lifnr", "supplier_key", "supplier_id")


def dim_currency(clean_po_header: DataFrame) -> DataFrame:
    """Order currencies; case is kept, so ``eur`` is its own member."""
    return _code_dimension(clean_po_header, "waers", "currency_key", "currency_code")


def dim_uom(clean_material: DataFrame, clean_po_item: DataFrame) -> DataFrame:
    """Units of measure from material base units and order units together."""
    units = clean_material.select("meins").unionByName(clean_po_item.select("meins"))
    return _code_dimension(units, "meins", "uom_key", "uom_code")


def dim_batch(clean_batch_stock: DataFrame) -> DataFrame:
    """Material and batch pairs of batch stock; the unknown row stands for
    stock without a batch."""
    members = clean_batch_stock.select("matnr", "charg").filter(F.col("charg").isNotNull())
    keyed = dense_rank_keys(members, ["matnr", "charg"], "batch_key", repeated=True)
    dim = keyed.select("batch_key", "matnr", F.col("charg").alias("batch_code"))
    return with_unknown_member(dim, {"batch_key": UNKNOWN_KEY, "matnr": UNKNOWN_CODE, "batch_code": "NO_BATCH"})


def dim_customer(clean_demand_actual: DataFrame) -> DataFrame:
    """Markets that have actuals."""
    return _code_dimension(clean_demand_actual, "market", "customer_key", "customer_id")


def dim_customer_product(clean_demand_actual: DataFrame, dim_customer_df: DataFrame,
                         dim_product_df: DataFrame) -> DataFrame:
    """Bridge of market and material pairs with actuals, as key pairs."""
    members = clean_demand_actual.select("market", "material").dropna()
    keyed = dense_rank_keys(members, ["market", "material"], "customer_product_key", repeated=True)
    keyed = lookup_key(keyed, dim_customer_df, {"market": "customer_id"}, "customer_key")
    keyed = lookup_key(keyed, dim_product_df, {"material": "matnr"}, "product_key")
    dim = keyed.select("customer_product_key", "customer_key", "product_key")
    return with_unknown_member(dim, {
        "customer_product_key": UNKNOWN_KEY, "customer_key": UNKNOWN_KEY, "product_key": UNKNOWN_KEY,
    })


def dim_location_product(clean_material_plant: DataFrame, dim_location_df: DataFrame,
                         dim_product_df: DataFrame) -> DataFrame:
    """Bridge of plant and material pairs of the plant view, as key pairs."""
    members = clean_material_plant.select("werks", "matnr").dropna()
    keyed = dense_rank_keys(members, ["werks", "matnr"], "location_product_key", repeated=True)
    keyed = lookup_key(keyed, dim_location_df, {"werks": "plant_code"}, "location_key")
    keyed = lookup_key(keyed, dim_product_df, {"matnr": "matnr"}, "product_key")
    dim = keyed.select("location_product_key", "location_key", "product_key")
    return with_unknown_member(dim, {
        "location_product_key": UNKNOWN_KEY, "location_key": UNKNOWN_KEY, "product_key": UNKNOWN_KEY,
    })
