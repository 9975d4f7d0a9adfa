"""What changed over time: product versions from repeated loads, and stock
values explained by quantity and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import fiscal_period_end, utc_date
from ledgerloom.functions.cleaning import pad_material, parse_compact_date
from ledgerloom.functions.measures import zero_fill
from ledgerloom.operators.dedupe import latest_version
from ledgerloom.operators.keys import UNKNOWN_KEY
from ledgerloom.plans.facts import stock_value

TOTAL = "decimal(38,4)"
PRODUCT_ATTRIBUTES = ("mtart", "matkl", "meins", "ersda")


def product_history(mara: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per period in which a material's attributes stayed the same,
    from all loads of the material master.

    A material has one version per UTC day of loading, the one that the
    latest-load rule picks among that day's rows.  Versions that repeat the one
    before are no change; a return to earlier values is.  Each row is valid from
    the day of its first version up to, but not including, the first day of the
    material's next row.  The last row is the current one and has no end.  Rows
    carry the surrogate key of ``dim_product``; there is no unknown row.

    A material's window holds at most one row per day of loading.
    """
    days = latest_version(mara, {"matnr": pad_material("matnr"), "load_day": utc_date("ingestion_ts")})
    versions = days.select("matnr", "load_day", "mtart", "matkl", "meins", parse_compact_date("ersda").alias("ersda"))
    in_time = Window.partitionBy("matnr").orderBy("load_day")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    # A struct is never NULL, so the first version differs from none before it.
    changes = versions.withColumn("before", F.lag(attributes).over(in_time)).where(~attributes.eqNullSafe(F.col("before")))
    until = F.lead("load_day").over(in_time)
    periods = changes.select("matnr", *PRODUCT_ATTRIBUTES, F.col("load_day").alias("effective_from_date"), until.alias("effective_to_date"))
    keys = dim_product.where(F.col("product_key") != UNKNOWN_KEY).select("product_key", F.col("matnr").alias("_member"))
    return periods.join(keys, F.col("matnr").eqNullSafe(F.col("_member"))).select(
        "product_key", "matnr", *PRODUCT_ATTRIBUTES, "effective_from_date", "effective_to_date",
        F.col("effective_to_date").isNull().alias("is_current_flag"))


def stock_value_change(clean_stock_history: DataFrame, clean_batch_stock_history: DataFrame,
                       clean_valuation_history: DataFrame) -> DataFrame:
    """Stock value per material, plant and month end, and how much of its
    change since the material's previous row there comes from quantity and how
    much from price.

    Stock is valued at the latest known moving price of that month or an
    earlier one, not divided by its price unit, as in the modelled system.  The
    quantity effect is the change in quantity at the previous price, the price
    effect the change in price on the current quantity; missing prices count 0.
    Periods that are no calendar month are left out.

    Stock and prices are merged into one series of months, in which each month
    looks back for its price.  That is an as-of join without a join on ranges:
    a material and plant have one row per month, however many batches they hold.
    """
    month = fiscal_period_end("lfgja", "lfmon").alias("month_end")

    def stock(df: DataFrame, *quantities: str) -> DataFrame:
        total = sum((zero_fill(q) for q in quantities[1:]), zero_fill(quantities[0]))
        return df.select("matnr", F.col("werks").alias("plant_code"), month, total.cast(TOTAL).alias("qty"), F.lit(None).cast("decimal(18,4)").alias("price"))

    prices = clean_valuation_history.where("verpr IS NOT NULL AND matnr IS NOT NULL AND bwkey IS NOT NULL").select(
        "matnr", F.col("bwkey").alias("plant_code"), month, F.lit(None).cast(TOTAL).alias("qty"), F.col("verpr").alias("price"))
    events = stock(clean_stock_history, "labst", "insme", "speme").unionByName(
        stock(clean_batch_stock_history, "clabs", "cinsm", "cspem")).unionByName(prices).where("month_end IS NOT NULL")
    months = events.groupBy("matnr", "plant_code", "month_end").agg(F.sum("qty").cast(TOTAL).alias("total_stock_qty"), F.max("price").alias("price"))

    in_time = Window.partitionBy("matnr", "plant_code").orderBy("month_end")
    known = F.last(F.when(F.col("price").isNotNull(), F.struct("price", "month_end")), ignorenulls=True).over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stocked = months.withColumn("known", known).where("total_stock_qty IS NOT NULL").select(
        "matnr", "plant_code", "month_end", "total_stock_qty",
        F.col("known.price").alias("moving_price"), F.col("known.month_end").alias("price_month_end"))
    before = F.lag(F.struct(F.col("total_stock_qty").alias("qty"), zero_fill("moving_price").alias("price"))).over(in_time)
    explained = stocked.withColumn("before", before)
    has_before = F.col("before").isNotNull()
    return explained.select(
        "matnr", "plant_code", "month_end", "total_stock_qty", "moving_price", "price_month_end",
        stock_value(F.col("total_stock_qty"), F.col("moving_price")).cast(TOTAL).alias("stock_value"),
        F.when(has_before, stock_value(F.col("total_stock_qty") - F.col("before.qty"), F.col("before.price"))).cast(TOTAL).alias("quantity_effect"),
        F.when(has_before, stock_value(F.col("total_stock_qty"), zero_fill("moving_price") - F.col("before.price"))).cast(TOTAL).alias("price_effect"))
