"""How goods receipts and invoices of an order item belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_compact_date, trim_spaces

TOTAL = "decimal(38,4)"
ITEM = ("ebeln", "ebelp")
RECEIPT, INVOICE = "1", "2"


def receipt_to_invoice_days(order_history_lines: DataFrame) -> DataFrame:
    """Receipts matched with invoices unit by unit, first in first out, per
    order item, with the days between them.

    Credited lines take their quantity off the latest postings of their side.
    Units without a counterpart have no date on the other side.

    Each side is a line of units, of which every posting date owns a stretch.
    Where any stretch of either side ends, the matching changes; so all ends of
    an item are sorted together, and the units between two of them belong to the
    next end of each side.  An item has at most one end per side and date.
    """
    signed = F.when(trim_spaces("shkzg") == "H", -F.col("menge")).otherwise(F.col("menge"))
    lines = order_history_lines.select(*ITEM, trim_spaces("vgabe").alias("side"), parse_compact_date("budat").alias("day"), signed.alias("qty"))
    lines = lines.where(F.col("side").isin(RECEIPT, INVOICE) & F.col("day").isNotNull() & F.col("qty").isNotNull())
    days = lines.groupBy(*ITEM, "side", "day").agg(
        F.sum(F.greatest("qty", F.lit(0))).cast(TOTAL).alias("added"), F.sum("qty").cast(TOTAL).alias("net"))

    whole = Window.partitionBy(*ITEM, "side")
    upto = F.sum("added").over(whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.greatest(F.sum("net").over(whole), F.lit(0))
    ends = days.withColumns({"upto": upto, "left": left}).select(
        *ITEM, "side", "day", F.least("upto", "left").cast(TOTAL).alias("stop"), F.least(F.col("upto") - F.col("added"), "left").cast(TOTAL).alias("start"))
    ends = ends.where("stop > start").groupBy(*ITEM, "stop").agg(
        F.max(F.when(F.col("side") == RECEIPT, F.col("day"))).alias("receipt"), F.max(F.when(F.col("side") == INVOICE, F.col("day"))).alias("invoice"))

    along = Window.partitionBy(*ITEM).orderBy("stop")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched = ends.select(
        *ITEM, F.first("receipt", ignorenulls=True).over(onwards).alias("receipt_date"), F.first("invoice", ignorenulls=True).over(onwards).alias("invoice_date"),
        (F.col("stop") - F.lag("stop", 1).over(along)).alias("step"), "stop")
    return matched.groupBy(*ITEM, "receipt_date", "invoice_date").agg(F.sum(F.coalesce("step", "stop")).cast(TOTAL).alias("quantity")).select(
        *ITEM, "receipt_date", "invoice_date", "quantity", F.date_diff("invoice_date", "receipt_date").alias("days_to_invoice"))
