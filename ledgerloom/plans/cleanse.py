"""Cleansed (silver) tables.

Each builder takes the raw extract (every business column a string, plus
``ingestion_ts``) and returns a typed table with one row per business key,
chosen by the latest-load rule of :mod:`ledgerloom.operators.dedupe`.  Keys
are cleaned *before* deduplication, so ``7``, `` 7`` and
``000000000000000007`` are one material.  Values are cleaned only on the
winning rows, after the shuffle.

``pick`` replaces the latest-load rule where the rows at hand are known to be
the latest already (see :mod:`ledgerloom.plans.incremental`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import (
    DECIMAL_TYPE,
    flag_to_boolean,
    pad_material,
    pad_supplier,
    parse_compact_date,
    period_to_date,
    to_decimal,
    to_int,
    trim_spaces,
)
from ledgerloom.functions.calendar import utc_date
from ledgerloom.operators.dedupe import LOAD_TS, latest_version, latest_where_repeated, repeated_keys
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.raw import TableSource

SNAPSHOT_LAGS = tuple(range(1, 13))

Pick = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def business_key(source: str) -> dict[str, Column]:
    """The cleaned key of an extract, of which one row is kept."""
    order_item = {"ebeln": trim_spaces("ebeln"), "ebelp": trim_spaces("ebelp")}
    stock = {"matnr": pad_material("matnr"), "werks": trim_spaces("werks"), "lgort": trim_spaces("lgort")}
    demand = {"material": pad_material("material"), "market": trim_spaces("market"), "period_date": period_to_date("period")}
    return {
        "mara": {"matnr": pad_material("matnr")},
        "marc": {"matnr": pad_material("matnr"), "werks": trim_spaces("werks")},
        "mard": stock,
        "mchb": stock | {"charg": trim_spaces("charg")},
        "mbew": {"matnr": pad_material("matnr"), "bwkey": trim_spaces("bwkey")},
        "ekko": {"ebeln": trim_spaces("ebeln")},
        "ekpo": order_item,
        "ekbe": {"gjahr": trim_spaces("gjahr"), "belnr": trim_spaces("belnr"), "buzei": trim_spaces("buzei")},
        "eket": order_item | {"etenr": trim_spaces("etenr")},
        "qals": {"prueflos": trim_spaces("prueflos")},
        "demand_actual": demand,
        "demand_forecast": demand,
    }[source]


def clean_material(mara: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Material master, one row per padded material number."""
    rows = pick(mara, business_key("mara"))
    return rows.select(
        "matnr",
        "mtart", "matkl", "meins",
        parse_compact_date("ersda").alias("ersda"),
        LOAD_TS,
    )


def clean_material_plant(marc: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Plant view of materials: lead times, safety stock and the boolean
    batch-management flag (true exactly for ``X``)."""
    rows = pick(marc, business_key("marc"))
    return rows.select(
        "matnr",
        "werks",
        to_int("plifz").alias("plifz"),
        to_int("webaz").alias("webaz"),
        to_decimal("eisbe").alias("eisbe"),
        "xchar",
        flag_to_boolean("xchar").alias("batch_management_flag"),
        LOAD_TS,
    )


def clean_stock(mard: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Plain (non-batch) stock per material, plant and storage location."""
    rows = pick(mard, business_key("mard"))
    return rows.select(
        "matnr",
        "werks",
        "lgort",
        to_decimal("labst").alias("labst"),
        to_decimal("insme").alias("insme"),
        to_decimal("speme").alias("speme"),
        LOAD_TS,
    )


def clean_batch_stock(mchb: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Batch stock per material, plant, storage location and batch."""
    rows = pick(mchb, business_key("mchb"))
    return rows.select(
        "matnr",
        "werks",
        "lgort",
        "charg",
        to_decimal("clabs").alias("clabs"),
        to_decimal("cinsm").alias("cinsm"),
        to_decimal("cspem").alias("cspem"),
        LOAD_TS,
    )


def effective_unit_cost(price, price_unit):
    """Price per single unit: price divided by the units it covers, rounded
    half up to 6 decimals; NULL when either is NULL or the unit is 0."""
    return F.round(F.try_divide(price, price_unit), 6).cast("decimal(38,6)")


def clean_valuation(mbew: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Material valuation per material and valuation area, with the
    effective unit cost ``stprs / peinh``."""
    rows = pick(mbew, business_key("mbew"))
    typed = rows.select(
        "matnr",
        "bwkey",
        to_decimal("stprs").alias("stprs"),
        to_decimal("verpr").alias("verpr"),
        to_decimal("peinh").alias("peinh"),
        LOAD_TS,
    )
    return typed.select(
        "matnr", "bwkey", "stprs", "verpr", "peinh",
        effective_unit_cost(F.col("stprs"), F.col("peinh")).alias("effective_unit_cost"),
        LOAD_TS,
    )


def clean_po_item(ekpo: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Purchase-order items, orphans included; item text is kept byte for
    byte."""
    rows = pick(ekpo, business_key("ekpo"))
    return rows.select(
        "ebeln",
        "ebelp",
        pad_material("matnr").alias("matnr"),
        "txz01",
        trim_spaces("werks").alias("werks"),
        trim_spaces("lgort").alias("lgort"),
        "meins",
        to_decimal("menge").alias("menge"),
        to_decimal("netpr").alias("netpr"),
        to_decimal("netwr").alias("netwr"),
        LOAD_TS,
    )


def clean_po_header(ekko: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Purchase-order headers: supplier padded to 10, currency trimmed with
    its case kept, order date parsed."""
    rows = pick(ekko, business_key("ekko"))
    return rows.select(
        "ebeln",
        "bukrs", "bsart",
        pad_supplier("lifnr").alias("lifnr"),
        trim_spaces("waers").alias("waers"),
        parse_compact_date("aedat").alias("aedat"),
        LOAD_TS,
    )


def order_history_lines(ekbe: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Order history lines, one version per document line (fiscal year,
    document, line) by the latest-load rule, with trimmed order and item
    numbers and the quantity as a decimal."""
    lines = pick(ekbe, business_key("ekbe"))
    return lines.withColumns({
        "ebeln": trim_spaces("ebeln"), "ebelp": trim_spaces("ebelp"), "menge": to_decimal("menge"),
    })


def po_delivery_rollup(ekbe: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Delivered quantity per order item over its whole order history.

    One version per document line (fiscal year, document, line) is kept by
    the latest-load rule; then every line adds its quantity, whatever its
    movement type or debit/credit sign says (receipts, reversals and invoices
    all add).  Unparsable quantities are skipped.
    """
    return (
        order_history_lines(ekbe, pick).select("ebeln", "ebelp", "menge")
        .groupBy("ebeln", "ebelp")
        .agg(
            F.sum("menge").cast("decimal(38,4)").alias("delivered_qty"),
            F.count(F.lit(1)).alias("history_lines"),
        )
    )


def clean_demand_actual(demand_actual: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Monthly sales actuals per material and market.  A later restatement
    replaces the earlier figure; ``period`` keeps the surviving raw text."""
    rows = pick(demand_actual, business_key("demand_actual"))
    return rows.select(
        "period_date",
        "material",
        "market",
        "period",
        to_decimal("actual_qty").alias("actual_qty"),
        to_decimal("net_actual_qty").alias("net_actual_qty"),
        to_decimal("actual_revenue").alias("actual_revenue"),
        LOAD_TS,
    )


def latest_demand_forecast(demand_forecast: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """The raw forecast rows that survive the latest-load rule, with the
    cleaned keys ``period_date``, ``material`` (padded) and ``market``
    (trimmed).  All raw columns take part in ties."""
    return pick(demand_forecast, business_key("demand_forecast"))


def clean_demand_forecast(demand_forecast: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Monthly consensus, planning (IBP) and budget forecasts per material
    and market; future months and forecast-only markets included."""
    return forecast_from_latest(latest_demand_forecast(demand_forecast, pick))


def forecast_from_latest(latest: DataFrame) -> DataFrame:
    return latest.select(
        "material", "market", "period_date",
        to_decimal("consensus_demand").alias("consensus_demand"),
        to_decimal("ibp_forecast").alias("ibp_forecast"),
        to_decimal("budget_volumes").alias("budget_volumes"),
    )


def snapshots_from_latest(latest: DataFrame, lags=SNAPSHOT_LAGS) -> DataFrame:
    """Long vintages from the wide ``fcst_snapshot_k`` columns of cleaned
    forecast rows: snapshot ``k`` is the consensus as planned ``k`` months
    before the target month."""
    vintages = F.array(*[
        F.struct(F.lit(k).alias("lag_months"), to_decimal(f"fcst_snapshot_{k}").alias("forecast_consensus"))
        for k in lags
    ])
    return (
        latest.filter(F.col("period_date").isNotNull())
        .select("material", "market", F.col("period_date").alias("target_date"), F.inline(vintages))
        .filter(F.col("forecast_consensus").isNotNull())
        .select(
            "material", "market", "target_date",
            F.add_months("target_date", -F.col("lag_months")).alias("snapshot_date"),
            F.col("lag_months").cast("int").alias("lag_months"),
            F.col("forecast_consensus").cast(DECIMAL_TYPE).alias("forecast_consensus"),
        )
    )


def clean_forecast_snapshot(demand_forecast: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Forecast vintages in long form: one row per cleaned forecast row and
    parsable snapshot ``k`` = 1..12."""
    return snapshots_from_latest(latest_demand_forecast(demand_forecast, pick))


def clean_inspection_lot(qals: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Inspection lots.  ``art`` (lot origin) passes unchanged, so `` 01``
    differs from ``01``."""
    rows = pick(qals, business_key("qals"))
    return rows.select(
        "prueflos",
        "art",
        pad_material("matnr").alias("matnr"),
        trim_spaces("werk").alias("werk"),
        trim_spaces("charg").alias("charg"),
        to_decimal("losmenge").alias("losmenge"),
        to_decimal("lmengepr").alias("lmengepr"),
        to_decimal("lmengeist").alias("lmengeist"),
        to_decimal("lmengesch").alias("lmengesch"),
        parse_compact_date("ersteldat").alias("ersteldat"),
        LOAD_TS,
    )


def usage_decision_rollup(qave: DataFrame) -> DataFrame:
    """Usage decision per inspection lot: the greatest code and the latest
    valid date, taken independently (they may come from different
    decisions), and the number of distinct decisions."""
    return (
        qave.select(
            trim_spaces("prueflos").alias("prueflos"),
            "vcode",
            parse_compact_date("vdatum").alias("vdate"),
            F.struct("kzart", "zaehler").alias("decision"),
        )
        .groupBy("prueflos")
        .agg(
            F.max("vcode").alias("ud_code"),
            F.max("vdate").alias("ud_date"),
            F.count_distinct("decision").alias("decision_count"),
        )
    )


SILVER_BUILDERS = {
    "clean_material": ("mara", clean_material),
    "clean_material_plant": ("marc", clean_material_plant),
    "clean_stock": ("mard", clean_stock),
    "clean_batch_stock": ("mchb", clean_batch_stock),
    "clean_valuation": ("mbew", clean_valuation),
    "clean_po_item": ("ekpo", clean_po_item),
    "clean_po_header": ("ekko", clean_po_header),
    "po_delivery_rollup": ("ekbe", po_delivery_rollup),
    "clean_demand_actual": ("demand_actual", clean_demand_actual),
    "clean_demand_forecast": ("demand_forecast", clean_demand_forecast),
    "clean_inspection_lot": ("qals", clean_inspection_lot),
    "usage_decision_rollup": ("qave", usage_decision_rollup),
    "clean_forecast_snapshot": ("demand_forecast", clean_forecast_snapshot),
}


def stored_versions(raw: TableSource) -> dict[str, DataFrame]:
    """The cleansed tables built to be stored whole: few of their rows are
    shuffled.  Two tables come from the forecasts, whose repeated keys are
    looked for once."""
    forecasts, keys = raw("demand_forecast"), business_key("demand_forecast")
    checkpoint_root(forecasts.sparkSession)
    marks = repeated_keys(forecasts, keys).checkpoint()

    def built(source: str, builder: Callable[..., DataFrame]) -> DataFrame:
        if builder is usage_decision_rollup:  # all loads of a decision count
            return builder(raw(source))
        known = marks if source == "demand_forecast" else None
        return builder(raw(source), lambda df, keys: latest_where_repeated(df, keys, known))

    return {name: built(*how) for name, how in SILVER_BUILDERS.items()}


def clean_supplier_master(ekko: DataFrame) -> DataFrame:
    """Suppliers seen on order headers, described from the orders: how many,
    first and last order date, company codes and currencies used."""
    headers = clean_po_header(ekko).filter(F.col("lifnr").isNotNull())
    return headers.groupBy(F.col("lifnr").alias("supplier_id")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("aedat").alias("first_order_date"),
        F.max("aedat").alias("last_order_date"),
        F.array_join(F.array_sort(F.collect_set("bukrs")), ",").alias("company_codes"),
        F.array_join(F.array_sort(F.collect_set("waers")), ",").alias("currencies"),
    )


def clean_material_ledger_price(mbew: DataFrame) -> DataFrame:
    """Actual (moving-average) and standard unit prices per material,
    valuation area and period, where the period is the month of the load
    that delivered the valuation.  Within a period the latest-load rule picks
    the row; the variance is actual minus standard per unit."""
    period = F.date_format(utc_date("ingestion_ts"), "yyyyMM")
    rows = latest_version(mbew, {
        "matnr": pad_material("matnr"), "bwkey": trim_spaces("bwkey"), "period": period,
    })
    typed = rows.select(
        "matnr",
        "bwkey",
        "period",
        F.trunc(utc_date("ingestion_ts"), "month").alias("period_date"),
        to_decimal("stprs").alias("stprs"),
        to_decimal("verpr").alias("verpr"),
        to_decimal("peinh").alias("peinh"),
        LOAD_TS,
    )
    standard = effective_unit_cost(F.col("stprs"), F.col("peinh"))
    actual = effective_unit_cost(F.col("verpr"), F.col("peinh"))
    return typed.select(
        "matnr", "bwkey", "period", "period_date",
        standard.alias("standard_unit_cost"),
        actual.alias("actual_unit_cost"),
        (actual - standard).cast("decimal(38,6)").alias("price_variance"),
        F.when(standard != 0, (actual - standard).cast("double") / standard.cast("double")).alias("variance_ratio"),
        LOAD_TS,
    )


# -- history and schedule extracts -------------------------------------------
# These extracts (stock in transit, schedule lines, period stock and
# valuation history) follow the same rules; their key adds the fiscal year
# and period.


def in_transit_by_period(march: DataFrame) -> DataFrame:
    """Stock in transit per material, plant, fiscal year and period; year and
    period stay text as extracted."""
    rows = latest_version(march, {
        "matnr": pad_material("matnr"), "werks": trim_spaces("werks"),
        "lfgja": trim_spaces("lfgja"), "lfmon": trim_spaces("lfmon"),
    })
    return (
        rows.select("matnr", "werks", "lfgja", "lfmon", to_decimal("trame").alias("trame"))
        .groupBy("matnr", "werks", "lfgja", "lfmon")
        .agg(F.sum("trame").cast("decimal(38,4)").alias("in_transit_qty"))
    )


def po_schedule_rollup(eket: DataFrame, pick: Pick = latest_version) -> DataFrame:
    """Scheduled quantity per order item and its latest schedule date, past
    dates included, which the modelled system reports as the "next" one.  A
    schedule line that was loaded again counts once, as last loaded."""
    lines = pick(eket, business_key("eket"))
    return (
        lines.select("ebeln", "ebelp", to_decimal("menge").alias("menge"), parse_compact_date("eindt").alias("eindt"))
        .groupBy("ebeln", "ebelp")
        .agg(F.sum("menge").cast("decimal(38,4)").alias("scheduled_qty"),
             F.max("eindt").alias("next_schedule_date"),
             F.count(F.lit(1)).alias("schedule_lines"))
    )


def clean_stock_history(mardh: DataFrame) -> DataFrame:
    """Plain stock per material, plant, storage location, fiscal year and
    period."""
    rows = latest_version(mardh, {
        "matnr": pad_material("matnr"), "werks": trim_spaces("werks"), "lgort": trim_spaces("lgort"),
        "lfgja": to_int("lfgja"), "lfmon": to_int("lfmon"),
    })
    return rows.select(
        "matnr", "werks", "lgort", "lfgja", "lfmon",
        to_decimal("labst").alias("labst"), to_decimal("insme").alias("insme"), to_decimal("speme").alias("speme"),
        LOAD_TS,
    )


def clean_batch_stock_history(mchbh: DataFrame) -> DataFrame:
    """Batch stock per material, plant, storage location, batch, fiscal year
    and period; all three quantities are typed."""
    rows = latest_version(mchbh, {
        "matnr": pad_material("matnr"), "werks": trim_spaces("werks"), "lgort": trim_spaces("lgort"),
        "charg": trim_spaces("charg"), "lfgja": to_int("lfgja"), "lfmon": to_int("lfmon"),
    })
    return rows.select(
        "matnr", "werks", "lgort", "charg", "lfgja", "lfmon",
        to_decimal("clabs").alias("clabs"), to_decimal("cinsm").alias("cinsm"), to_decimal("cspem").alias("cspem"),
        LOAD_TS,
    )


def clean_valuation_history(mbewh: DataFrame) -> DataFrame:
    """Valuation per material, valuation area, fiscal year and period."""
    rows = latest_version(mbewh, {
        "matnr": pad_material("matnr"), "bwkey": trim_spaces("bwkey"),
        "lfgja": to_int("lfgja"), "lfmon": to_int("lfmon"),
    })
    return rows.select(
        "matnr", "bwkey", "lfgja", "lfmon",
        to_decimal("stprs").alias("stprs"), to_decimal("verpr").alias("verpr"), to_decimal("peinh").alias("peinh"),
        LOAD_TS,
    )
