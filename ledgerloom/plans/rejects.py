"""Raw values that the cleaning rules cannot read.

Cleansing turns unreadable numbers and dates into NULL and goes on.  This
report lists them by table, column and exact text, so that they can be
corrected at the source."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_compact_date, period_to_date, to_decimal, to_int
from ledgerloom.operators.dedupe import LOAD_TS
from ledgerloom.plans.cleanse import SNAPSHOT_LAGS
from ledgerloom.sources.raw import TableSource

Rule = Callable[[str], Column]

# The rule that reads each numeric or date column of the raw extracts.
TYPED_COLUMNS: dict[str, dict[str, Rule]] = {
    "mara": {"ersda": parse_compact_date},
    "marc": {"plifz": to_int, "webaz": to_int, "eisbe": to_decimal},
    "mard": {"labst": to_decimal, "insme": to_decimal, "speme": to_decimal},
    "mchb": {"clabs": to_decimal, "cinsm": to_decimal, "cspem": to_decimal},
    "mbew": {"stprs": to_decimal, "verpr": to_decimal, "peinh": to_decimal},
    "ekko": {"aedat": parse_compact_date},
    "ekpo": {"menge": to_decimal, "netpr": to_decimal, "netwr": to_decimal},
    "ekbe": {"menge": to_decimal},
    "qals": {"losmenge": to_decimal, "lmengepr": to_decimal, "lmengeist": to_decimal, "lmengesch": to_decimal,
             "ersteldat": parse_compact_date},
    "qave": {"vdatum": parse_compact_date},
    "demand_actual": {"period": period_to_date, "actual_qty": to_decimal, "net_actual_qty": to_decimal,
                      "actual_revenue": to_decimal},
    "demand_forecast": {"period": period_to_date, "consensus_demand": to_decimal, "ibp_forecast": to_decimal,
                        "budget_volumes": to_decimal, **{f"fcst_snapshot_{k}": to_decimal for k in SNAPSHOT_LAGS}},
}


def rejected_values(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """(column_name, raw_value, load timestamp) of every value that is not NULL
    but that its rule reads as NULL.  The table is scanned once."""
    checks = F.array(*[
        F.when(F.col(c).isNotNull() & rule(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, rule in rules.items()
    ])
    return df.select(F.inline(F.array_compact(checks)), LOAD_TS)


def cleansing_rejects(raw: TableSource, columns: Mapping[str, Mapping[str, Rule]] = TYPED_COLUMNS) -> DataFrame:
    """Rejected values with the number of raw rows that hold them (earlier
    loads and exact copies included) and their first and last load."""
    rows = [rejected_values(raw(t), rules).withColumn("table_name", F.lit(t)) for t, rules in columns.items()]
    return (
        reduce(DataFrame.unionByName, rows)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.min(LOAD_TS).alias("first_load"), F.max(LOAD_TS).alias("last_load"))
    )
