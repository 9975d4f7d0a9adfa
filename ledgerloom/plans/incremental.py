"""Keeping the cleansed layer up to date from new loads only.

Next to the cleansed tables, the warehouse keeps the raw rows that they were
made from: per extract the row of each key that the latest-load rule picked.
A new load is compared with these alone.  The rule does not care in which
order rows are compared, so loads may come late, twice or in any order.

Every table is written to a new folder before the catalog points there.  If a
load stops midway, each table is still readable, as of this load or the one
before; delivering the load again completes it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.functions.cleaning import parse_compact_date, trim_spaces
from ledgerloom.operators.dedupe import LOAD_TS, merged_latest, latest_rows, with_clean_keys
from ledgerloom.plans.cleanse import SILVER_BUILDERS, business_key, usage_decision_rollup
from ledgerloom.plans.pipeline import in_parallel, union_all
from ledgerloom.sources.catalog import Warehouse
from ledgerloom.sources.raw import TableSource

#: Layer of the raw rows behind the cleansed tables.
KEPT = "silver_rows"
TOTAL = "decimal(38,4)"


def decisions_so_far(qave: DataFrame) -> DataFrame:
    """One row per decision of a lot with its greatest code and latest valid
    date.  All loads of a decision count, not only the last."""
    date = F.when(parse_compact_date("vdatum").isNotNull(), F.col("vdatum"))
    return qave.groupBy(trim_spaces("prueflos").alias("prueflos"), "kzart", "zaehler").agg(
        F.max("vcode").alias("vcode"), F.max(date).alias("vdatum"), F.max(LOAD_TS).alias(LOAD_TS))


def _kept_rows(source: str, new: DataFrame, kept: DataFrame | None) -> DataFrame:
    if source == "qave":
        return decisions_so_far(new if kept is None else kept.unionByName(new))
    keys = business_key(source)
    return latest_rows(new, keys) if kept is None else merged_latest(kept, new, keys)


def apply_load(load: TableSource, warehouse: Warehouse, first: bool = False) -> None:
    """Brings every cleansed table up to date with the rows of one load.
    ``first`` starts anew instead of from what the warehouse keeps.  Tables
    without new rows stay as they are."""
    builders: dict[str, list[str]] = {}
    for name, (source, _) in SILVER_BUILDERS.items():
        builders.setdefault(source, []).append(name)

    def update(source: str) -> None:
        new = load(source)
        if not first and new.isEmpty():
            return
        kept = warehouse.overwrite(_kept_rows(source, new, None if first else warehouse.read(KEPT, source)), KEPT, source)
        for name in builders[source]:
            builder = SILVER_BUILDERS[name][1]
            clean = usage_decision_rollup(kept) if source == "qave" else builder(kept, with_clean_keys)
            warehouse.overwrite(clean, "silver", name)

    in_parallel({source: (lambda s=source: update(s)) for source in builders})


def load_controls(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Rows of every cleansed table, and the sum of all its quantities and
    values with four decimals."""
    def control(name: str) -> DataFrame:
        table = warehouse.read("silver", name)
        amounts = [f.name for f in table.schema.fields if isinstance(f.dataType, DecimalType) and f.dataType.scale == 4]
        sums = [F.coalesce(F.sum(c).cast(TOTAL), F.lit(0).cast(TOTAL)) for c in amounts]
        total = sum(sums[1:], sums[0]) if sums else F.lit(0)
        return table.agg(F.count(F.lit(1)).alias("row_count"), total.cast(TOTAL).alias("control_total")).select(
            F.lit(load_no).alias("load_no"), F.lit(name).alias("table_name"), "row_count", "control_total")

    return union_all([control(name) for name in SILVER_BUILDERS])


def run_loads(loads: Iterable[TableSource], warehouse: Warehouse) -> DataFrame:
    """Applies loads one after another to an empty cleansed layer; stores and
    returns the controls after each."""
    controls = None
    for number, load in enumerate(loads, start=1):
        apply_load(load, warehouse, first=number == 1)
        after = load_controls(warehouse, number)
        controls = warehouse.overwrite(after if controls is None else controls.unionByName(after), "silver", "load_controls")
    return controls
