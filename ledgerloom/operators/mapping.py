"""Column mapping sheets.

A mapping sheet has rows ``(source_table, source_column, business_name,
include_in_gold)``.  It is configuration, a few dozen rows, so it is read to
the driver and turned into one ``select``: the data itself never leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MappingRule:
    source_table: str
    source_column: str
    business_name: str
    include: bool


def read_mapping_sheet(spark: SparkSession, path: str) -> list[MappingRule]:
    """Reads a headed CSV mapping sheet in file order.  Header names are
    matched case-insensitively; ``include_in_gold`` is true for ``1``."""
    sheet = spark.read.csv(path, header=True)
    cols = {c.strip().lower(): c for c in sheet.columns}
    ordered = sheet.select(
        F.col(cols["source_table"]), F.col(cols["source_column"]),
        F.col(cols["business_name"]), F.col(cols["include_in_gold"]),
    ).coalesce(1)
    return [
        MappingRule(r[0].strip(), r[1].strip(), r[2].strip(), str(r[3]).strip() == "1")
        for r in ordered.collect()
    ]


def apply_column_mapping(df: DataFrame, rules: Iterable[MappingRule], table: str) -> DataFrame:
    """Renames ``table``'s source columns to business names and keeps only the
    included ones, in sheet order, values unchanged.  Source names match the
    DataFrame's columns ignoring case; unmapped columns are dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    selected = []
    for rule in rules:
        if rule.source_table.lower() != table.lower() or not rule.include:
            continue
        source = by_lower.get(rule.source_column.lower())
        if source is None:
            raise ValueError(f"mapping names column {rule.source_column!r}, which {table} does not have")
        selected.append(F.col(source).alias(rule.business_name))
    return df.select(*selected)
