"""Rows that stay apart although they share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` as ``row``, ``text`` and then all its columns as ``c0``, ``c1``
    and so on, which no name of theirs can clash with.  ``row`` holds the id
    and a hash of the text: rows that agree in both are one document, and rows
    of different texts are not, whatever their ids."""
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text = (F.col(f"c{docs.columns.index(c)}") for c in (id_column, text_column))
    return numbered.select(F.struct(key.alias("id"), F.xxhash64(text).alias("text")).alias("row"), text.alias("text"), *numbered.columns)


def without(rows: DataFrame, gone: DataFrame, names: list[str]) -> DataFrame:
    """The documents of ``rows`` (see ``identified``) whose ``row`` is not in
    ``gone``, with their columns named ``names`` again."""
    left_out = gone.select(F.col("row").alias("gone")).distinct()
    return rows.join(left_out, F.col("row") == F.col("gone"), "left_anti").drop("row", "text").toDF(*names)
