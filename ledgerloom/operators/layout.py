"""Table layout jobs: clustering rows on their main keys so that Parquet
min/max statistics let scans skip files, and recording table statistics for
the optimiser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task clusters and writes, unless the caller says otherwise.
ROWS_PER_RANGE = 5_000_000
# Bits kept per clustering key in the interleaved (Z-order) value.
_Z_VALUE_BITS = 63


def _normalised(key: str, lo: int | None, hi: int | None, bits: int) -> Column:
    """The key, found from ``lo`` to ``hi``, shifted to start at 0 and scaled
    down to ``bits`` bits."""
    if lo is None or hi is None:  # no row has the key
        return F.lit(0).cast("long")
    return F.shiftright(F.col(key).cast("long") - F.lit(lo).cast("long"), max(0, (hi - lo).bit_length() - bits))


def z_value(parts: Sequence[Column], bits: int) -> Column:
    """Interleaves the low ``bits`` bits of non-negative integer columns
    (Morton order), so rows close in every key are close in the value."""
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, p in enumerate(parts):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(p, b).bitwiseAND(F.lit(1)), b * len(parts) + i))
    return z


def clustered(df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ("date_key",),
              rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rows range-partitioned on (partition columns, Z-value of ``keys``) and
    sorted within partitions, ready for a partitioned write.  Each task holds
    one contiguous range, so it writes one file per partition value in that
    range, and the files cover narrow ranges of the clustering keys.

    The number of ranges follows the row count of ``df``, which is found in one
    pass with the least and greatest keys.  Rows equal in all keys, such as
    those of unknown members, are spread by a hash of the whole row."""
    found = df.agg(F.count(F.lit(1)), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    sized = -(-found[0] // rows_per_range)
    tasks = max(sized, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bits = _Z_VALUE_BITS // len(keys)
    normalised = {f"_z{i}": _normalised(k, found[1 + 2 * i], found[2 + 2 * i], bits) for i, k in enumerate(keys)}
    with_parts = df.withColumns({**normalised, "_spread": F.xxhash64(*df.columns)})
    order = [*partition_by, "_z", "_spread"]
    return (
        with_parts.withColumn("_z", z_value([F.col(c) for c in normalised], bits))
        .drop(*normalised)
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .drop("_z", "_spread")
    )


def table_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Computes table-level statistics into the catalog (``ANALYZE TABLE``)
    and returns the recorded row count as (table_name, row_count)."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.filter(F.col("col_name") == "Statistics").select(
        F.lit(table.split(".")[-1]).alias("table_name"),
        F.regexp_extract("data_type", r"(\d+) rows", 1).cast("long").alias("row_count"),
    )
