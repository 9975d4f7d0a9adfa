"""A table of bits that tells which rows may have a partner in another table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS = 1 << 20
#: 8 MB, so the table can go to every task, however many values it stands for.
MAX_BITS = 1 << 26


class BitTable:
    """Marks the 64-bit hashes in one column.  ``has`` is true for each of
    them and for few others; beyond about a million values more others pass,
    so an exact join has to follow."""

    def __init__(self, values: DataFrame, column: str):
        n = values.agg(F.approx_count_distinct(column)).first()[0]
        bits = MIN_BITS
        while bits < 64 * n and bits < MAX_BITS:
            bits *= 2
        self.shift = 64 - (bits.bit_length() - 1)
        slots = values.select(F.shiftrightunsigned(column, self.shift).alias("slot"))
        cells = slots.selectExpr("shiftright(slot, 3) AS cell", "shiftleft(1, CAST(slot % 8 AS INT)) AS bit")
        self.table = np.zeros(bits // 8, np.uint8)
        # At most one small row for each byte of the table.
        for cell, byte in cells.groupBy("cell").agg(F.bit_or("bit")).toLocalIterator():
            self.table[cell] = byte

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes.view(np.uint64) >> np.uint64(self.shift)).astype(np.int64)
        return (self.table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
