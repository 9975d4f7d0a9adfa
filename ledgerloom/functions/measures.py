"""Measure expressions: zero fill, guarded division and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: Column | str) -> Column:
    """NULL measure read as 0, keeping the column's type."""
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(num: Column | str, den: Column | str, default: Column | None = None) -> Column:
    """``num / den`` as a double; NULL (or ``default``) when ``den`` is 0 or
    NULL."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    ratio = F.when(d != 0, n / d)
    return ratio if default is None else F.coalesce(ratio, default)


def forecast_accuracy(abs_error: Column | str, actual_total: Column | str) -> Column:
    """One minus the weighted absolute percentage error, floored at 0:
    ``max(0, 1 - sum|A - F| / sum A)``; NULL when ``sum A <= 0``.

    Callers pass sums of per-cell absolute errors, so errors never offset
    across cells, and recompute the ratio at every level of aggregation.
    """
    a = _col(actual_total).cast("double")
    e = _col(abs_error).cast("double")
    return F.when(a > 0, F.greatest(F.lit(0.0), F.lit(1.0) - e / a))


def round_half_up(c: Column | str, scale: int, dtype: str) -> Column:
    """Rounds half up to ``scale`` decimals and casts to ``dtype``."""
    return F.round(_col(c), scale).cast(dtype)
