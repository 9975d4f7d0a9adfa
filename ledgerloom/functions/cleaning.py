"""The cleaning rules shared by all cleansed tables.

* Material keys are trimmed of spaces, then left-padded with ``0`` to 18
  characters; longer values are cut to their first 18.  Supplier numbers use
  the same rule at width 10.
* Other codes (plant, storage location, batch, currency, market, order) are
  trimmed of spaces only; their case is kept.
* Quantity and price text becomes ``decimal(18,4)``, rounding half up.  Text
  that is not a plain signed decimal (thousand separators, SAP's trailing
  minus, blanks) becomes NULL.
* ``yyyyMMdd`` text becomes a date only when it is a real calendar date.
* ``yyyyMM`` periods become the first day of their month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a padded material number and of a padded supplier number.
MATERIAL_WIDTH = 18
SUPPLIER_WIDTH = 10

DECIMAL_TYPE = "decimal(18,4)"

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DIGITS = r"^[0-9]+$"
_COMPACT_DATE = r"^[0-9]{8}$"
_PERIOD = r"^[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Removes leading and trailing spaces (not tabs), keeping case."""
    return F.trim(_col(c))


def pad_key(c: Column | str, width: int = MATERIAL_WIDTH) -> Column:
    """Trims spaces, then left-pads with zeros to ``width``; longer values are
    cut to their first ``width`` characters.  NULL stays NULL."""
    return F.lpad(F.trim(_col(c)), width, "0")


def pad_material(c: Column | str) -> Column:
    return pad_key(c, MATERIAL_WIDTH)


def pad_supplier(c: Column | str) -> Column:
    return pad_key(c, SUPPLIER_WIDTH)


def to_decimal(c: Column | str, dtype: str = DECIMAL_TYPE) -> Column:
    """Plain signed decimal text to ``decimal(18,4)``, rounding half up;
    anything else (``1,250.000``, ``12.5-``, blanks, overflow) gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(dtype))


def to_int(c: Column | str) -> Column:
    """Trimmed digit text to int; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` to a date, NULL unless it is a real calendar date
    (``00000000``, ``20230230`` and ``2023-05-17`` all give NULL)."""
    c = _col(c)
    return F.when(c.rlike(_COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))


def period_to_date(c: Column | str) -> Column:
    """A ``yyyyMM`` period of exactly six digits to the first day of that
    month; other text (``2024-05``, month 13) gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_PERIOD), F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def flag_to_boolean(c: Column | str, true_value: str = "X") -> Column:
    """True exactly when the raw flag equals ``X``; ``x``, blanks and NULL
    give false."""
    return _col(c).eqNullSafe(F.lit(true_value))
