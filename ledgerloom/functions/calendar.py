"""Calendar expressions: integer date keys, calendar attributes and month
arithmetic used by the dimensional model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_unknown(c: Column | str) -> Column:
    """``date_key`` with NULL dates mapped to the unknown key -1."""
    return F.coalesce(date_key(c), F.lit(UNKNOWN_KEY)).cast("int")


def calendar_attributes(c: Column | str) -> dict[str, Column]:
    """The calendar columns of the date dimension for a date column."""
    d = _col(c)
    return {
        "date_key": date_key(d),
        "year": F.year(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "day_of_month": F.dayofmonth(d),
        "week_of_year": F.weekofyear(d),
        "is_month_end": d == F.last_day(d),
    }


def fiscal_period_end(year: Column | str, period: Column | str) -> Column:
    """Last day of a fiscal period read as a calendar month; periods outside
    1..12 and years outside 1..9999 give NULL."""
    y, p = _col(year).cast("int"), _col(period).cast("int")
    return F.when(p.between(1, 12) & y.between(1, 9999), F.last_day(F.make_date(y, p, F.lit(1))))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def month_index(c: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def period_text_minus_months(period: Column | str, months: Column | int) -> Column:
    """``yyyyMM`` text shifted back by ``months``; NULL when the text is not a
    valid six-digit month."""
    from ledgerloom.functions.cleaning import period_to_date

    start = period_to_date(period)
    m = F.lit(months) if isinstance(months, int) else months
    return F.date_format(F.add_months(start, -m), "yyyyMM")
