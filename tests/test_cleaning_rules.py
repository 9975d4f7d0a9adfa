"""The shared cleaning rules, on hand-made values with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.calendar import calendar_attributes, date_key, fiscal_period_end
from ledgerloom.functions.cleaning import (
    flag_to_boolean,
    pad_key,
    parse_compact_date,
    period_to_date,
    to_decimal,
    to_int,
)
from ledgerloom.plans.cleanse import effective_unit_cost


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_pad_key_trims_pads_and_cuts(spark):
    got = _values(spark, [" 42", "  ", "12345678901", None, "7 "], lambda c: pad_key(c, 10))
    assert got == ["0000000042", "0000000000", "1234567890", None, "0000000007"]


def test_material_numbers_collapse_to_one_key(spark):
    got = _values(spark, ["7", " 7", "000000000000000007"], lambda c: pad_key(c, 18))
    assert set(got) == {"000000000000000007"}


def test_decimal_parsing_rounds_half_up_and_rejects_dirty_text(spark):
    got = _values(spark, ["1.00005", "1,000", "12.5-", "-3.250", "", None, "1e5", "120.000"], to_decimal)
    assert got == [Decimal("1.0001"), None, None, Decimal("-3.2500"), None, None, None, Decimal("120.0000")]


def test_compact_dates_must_be_real_calendar_dates(spark):
    got = _values(spark, ["20240229", "00000000", "2024-01-01", "20230230", "17.05.2023", None], parse_compact_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_periods_need_exactly_six_digits(spark):
    got = _values(spark, ["202405", "2024-05", "202413", None, "2024051"], period_to_date)
    assert got == [dt.date(2024, 5, 1), None, None, None, None]


def test_integers_from_trimmed_digits(spark):
    assert _values(spark, [" 35", "x", None, "4"], to_int) == [35, None, None, 4]


def test_flag_is_true_only_for_capital_x(spark):
    assert _values(spark, ["X", "x", None, " X"], flag_to_boolean) == [True, False, False, False]


def test_fiscal_period_end_and_calendar(spark):
    df = spark.createDataFrame([(2024, 2), (2024, 13)], "y int, p int")
    assert [r[0] for r in df.select(fiscal_period_end("y", "p")).collect()] == [dt.date(2024, 2, 29), None]
    day = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    attrs = calendar_attributes("d")
    row = day.select(date_key("d").alias("k"), attrs["year"].alias("y"), attrs["week_of_year"].alias("w"),
                     attrs["month_name"].alias("m"), attrs["is_month_end"].alias("e")).first()
    assert (row.k, row.y, row.w, row.m, row.e) == (20210101, 2021, 53, "January", False)


def test_unit_cost_divides_by_price_unit(spark):
    df = spark.createDataFrame([(Decimal("250"), Decimal("100")), (Decimal("250"), Decimal("0")), (None, Decimal("1"))],
                               "p decimal(18,4), u decimal(18,4)")
    got = [r[0] for r in df.select(effective_unit_cost(F.col("p"), F.col("u"))).collect()]
    assert got == [Decimal("2.500000"), None, None]


def test_utc_date_ignores_session_time_zone(spark):
    from ledgerloom.functions.calendar import utc_date
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
