"""Product versions and stock value changes against plain loops."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal as Dec

from ledgerloom import jobs
from ledgerloom.plans.dimensions import dim_product
from ledgerloom.plans.cleanse import clean_material
from ledgerloom.plans.history import product_history, stock_value_change

MARA = "matnr string, mtart string, matkl string, meins string, ersda string, ingestion_ts timestamp"


def test_repeated_loads_become_periods(spark):
    at = lambda day, hour=2: dt.datetime(2026, 7, day, hour)
    rows = [("7", "FERT", "A", "PC", "20200101", at(1)), (" 7", "FERT", "A", "PC", "20200101", at(2)), ("07", "FERT", "B", "PC", "20200101", at(3)),
            ("7", "FERT", "C", "PC", "20200101", at(3, 14)), ("7", "FERT", "A", "PC", "20200101", at(5)), ("7", "FERT", "A", "PC", "20200101", at(5)),
            (None, None, None, None, None, at(1)), (None, None, None, None, "20200230", at(4)), (None, "ROH", None, None, None, at(6)),
            ("8", "ROH", "A", "KG", None, at(9, 23))]
    mara = spark.createDataFrame(rows, MARA)
    keys = {r.matnr: r.product_key for r in dim_product(clean_material(mara)).collect()}
    day = lambda n: dt.date(2026, 7, n)
    seven, eight = "7".rjust(18, "0"), "8".rjust(18, "0")
    created = dt.date(2020, 1, 1)
    assert sorted(map(tuple, product_history(mara, dim_product(clean_material(mara))).collect()), key=repr) == sorted([
        (keys[seven], seven, "FERT", "A", "PC", created, day(1), day(3), False), (keys[seven], seven, "FERT", "C", "PC", created, day(3), day(5), False),
        (keys[seven], seven, "FERT", "A", "PC", created, day(5), None, True), (keys[eight], eight, "ROH", "A", "KG", None, day(9), None, True),
        (keys[None], None, None, None, None, None, day(1), day(6), False), (keys[None], None, "ROH", None, None, None, day(6), None, True)], key=repr)


def test_periods_of_a_material_meet_and_end_with_the_current_one(spark, odd_dir):
    periods = {}
    for r in jobs.product_history(spark, odd_dir).collect():
        periods.setdefault(r.matnr, []).append(r)
    current = {r.matnr: r for r in jobs.clean_material(spark, odd_dir).collect()}
    assert set(periods) == set(current)
    for matnr, own in periods.items():
        own.sort(key=lambda r: r.effective_from_date)
        assert [r.effective_to_date for r in own] == [r.effective_from_date for r in own[1:]] + [None]
        assert [r.is_current_flag for r in own] == [False] * (len(own) - 1) + [True]
        assert own[-1][2:6] == current[matnr][1:5]
        assert all(a[2:6] != b[2:6] for a, b in zip(own, own[1:]))


def plain_changes(plain, batch, prices):
    rounded = lambda x: x.quantize(Dec("0.0001"), ROUND_HALF_UP)
    month = lambda y, p: (dt.date(y + p // 12, p % 12 + 1, 1) - dt.timedelta(days=1)) if 1 <= p <= 12 else None
    stock, known, out = {}, {}, []
    for matnr, werks, *_, year, period, a, b, c in plain + batch:
        if month(year, period):
            key = (matnr, werks, month(year, period))
            stock[key] = stock.get(key, 0) + sum(x or 0 for x in (a, b, c))
    for matnr, bwkey, year, period, price in prices:
        if price is not None and month(year, period):
            known[matnr, bwkey, month(year, period)] = price
    before = {}
    for (matnr, werks, end), qty in sorted(stock.items()):
        price_month = max((m for a, b, m in known if (a, b) == (matnr, werks) and m <= end), default=None)
        price = known.get((matnr, werks, price_month))
        effects = (None, None)
        if (matnr, werks) in before:
            old_qty, old_price = before[matnr, werks]
            effects = (rounded((qty - old_qty) * old_price), rounded(((price or 0) - old_price) * qty))
        before[matnr, werks] = (qty, price or Dec(0))
        out.append((matnr, werks, end, qty, price, price_month, rounded(qty * (price or Dec(0))), *effects))
    return out


def test_stock_value_change_matches_a_plain_loop(spark):
    rng = random.Random(4)
    qty = lambda: rng.choice([None, Dec(rng.randrange(-5, 400)) / 8])
    keys = lambda extra: {(m, w, *(rng.choice("xy") for _ in range(extra)), rng.choice([2024, 2025]), rng.randrange(0, 14)) for m in "ab" for w in ("P", "Q") for _ in range(14)}
    plain = [(*k, qty(), qty(), qty()) for k in keys(1)]
    batch = [(*k, qty(), qty(), qty()) for k in keys(2)]
    prices = [(*k, rng.choice([None, Dec(rng.randrange(1, 9999)) / 16])) for k in keys(0) if k[0] != "b" or k[1] != "Q"]
    three = lambda *names: ", ".join(f"{n} decimal(18,4)" for n in names)
    got = stock_value_change(
        spark.createDataFrame(plain, "matnr string, werks string, lgort string, lfgja int, lfmon int, " + three("labst", "insme", "speme")),
        spark.createDataFrame(batch, "matnr string, werks string, lgort string, charg string, lfgja int, lfmon int, " + three("clabs", "cinsm", "cspem")),
        spark.createDataFrame(prices, "matnr string, bwkey string, lfgja int, lfmon int, " + three("verpr"))).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:3]) == plain_changes(plain, batch, prices)


def test_effects_add_up_to_the_change_in_value(spark, sample_dir):
    rows = sorted(jobs.stock_value_change(spark, sample_dir).collect(), key=lambda r: r[:3])
    assert rows and any(r.price_month_end not in (None, r.month_end) for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert abs(b.stock_value - a.stock_value - b.quantity_effect - b.price_effect) <= Dec("0.0002")
        else:
            assert b.quantity_effect is None and b.price_effect is None
