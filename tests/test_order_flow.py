"""Receipts and invoices matched one unit at a time."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans.order_flow import receipt_to_invoice_days

LINES = "ebeln string, ebelp string, vgabe string, budat string, shkzg string, menge int"


def unit_by_unit(lines):
    items, out = {}, Counter()
    for ebeln, ebelp, vgabe, budat, shkzg, menge in lines:
        if vgabe.strip() in "12" and budat and budat != "00000000" and menge is not None:
            items.setdefault((ebeln, ebelp), {"1": [], "2": []})[vgabe.strip()].append((budat, -menge if (shkzg or "").strip() == "H" else menge))
    for item, sides in items.items():
        queues = []
        for side in "12":
            units = [d for d, q in sorted(sides[side]) for _ in range(max(q, 0))]
            queues.append(units[:max(0, sum(q for _, q in sides[side]))])
        for i in range(max(map(len, queues))):
            out[(*item, *(q[i] if i < len(q) else None for q in queues))] += 1
    day = lambda t: t and dt.datetime.strptime(t, "%Y%m%d").date()
    return sorted(((a, b, day(r), day(i), n, (day(i) - day(r)).days if r and i else None) for (a, b, r, i), n in out.items()), key=repr)


def test_matches_unit_by_unit(spark):
    rng = random.Random(8)
    days = ["20250131", "20250201", "20250203", "20250310", "00000000", None]
    lines = [(str(rng.randrange(40)), rng.choice(["10", "20"]), rng.choice(["1", "1 ", "2", "2", "3"]), rng.choice(days),
              rng.choice(["S", "S", "S", "H", " H", None]), rng.choice([None, 0, 1, 3, 7, 12, -2])) for _ in range(600)]
    got = receipt_to_invoice_days(spark.createDataFrame(lines, LINES).withColumn("menge", F.col("menge").cast("decimal(18,4)")))
    assert sorted(((*r[:4], int(r.quantity), r.days_to_invoice) for r in got.collect()), key=repr) == unit_by_unit(lines)


def test_sample_has_matches_in_both_directions(spark, sample_dir):
    rows = jobs.receipt_to_invoice_days(spark, sample_dir).collect()
    assert len({r[:4] for r in rows}) == len(rows) and min(r.quantity for r in rows) > 0
    assert any(r.days_to_invoice for r in rows) and any(r.invoice_date is None for r in rows)
