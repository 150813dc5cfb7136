"""Net sales, products bought together and segment movement against plain loops, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from basketry.operators.cancellations import net_sales
from basketry.operators.segment_movement import segment_movement

UTC = dt.timezone.utc


def take_back(lines: list[tuple]) -> dict:
    """Walk through each pair's lines one by one."""
    pairs = defaultdict(list)
    for invoice, code, quantity, at, price, customer in lines:
        if price > 0 and (quantity > 0 or invoice.startswith("C")) and quantity:
            at = at if at and at.year > 1900 else None
            period = 1 if at else (0 if quantity > 0 else 2)
            pairs[customer, code].append((period, at or dt.datetime.min.replace(tzinfo=UTC), quantity < 0, -price, quantity))
    found = {}
    for pair, own in pairs.items():
        stock, gross, cancelled, unmatched = 0, Decimal(0), Decimal(0), 0
        for *_, cancels, price, quantity in sorted(own):
            if cancels:
                taken = min(stock, -quantity)
                stock, cancelled, unmatched = stock - taken, cancelled - taken * price, unmatched - quantity - taken
            else:
                stock, gross = stock + quantity, gross - quantity * price
        found[pair] = (gross, cancelled, gross - cancelled, unmatched)
    return found


def test_net_sales_match_a_walk_through_each_pair(spark):
    rng = random.Random(5)
    times = [None, dt.datetime(1900, 1, 1, tzinfo=UTC), *(dt.datetime(2011, 1, d, tzinfo=UTC) for d in range(1, 29))]

    def line(customer, code, times=times):
        quantity = rng.choice([1, 2, 3, 10, -1, -2, -4, -9, 0])
        invoice = rng.choice(["C1", "C2"] if quantity < 0 and rng.random() < 0.9 else ["1", "2", "c3"])
        return invoice, code, quantity, rng.choice(times), Decimal(rng.choice(["1.5", "2", "2.25", "0", "-1"])), customer

    lines = [line(rng.randint(1, 6), rng.choice(["A", "a", "B"])) for _ in range(600)]
    busy = [dt.datetime(2011, 2, 1, tzinfo=UTC) + dt.timedelta(minutes=i) for i in range(5000)]
    lines += [line(7, "A", busy) for _ in range(6000)]  # lies in several partitions
    lines += [("C9", "only cancelled", -3, times[5], Decimal("2"), 1), ("9", "only sold", 3, times[5], Decimal("2"), 1)]
    schema = "invoice_no string, stock_code string, quantity long, invoice_ts timestamp, unit_price decimal(18,4), customer_id long"
    got = net_sales(spark.createDataFrame(lines, schema).repartition(4)).collect()
    assert {(r.customer_id, r.stock_code): tuple(r)[2:] for r in got} == take_back(lines)


def test_movement_adds_up_month_by_month(spark):
    rng = random.Random(7)
    lines = [(rng.randint(1, 40), str(rng.randint(1, 400)), dt.datetime(2011, rng.choice([1, 2, 3, 6, 7]), rng.randint(1, 28), tzinfo=UTC), rng.randint(1, 9)) for _ in range(500)]
    lines += [(99, "1", dt.datetime(1900, 1, 1, tzinfo=UTC), 1), (98, "1", None, 1)]
    clean = spark.createDataFrame(lines, "customer_id long, invoice_no string, invoice_ts timestamp, total_amount long")
    clean = clean.withColumn("total_amount", F.col("total_amount").cast("decimal(38,4)"))
    rows = segment_movement(clean).collect()
    before = 0
    for month in ("2011-01", "2011-02", "2011-03", "2011-06", "2011-07"):
        own = [r for r in rows if r.month == month]
        assert sum(r.customers for r in own if r.from_segment) == before
        before = sum(r.customers for r in own)
        assert before == len({c for c, _, at, _ in lines if at and at.year > 1900 and f"{at:%Y-%m}" <= month})
    assert len({r.month for r in rows}) == 5
    assert segment_movement(clean.where("false")).count() == 0
