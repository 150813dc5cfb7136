"""Data-quality reports against brute-force counts over hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from basketry.operators import quality
from basketry.sources.exports import stack_by_position
from basketry.streaming.messages import with_decoded_payload

LINE = '{"InvoiceNo":"%s","StockCode":"A","Description":"D","Quantity":%d,"InvoiceDate":"%s","UnitPrice":2.5,"CustomerID":1,"Country":"UK"}'


def _messages(spark):
    t0 = dt.datetime(2011, 6, 1, 10, 0)
    rows = [
        # (partition, offset, value, arrived)
        (0, 0, LINE % ("1", 2, "2011-06-01T10:00:00.000Z"), t0),
        (0, 1, LINE % ("1", 2, "2011-06-01T10:00:00.000Z"), t0 + dt.timedelta(seconds=5)),
        (0, 2, LINE % ("1", 2, "2011-06-01T10:00:00.000Z"), t0 + dt.timedelta(seconds=9)),
        (0, 3, LINE % ("2", 4, "2011-05-20T10:00:00.000Z"), t0),
        (1, 0, LINE % ("3", 1, "2011-05-31 08:00:00"), t0),
        (1, 1, "oops", t0 + dt.timedelta(days=1)),
        (1, 2, None, t0 + dt.timedelta(days=1)),
    ]
    data = [(b"k", None if v is None else v.encode(), "t", p, o, a) for p, o, v, a in rows]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, arrived_at timestamp")
    return with_decoded_payload(df)


def test_lateness(spark):
    got = {(r.partition, r.arrival_day): r for r in quality.message_lateness(_messages(spark)).collect()}
    p0 = got[(0, "2011-06-01")]
    assert (p0.messages, p0.dated, p0.late_hour, p0.late_day, p0.late_week) == (4, 4, 1, 1, 1)
    p1 = got[(1, "2011-06-01")]
    assert (p1.messages, p1.dated, p1.late_hour, p1.late_day, p1.late_week) == (1, 1, 1, 1, 0)
    assert got[(1, "2011-06-02")].messages == 2 and got[(1, "2011-06-02")].dated == 0


def test_retries(spark):
    got = {r.partition: r for r in quality.producer_retries(_messages(spark)).collect()}
    assert (got[0].messages, got[0].repeated_payloads, got[0].extra_copies, got[0].extra_amount) == (4, 1, 2, Decimal("10.0000"))
    assert (got[1].messages, got[1].repeated_payloads, got[1].extra_copies) == (3, 0, 0)


def test_overlap(spark):
    schema = "invoice_no string, stock_code string, description string, quantity bigint, invoice_date string, unit_price double, customer_id bigint, country string"
    a = [("1", "A", "d", 1, "1/1/2011 1:00", 1.0, 7, "UK"), ("1", "B", "d", 1, "1/1/2011 1:00", 1.0, 7, "UK"), ("2", "A", "d", 1, "1/1/2011 1:00", 1.0, 7, "UK")]
    b = [("1", "B", "d", 1, "1/1/2011 1:00", 1.0, 7, "UK"), ("1", "A", "d", 1, "1/1/2011 1:00", 1.0, 7, "UK"), ("2", "A", "d", 2, "1/1/2011 1:00", 1.0, 7, "UK"), ("3", "A", None, 1, None, 1.0, None, "UK")]
    stacked = stack_by_position({"a": spark.createDataFrame(a, schema), "b": spark.createDataFrame(b, schema)})
    got = {r.source: r for r in quality.export_overlap(stacked).collect()}
    assert (got["a"].invoices, got["a"].shared_invoices, got["a"].identical_shared_invoices, got["a"].lines_in_shared_invoices) == (2, 2, 1, 3)
    assert (got["b"].invoices, got["b"].shared_invoices, got["b"].identical_shared_invoices) == (3, 2, 1)
    brute = Counter(inv for inv, *_ in a) & Counter(inv for inv, *_ in b)
    assert set(brute) == {"1", "2"}
