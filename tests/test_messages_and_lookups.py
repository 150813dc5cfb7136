"""Message decoding, encoding and typed-number parsing on hand-built rows.

Every payload and typed text below is made up for the test, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from basketry.functions.dates import parse_invoice_ts, parse_message_ts
from basketry.functions.numbers import parse_typed_integer
from basketry.streaming.messages import clean_sales, corrupt_messages, decode_messages, encode_messages, with_decoded_payload


def _messages(spark, payloads):
    rows = [
        (None if p is None else b"k", None if p is None else p.encode("utf-8"), "t", 0, i, dt.datetime(2011, 6, 1), 0)
        for i, p in enumerate(payloads)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    return spark.createDataFrame(rows, schema)


GOOD = '{"InvoiceNo":"700123","StockCode":"K42","Description":"CAFÉ","Quantity":3,"InvoiceDate":"2011-06-01T17:00:00.000Z","UnitPrice":1.00005,"CustomerID":%s,"Country":"Norway","TotalAmount":3.00015}'


def test_decode_ids_prices_and_corrupt(spark):
    payloads = [
        GOOD % "17850",
        GOOD % "17850.0",
        GOOD % '"17850"',
        GOOD % "17850.5",
        "oops",
        "",
        "   ",
        '{"InvoiceNo":"5',
        '{{"InvoiceNo":"1"}',
        '{"InvoiceNo":"1","Quantity":"3"}',
        '{"InvoiceNo":"1"} trailing',
        "[1, 2]",
        None,
        '{"InvoiceNo":"9","Extra":1}',
    ]
    rows = {r.offset: r for r in decode_messages(_messages(spark, payloads)).collect()}
    for i in range(3):
        assert rows[i].customer_id == 17850 and rows[i].corrupt_record is None
        assert rows[i].unit_price == Decimal("1.0001") and rows[i].total_amount == Decimal("3.0002")
        assert rows[i].description == "CAFÉ" and rows[i].quantity == 3
    assert rows[3].customer_id is None and rows[3].corrupt_record is None
    for i in range(4, 12):
        assert rows[i].corrupt_record == payloads[i], payloads[i]
        assert rows[i].invoice_no is None and rows[i].quantity is None
    assert rows[12].corrupt_record is None and rows[12].invoice_no is None
    assert rows[13].invoice_no == "9" and rows[13].corrupt_record is None

    quarantined = {r.offset for r in corrupt_messages(_messages(spark, payloads)).collect()}
    assert quarantined == set(range(4, 12))


def test_strict_payloads(spark):
    """Texts that hold more than one object, or a value of another kind than its field, are set aside."""
    corrupt = [
        '{"InvoiceNo":"1"} {"InvoiceNo":"2"}',
        '{"InvoiceNo":"1"},{"InvoiceNo":"2"}',
        '{"InvoiceNo":"1"}}',
        "{'InvoiceNo':'1'}",
        '{"Description":{"a":1}}',
        '{"Description":true}',
        '{"CustomerID":"abc"}',
        '{"CustomerID":true}',
        '{"CustomerID":[1]}',
        '{"UnitPrice":"2.50"}',
    ]
    good = [
        ' {"Description":null,"CustomerID":null} ',
        '{"CustomerID":"17850.0","UnitPrice":2}',
        '{"Description":"a } b"}',
        '{"Meta":{"Quantity":"two","InvoiceNo":7},"Quantity":2}',
        '{"Meta":[{"UnitPrice":"free"}],"Note":"Quantity: STRING"}',
        '{"quantity":"two","Invoice No":5}',
    ]
    rows = {r.offset: r.corrupt_record for r in decode_messages(_messages(spark, corrupt + good)).collect()}
    assert [rows[i] for i in range(len(rows))] == corrupt + [None] * len(good)


def test_message_times(spark):
    day = lambda *rest: dt.datetime(2011, 6, 1, *rest)
    cases = {
        "2011-06-01T17:00Z": day(17),
        "2011-06-01T17:00:00.123456Z": day(17, 0, 0, 123456),
        "2011-06-01T17:00:00+0100": day(16),
        "2011-06-01T17:00:00-01:00": day(18),
        "2011-06-01 17:00:00.000": day(17),
        "6/1/2011 17:00": day(17),
        "2011-06-31T17:00:00Z": None,
        "17:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    assert {r.d: r.ts for r in df.select("d", parse_message_ts("d").alias("ts")).collect()} == cases


def test_decode_with_schema_from_a_sample(spark):
    from basketry.streaming.messages import payload_schema_from_sample

    # A sample message made up for the test, with the id written as text.
    sample = '{"CustomerID": "70001", "InvoiceNo": "T-9", "Quantity": 4, "StockCode": "LAMP", "UnitPrice": 3.5}'
    schema = payload_schema_from_sample(spark, sample)
    assert "_corrupt_record" in schema.fieldNames()
    out = with_decoded_payload(_messages(spark, [GOOD % "17850", "oops"]), schema=schema).orderBy("offset").collect()
    assert (out[0].invoice_no, out[0].quantity, out[0].customer_id, out[0].country) == ("700123", 3, 17850, None)
    assert out[1].corrupt_record == "oops"


def test_encode_round_trip(spark):
    clean = spark.createDataFrame(
        [("1001", "A1", 'RED "MUG"', 2, dt.datetime(2011, 1, 5, 9, 0), Decimal("2.5000"), 101, "Norway", Decimal("5.0000"))],
        "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp, "
        "unit_price decimal(18,4), customer_id bigint, country string, total_amount decimal(38,4)",
    )
    msg = encode_messages(clean).first()
    body = json.loads(msg.value)
    assert msg.key == "1001"
    assert body["InvoiceDate"] == "2011-01-05T09:00:00.000Z"
    assert body["Description"] == 'RED "MUG"' and body["UnitPrice"] == 2.5
    back = decode_messages(_messages(spark, [msg.value])).first()
    assert (back.invoice_no, back.description, back.quantity, back.customer_id) == ("1001", 'RED "MUG"', 2, 101)


def test_typed_customer_numbers(spark):
    cases = {
        " 123 ": 123,
        "\t42\t": 42,
        "080227": 80227,
        "+5": 5,
        "-5": -5,
        "１２３": 123,
        "١٢٣": 123,
        "12345.0": None,
        "12,345": None,
        "abc": None,
        "": None,
        "99999999999999999999": None,
        "9223372036854775807": 9223372036854775807,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_typed_integer("t").alias("v")).collect()}
    assert got == cases


def test_date_forms(spark):
    cases = {
        "1/5/2011 9:00": dt.datetime(2011, 1, 5, 9, 0),
        "01/05/2011 09:00": dt.datetime(2011, 1, 5, 9, 0),
        "3/18/2011 12:56:00": dt.datetime(2011, 3, 18, 12, 56),
        "2010-12-01 08:26:00": dt.datetime(2010, 12, 1, 8, 26),
        "12/1/10 8:26": None,
        "2010-02-30 09:00:00": None,
        "31/12/2010 10:05": None,
        " 1/5/2011 9:00": None,
        "": None,
        "not a date": None,
        "012/1/2010 8:26": None,
        "1/5/2011 009:00": None,
        "1/5/+12010 9:00": None,
        "1/5/-2010 9:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.ts for r in df.select("d", parse_invoice_ts("d").alias("ts")).collect()}
    assert got == cases
    iso = spark.createDataFrame([("2011-06-01T17:00:00.000Z",), ("2011-06-01 17:00:00",), ("6/1/2011 17:00",)], "d string")
    assert {r.ts for r in iso.select(parse_message_ts("d").alias("ts")).collect()} == {dt.datetime(2011, 6, 1, 17, 0)}


def test_filters_do_not_repeat_the_parse(spark):
    messages = spark.createDataFrame([("{}",)], "value string")
    plan = clean_sales(with_decoded_payload(messages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_payloads_close_to_the_usual_form(spark):
    broken = [
        '{"InvoiceNo":"1","InvoiceNo":"2"}',
        '{"InvoiceNo":"1",}',
        '{"InvoiceNo":"1" "StockCode":"K"}',
        '{"StockCode":5,"Quantity":3}',
        '{"StockCode":"K","Quantity":"3"}',
        '{"StockCode":"K","Quantity":03}',
        '{"StockCode":"K\tL","Quantity":3}',
        '{"StockCode":"K"}{"StockCode":"L"}',
    ]
    good = ['{"StockCode":"K","Quantity":3}', '{"Quantity": 3, "StockCode": "K"}', ' { "StockCode" : "K" , "Quantity" : 3 } ', '{"StockCode":"\\u004b","Quantity":3}']
    rows = {r.offset: r for r in decode_messages(_messages(spark, broken + good)).collect()}
    assert [rows[i].corrupt_record for i in range(len(rows))] == broken + [None] * len(good)
    assert {(rows[i].stock_code, rows[i].quantity) for i in range(len(broken), len(rows))} == {("K", 3)}
