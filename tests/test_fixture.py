"""A 13-row fixture of three exports with hand-computed answers.

The exports differ in header names and in how customer numbers are typed,
and cover a quoted comma, nulls, a return, a zero price, a duplicate across
files, a bad date and a month with no sales. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import cleaning, interactions, rfm, sales
from basketry.sources.csv import csv_scan
from basketry.sources.exports import source_counts, stack_by_position

A_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,1/5/2011 9:00,2.50,101,Norway
1001,B2,"7"" FRAME, OAK",1,1/5/2011 9:00,10.00,101,Norway
1002,A1,RED MUG,2,1/20/2011 23:00,2.50,101,Norway
1003,A1,RED MUG,4,1/31/2011 23:59,2.25,102,France
1004,C3,,1,2/1/2011 8:00,4.00,102,France
"""

B_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
C1005,A1,RED MUG,-2,3/1/2011 10:00,2.50,101.0,Norway
1006,A1,RED MUG,6,3/2/2011 10:00,2.50,101.0,Norway
1007,C3,TEA TIN,3,3/3/2011 12:00,4.00,,Germany
1008,C3,TEA TIN,5,3/8/2011 23:00,4.00,103.0,Germany
1009,D4,SAMPLE,1,3/9/2011 23:30,0.00,103.0,Germany
"""

C_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1003,A1,RED MUG,4,1/31/2011 23:59,2.25,102,France
1010,B2,OAK FRAME,3,not a date,10.00,102,France
1011,C3,TEA TIN,1,3/10/2011 1:00,4.00,104,Spain
"""

# The second export stores customer numbers as floating point.
B_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)


@pytest.fixture(scope="module")
def raw(spark):
    folder = pathlib.Path(tempfile.mkdtemp(prefix="basketry-fixture-"))
    paths = {}
    for name, text in (("a", A_CSV), ("b", B_CSV), ("c", C_CSV)):
        os.makedirs(folder / name)
        (folder / name / f"{name}.csv").write_text(text)
        paths[name] = str(folder / name)
    sources = {
        "a": csv_scan(spark, paths["a"]),
        "b": csv_scan(spark, paths["b"], schema=B_SCHEMA),
        "c": csv_scan(spark, paths["c"]),
    }
    return stack_by_position(sources).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw).cache()


def test_source_counts(raw):
    counts = {r.source: r.rows for r in source_counts(raw, ["a", "b", "c", "empty"]).collect()}
    assert counts == {"a": 5, "b": 5, "c": 3, "empty": 0, None: 13}


def test_quoted_comma_and_float_ids(raw):
    rows = raw.collect()
    assert any(r.description == '7" FRAME, OAK' for r in rows)
    assert {r.customer_id for r in rows if r.source == "b"} == {101, 103, None}


def test_funnel(raw):
    f = cleaning.cleaning_funnel(raw).first()
    assert (f.raw_rows, f.after_null_drop, f.after_sign_filter, f.null_timestamp) == (13, 11, 9, 1)
    assert (f.removed_nulls, f.removed_sign) == (2, 2)


def test_rejected_plus_clean_is_raw(raw, clean):
    rejected = cleaning.rejected_lines(raw).collect()
    assert sorted(r.reason for r in rejected) == ["non_positive", "non_positive", "null", "null"]
    assert len(rejected) + clean.count() == raw.count()


def test_distinct_triples_and_ratings(clean):
    triples = interactions.distinct_interactions(clean)
    assert triples.count() == 7
    ratings = {(r.customer_id, r.stock_code): r.rating for r in interactions.interaction_ratings(triples).collect()}
    assert ratings == {(101, "A1"): 2, (101, "B2"): 1, (102, "A1"): 1, (102, "B2"): 1, (103, "C3"): 1, (104, "C3"): 1}


def test_indices(clean):
    triples = interactions.distinct_interactions(clean)
    users = {r.customer_id: r.user_idx for r in interactions.customer_index(triples).collect()}
    items = {r.stock_code: r.item_idx for r in interactions.product_index(triples).collect()}
    assert users == {101: 0, 102: 1, 103: 2, 104: 3}
    assert items == {"A1": 0, "B2": 1, "C3": 2}
    both = interactions.dictionaries(triples)
    assert {r.customer_id: r.user_idx for r in both[0].collect()} == users
    assert {r.stock_code: r.item_idx for r in both[1].collect()} == items


def test_top_products_and_months(clean):
    top = [(r.stock_code, r.lines) for r in sales.top_products(clean).collect()]
    assert top == [("A1", 5), ("B2", 2), ("C3", 2)]
    months = {r.month: r.total_sales for r in sales.monthly_sales(clean).collect()}
    assert months == {"2011-01": Decimal("38.0000"), "2011-03": Decimal("39.0000")}


def test_rfm_table(clean):
    metrics = rfm.rfm_metrics(clean).checkpoint()
    scores = {r.customer_id: r for r in rfm.rfm_scores(metrics).collect()}
    expected = {
        101: (7, 3, Decimal("35.0000"), 2, 4, 3, "243", 9),
        102: (37, 2, Decimal("48.0000"), 1, 3, 4, "134", 8),
        103: (1, 1, Decimal("20.0000"), 3, 1, 2, "312", 6),
        104: (0, 1, Decimal("4.0000"), 4, 2, 1, "421", 7),
    }
    for cid, exp in expected.items():
        r = scores[cid]
        assert (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.rfm_segment, r.rfm_score) == exp
    vip = [r.customer_id for r in rfm.vip_customers(rfm.rfm_scores(metrics)).collect()]
    assert vip == [101, 102, 104, 103]
    hist = {r.bin: r.customers for r in rfm.score_histogram(rfm.rfm_scores(metrics)).collect()}
    assert hist == {b: (1 if b in (0, 4, 8, 11) else 0) for b in range(12)}


def test_undated_line_keeps_spend_but_not_month(clean):
    undated = clean.where("invoice_ts IS NULL").collect()
    assert [(r.invoice_no, r.total_amount) for r in undated] == [("1010", Decimal("30.0000"))]
    assert all(isinstance(r.invoice_ts, dt.datetime) for r in clean.where("invoice_ts IS NOT NULL").collect())


def test_dates_are_not_parsed_again_for_the_counts(spark):
    line = spark.sql(
        "SELECT '1' invoice_no, 'P' stock_code, 'd' description, 1L quantity, '?' invoice_date, 1.0 unit_price, 7L customer_id, "
        "'UK' country, timestamp'2011-01-01' invoice_ts"
    )
    assert line.agg(*cleaning.funnel_metrics(F.col("invoice_ts"))).first().null_timestamp == 0
    assert line.agg(*cleaning.funnel_metrics()).first().null_timestamp == 1


def test_sales_are_chosen_by_one_conversion_of_the_price(spark, tmp_path):
    lines = spark.createDataFrame([("1", "A", "a", 1, "1/2/2010 8:00", 2.5, 7, "France")], "a string, b string, c string, d long, e string, f double, g long, h string")
    lines.write.parquet(f"{tmp_path}/lines")
    raw = stack_by_position({"lines": spark.read.parquet(f"{tmp_path}/lines")})
    plan = cleaning.clean_transactions(raw).select("customer_id", "stock_code")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(f#") == 1
