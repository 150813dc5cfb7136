"""CSV exports: quoting, empty strings versus nulls, and reading by position (rows made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from basketry.sources.csv import csv_scan

TEXT = (
    'Invoice,Code,Desc,Qty,Date,Price,Customer,Country\n'
    '"1","A","say ""hi"", ok",2,"1/5/2011 9:00",2.5,101,"UK"\n'
    '"2","B","",1,"1/5/2011 9:00",,102,\n'
    '"3","CAFÉ","x",,"",0.00005,,"FR "\n'
)


def test_quotes_empty_and_null(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(TEXT, encoding="utf-8")
    rows = {r.invoice_no: r for r in csv_scan(spark, str(tmp_path)).collect()}
    assert rows["1"].description == 'say "hi", ok' and rows["1"].unit_price == Decimal("2.5000")
    assert rows["2"].description == "" and rows["2"].unit_price is None and rows["2"].country is None
    assert rows["3"].stock_code == "CAFÉ" and rows["3"].quantity is None and rows["3"].invoice_date == ""
    assert rows["3"].unit_price == Decimal("0.0001") and rows["3"].customer_id is None and rows["3"].country == "FR "
