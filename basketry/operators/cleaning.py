"""Cleaning stacked invoice lines into transactions.

The rules, applied in this order:

1. drop a line when any of its eight fields is null (an empty or blank
   string is not null);
2. parse the invoice date; a date that does not parse becomes a null
   ``invoice_ts`` and the line **stays**;
3. keep lines whose quantity and unit price are both above zero;
4. add ``total_amount = quantity * unit_price``, exact in decimal.

Nothing is deduplicated and text is kept byte for byte. Every rule is a
built-in expression, so the whole step is one narrow, code-generated stage
and Catalyst can push the filters into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import parse_invoice_ts
from basketry.schema import AMOUNT, CLEAN_COLUMNS, RAW_COLUMNS


def no_null_field(columns=RAW_COLUMNS) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def positive_line() -> Column:
    """True when quantity and unit price are both above zero."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def drop_null_rows(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.where(no_null_field(columns))


def add_invoice_ts(df: DataFrame) -> DataFrame:
    """Add ``invoice_ts`` parsed from ``invoice_date`` (null when it does not parse)."""
    return df.withColumn("invoice_ts", parse_invoice_ts("invoice_date"))


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep rows whose quantity and unit price are above zero."""
    return df.where(positive_line())


def line_total() -> Column:
    """Quantity times unit price as ``decimal(38,4)``; exact, never rounded."""
    return (F.col("quantity") * F.col("unit_price")).cast(AMOUNT)


def add_line_total(df: DataFrame) -> DataFrame:
    """Add ``total_amount``."""
    return df.withColumn("total_amount", line_total())


def clean_transactions(raw: DataFrame, *also: str) -> DataFrame:
    """Clean stacked raw lines into the transactions table (see module docstring), with the columns ``also`` of ``raw``."""
    return clean_dated(add_invoice_ts(raw), *also)


def clean_dated(dated: DataFrame, *also: str) -> DataFrame:
    """:func:`clean_transactions` of raw lines that have their ``invoice_ts`` already."""
    # Numbers above zero aren't null. A check of its own would convert every price once more.
    kept = drop_null_rows(dated, [c for c in RAW_COLUMNS if c not in ("quantity", "unit_price")])
    return kept.transform(filter_positive).transform(add_line_total).select(*CLEAN_COLUMNS, *also)


def invoice_timestamps(raw: DataFrame) -> DataFrame:
    """Every raw line's invoice number and date with the parsed ``invoice_ts``."""
    return raw.select("invoice_no", "invoice_date", parse_invoice_ts("invoice_date").alias("invoice_ts"))


def funnel_metrics(invoice_ts: Column | None = None) -> list[Column]:
    """Aggregate expressions counting what each cleaning step keeps; without ``invoice_ts``, dates are parsed for it.

    They are plain aggregates, so the same list serves a one-pass ``agg`` and
    a ``DataFrame.observe`` on the job that writes the clean table.
    """
    kept = no_null_field()
    signed = kept & positive_line()
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("after_null_drop"),
        F.count_if(signed).alias("after_sign_filter"),
        F.count_if(signed & (parse_invoice_ts("invoice_date") if invoice_ts is None else invoice_ts).isNull()).alias("null_timestamp"),
    ]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """One row: rows in, after the null drop, after the sign filter, and kept without a timestamp."""
    counts = raw.agg(*funnel_metrics())
    return counts.select(
        "raw_rows",
        "after_null_drop",
        "after_sign_filter",
        "null_timestamp",
        (F.col("raw_rows") - F.col("after_null_drop")).alias("removed_nulls"),
        (F.col("after_null_drop") - F.col("after_sign_filter")).alias("removed_sign"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning removes, with ``reason`` ``'null'`` or ``'non_positive'``.

    Rejected plus clean lines equal the raw lines; lines kept with a null
    timestamp are not rejected.
    """
    kept = no_null_field()
    reason = F.when(~kept, F.lit("null")).when(~positive_line(), F.lit("non_positive"))
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    return (
        raw.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RAW_COLUMNS, *extra, "reason")
    )
