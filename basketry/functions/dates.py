"""Parsing invoice times.

Spark's session time zone must be UTC (see ``basketry.plans.workspace.use_utc``):
times without a zone are read as UTC and months are cut in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice date forms, tried in order. Month, day and hour take one or
# two digits; the year takes exactly four; a date that does not exist fails.
INVOICE_DATE_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy H:mm:ss", "yyyy-M-d H:mm:ss")

# The same forms by their digits; the formats alone also accept longer and signed numbers.
_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
_MONTH_FIRST_SECONDS = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
_YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"

# ISO-8601 with optional seconds, fraction and zone, with a T or a space.
_ISO = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[T ]([0-9]{1,2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"

# The most frequent of these, which Spark reads as it is.
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?$"

DAY_MICROS = 86_400_000_000


def parse_invoice_ts(text: Column | str = "invoice_date") -> Column:
    """Invoice time of an export line, null for text that is not a real date.

    The digits of a text pick the one form of :data:`INVOICE_DATE_FORMATS`
    that it can have, so each text is parsed once.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = [F.try_to_timestamp(col, F.lit(form)) for form in INVOICE_DATE_FORMATS]
    return F.when(col.rlike(_MONTH_FIRST), parsed[0]).when(col.rlike(_MONTH_FIRST_SECONDS), parsed[1]).when(col.rlike(_YEAR_FIRST), parsed[2])


def parse_message_ts(text: Column | str = "invoice_date") -> Column:
    """Invoice time of a published message: any ISO-8601 time, or the export form without seconds.

    A time without a zone is in UTC; digits beyond microseconds are dropped.
    """
    col = F.col(text) if isinstance(text, str) else text
    seconds = F.regexp_extract(col, _ISO, 3)
    whole = F.concat(
        F.regexp_extract(col, _ISO, 1), F.lit("T"), F.regexp_extract(col, _ISO, 2), F.when(seconds == "", ":00").otherwise(seconds), F.regexp_extract(col, _ISO, 4)
    )
    iso = F.when(col.rlike(_ISO_SECONDS), col.try_cast("timestamp")).when(col.rlike(_ISO), whole.try_cast("timestamp"))
    return iso.when(col.rlike(_MONTH_FIRST), F.try_to_timestamp(col, F.lit(INVOICE_DATE_FORMATS[0])))


def whole_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Complete 24-hour periods from ``earlier`` to ``later`` (23:00 to 01:00 is 0)."""
    a = F.col(earlier) if isinstance(earlier, str) else earlier
    b = F.col(later) if isinstance(later, str) else later
    diff = F.unix_micros(b) - F.unix_micros(a)
    whole = diff - F.pmod(diff, F.lit(DAY_MICROS))
    return (whole / F.lit(DAY_MICROS)).cast("bigint")


def utc_month(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")
