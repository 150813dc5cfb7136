"""Turning loosely typed ids and typed-in text into numbers."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schema import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_id(value: Column | str, source_type: T.DataType) -> Column:
    """A customer number as bigint.

    Floating-point ids such as ``12345.0`` become ``12345``; a value with a
    fraction, or one too large for 64 bits, becomes null. Text ids may be
    written ``12345``, ``12345.0`` or with an exponent.
    """
    col = _col(value)
    if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("bigint")
    if isinstance(source_type, T.StringType):
        col = col.try_cast(T.DecimalType(38, 6))
    elif isinstance(source_type, (T.FloatType, T.DoubleType)):
        col = F.when(~F.isnan(col), col)
    return F.when(col == F.floor(col), col.try_cast("bigint"))


def money(value: Column | str) -> Column:
    """A price as ``decimal(18,4)``, rounded half-up; null when out of range."""
    return _col(value).try_cast(MONEY)


@lru_cache(maxsize=1)
def digit_translation() -> tuple[str, str]:
    """Every Unicode decimal digit, paired with its ASCII digit.

    The table is derived from the Unicode character database rather than
    listed by hand: it covers full-width, Arabic-Indic and all other scripts.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        value = unicodedata.decimal(ch, None)
        if value is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


# The characters of the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITE = "[" + WHITE_SPACE + "]"


def parse_typed_integer(text: Column | str) -> Column:
    """Parse a number typed into a form as a 64-bit integer.

    White space around the number is ignored; an optional sign is followed by
    decimal digits of any script. Anything else (``12345.0``, ``12,345``,
    empty text, junk, a value beyond 64 bits) gives null.
    """
    src, dst = digit_translation()
    stripped = F.regexp_replace(_col(text), rf"^{_WHITE}+|{_WHITE}+$", "")
    ascii_digits = F.translate(stripped, src, dst)
    well_formed = ascii_digits.rlike(r"^[+-]?[0-9]+$")
    return F.when(well_formed, ascii_digits.try_cast("bigint"))
