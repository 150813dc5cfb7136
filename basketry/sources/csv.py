"""Reading invoice-line exports delivered as CSV.

The files have a header row and follow RFC 4180 quoting: text may be wrapped
in double quotes and a double quote inside a quoted field is doubled. Columns
are taken by position under a declared schema; the header's names are not
used and no types are inferred, so every file of an export reads the same way
and a scan does not need an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schema import RAW_SCHEMA

# Spark reads an unquoted empty field as the null marker and a quoted empty
# field as the empty value; a marker that never occurs in text keeps the two
# apart, so "" stays an empty string while an empty field is null.
_NULL_MARKER = "\u0000"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_SCHEMA,
    multi_line: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read CSV files at ``path`` (each with a header row), by position under ``schema``.

    An unquoted empty field is null and a quoted empty field is the empty
    string. Values that do not fit their column become null. ``multi_line``
    allows line breaks inside quoted fields, at the cost of reading each file
    in a single task.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
