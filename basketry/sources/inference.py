"""Column types of CSV exports that come without a schema.

A type fits a column if every value fits it, so the whole file is read, once: each column is reduced to how many of
its values fit each type. An empty field is null only without quotes; ``""`` is text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.csv import csv_scan

_WHOLE = r"^[+-]?[0-9]+$"
_DOUBLE = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, narrowest type first."""
    return {
        "bigint": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_DOUBLE),
        "timestamp": value.rlike(_TIME) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
    }


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the CSV files at ``path``."""
    return spark.read.option("header", True).option("escape", '"').csv(path).columns


def inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """``position, column_name, inferred_type`` of every column of the CSV files at ``path``, each with a header row.

    The type is the first of ``bigint``, ``double`` and ``timestamp`` (``yyyy-MM-dd HH:mm:ss``) that all values fit,
    else ``string``. Nulls fit any type; a column of nulls only is ``string``. Spaces around a value make it text.
    """
    names = header_names(spark, path)
    places = [f"c{i}" for i in range(len(names))]  # names can repeat or be empty
    rows = csv_scan(spark, path, T.StructType([T.StructField(place, T.StringType()) for place in places]))
    counts = rows.agg(
        *[
            F.struct(F.count(place).alias("values"), *[F.count_if(fits).alias(name) for name, fits in _fits(F.col(place)).items()]).alias(place)
            for place in places
        ]
    )

    def column(position: int, name: str, place: str) -> Column:
        found = F.lit("string")
        for kind in reversed(_fits(F.lit(""))):
            found = F.when((F.col(place)["values"] > 0) & (F.col(place)[kind] == F.col(place)["values"]), kind).otherwise(found)
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"), found.alias("inferred_type"))

    columns = [column(i + 1, name, place) for i, (name, place) in enumerate(zip(names, places))]
    return counts.select(F.explode(F.array(*columns)).alias("column")).select("column.*")


def scan_as_inferred(spark: SparkSession, path: str, types: DataFrame) -> DataFrame:
    """Read the CSV files at ``path`` under the types that :func:`inferred_types` found for them."""
    fields = [T.StructField(r["column_name"], T.DataType.fromDDL(r["inferred_type"])) for r in types.orderBy("position").collect()]
    return csv_scan(spark, path, T.StructType(fields))
