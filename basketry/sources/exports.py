"""Reading the invoice-line exports and stacking them into one raw table.

The exports describe the same invoice line under different column names and
types (``invoice`` or ``invoice_no``, a floating-point or integer customer
number, ...). They are stacked **by position**: column ``i`` of every export
lands in column ``i`` of the declared raw schema, whatever its name. Rows are
never deduplicated; a line repeated within or across exports stays repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.numbers import money, whole_number_id
from basketry.plans.workspace import table_path
from basketry.schema import EXPORT_TABLES, MONEY, RAW_SCHEMA


def read_table(spark: SparkSession, location: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a stored table of any Spark format (Parquet by default)."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(location)


def read_exports(spark: SparkSession, data_dir: str, names: Iterable[str] = EXPORT_TABLES) -> dict[str, DataFrame]:
    """The export tables of a data folder, keyed by table name."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in names}


def conform_by_position(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rename and cast the first columns of ``df`` to ``schema``, by position.

    Customer numbers go through :func:`whole_number_id` (``12345.0`` is
    ``12345``, a fraction is null) and prices through :func:`money`; other
    columns are cast, with values that do not fit becoming null.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, got {df.columns}")
    source_fields = df.schema.fields[: len(schema.fields)]
    out = []
    for src, target in zip(source_fields, schema.fields):
        col = F.col(f"`{src.name}`")
        if target.name == "customer_id":
            expr = whole_number_id(col, src.dataType)
        elif isinstance(target.dataType, T.DecimalType):
            expr = money(col) if target.dataType == MONEY else col.try_cast(target.dataType)
        elif src.dataType == target.dataType:
            expr = col
        else:
            expr = col.try_cast(target.dataType)
        out.append(expr.alias(target.name))
    return df.select(*out)


def stack_by_position(sources: Mapping[str, DataFrame], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """All rows of all sources under one schema, with a ``source`` column naming each row's input."""
    parts = [
        conform_by_position(df, schema).withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def stacked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exports of a data folder stacked by position (raw columns plus ``source``)."""
    return stack_by_position(read_exports(spark, data_dir))


def source_counts(stacked: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows per named source, also if it has none, plus a total row whose ``source`` is null.

    One pass with partial aggregation; only the ``source`` column is read.
    """
    named = stacked.sparkSession.createDataFrame([(name,) for name in names], "source string")
    counts = stacked.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    return named.join(counts, "source", "left").rollup("source").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))


__all__ = [
    "conform_by_position",
    "read_exports",
    "read_table",
    "source_counts",
    "stack_by_position",
    "stacked_exports",
]
