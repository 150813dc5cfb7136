"""Jobs that load the invoice-line exports and clean them.

Each function takes a session and the folder holding the exports
(``retail_lines``, ``retail_lines_0910`` and ``retail_lines_1011`` as Parquet)
and returns a DataFrame. Jobs that must leave a table behind write it under a
fresh run folder of the session's checkpoint root and return it read back.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import (
    add_invoice_ts,
    clean_dated,
    clean_transactions,
    cleaning_funnel,
    funnel_metrics,
    invoice_timestamps,
    rejected_lines,
)
from basketry.plans.workspace import checkpoint_root, run_folder, use_utc
from basketry.schema import EXPORT_TABLES
from basketry.sources.exports import source_counts, stacked_exports
from basketry.sources.inference import inferred_types, scan_as_inferred

log = logging.getLogger(__name__)


def stacked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three exports stacked by position under the raw schema, with ``source``."""
    use_utc(spark)
    return stacked_exports(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions computed from the exports (not stored)."""
    return clean_transactions(stacked_lines(spark, data_dir))


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per export plus a total row with a null ``source``."""
    return source_counts(stacked_lines(spark, data_dir), EXPORT_TABLES)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each cleaning step keeps and removes (one row)."""
    return cleaning_funnel(stacked_lines(spark, data_dir))


def invoice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stacked line's invoice number and date text with its parsed UTC time."""
    return invoice_timestamps(stacked_lines(spark, data_dir))


def quarantine_rejected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines cleaning removes, with the reason, to a new quarantine table and return it."""
    target = out_dir or f"{run_folder(spark, 'rejected_lines')}/rejected"
    rejected_lines(stacked_lines(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


@dataclass(frozen=True)
class IngestReport:
    """What one ingest run read and kept."""

    clean_path: str
    rows_per_source: dict[str, int]
    raw_rows: int
    after_null_drop: int
    after_sign_filter: int
    null_timestamp: int


def run_ingest(spark: SparkSession, data_dir: str, clean_path: str) -> IngestReport:
    """Stack, clean and write the transactions table in one pass over the exports.

    Row counts per export and the cleaning funnel are gathered with
    ``DataFrame.observe`` while the clean table is written, so reporting costs
    no extra scan.
    """
    dated = add_invoice_ts(stacked_lines(spark, data_dir))  # below the counts, so that each date is parsed once
    observed = Observation("ingest")
    per_source = [F.count_if(F.col("source") == F.lit(name)).alias(f"rows_{name}") for name in EXPORT_TABLES]
    clean_dated(dated.observe(observed, *funnel_metrics(F.col("invoice_ts")), *per_source)).write.parquet(clean_path)
    metrics = observed.get
    report = IngestReport(
        clean_path=clean_path,
        rows_per_source={name: int(metrics[f"rows_{name}"]) for name in EXPORT_TABLES},
        raw_rows=int(metrics["raw_rows"]),
        after_null_drop=int(metrics["after_null_drop"]),
        after_sign_filter=int(metrics["after_sign_filter"]),
        null_timestamp=int(metrics["null_timestamp"]),
    )
    log.info("ingest: %s", report)
    return report


def ingest_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, stack and clean the exports into a stored transactions table; return it."""
    target = f"{run_folder(spark, 'ingest')}/transactions"
    run_ingest(spark, data_dir, target)
    return spark.read.parquet(target)


def load_undeclared_exports(spark: SparkSession, exports: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Infer the column types of CSV exports, store each export as a table of these types, and return the types.

    ``exports`` names the folder of each export's CSV files. One row per export and column: ``source, position,
    column_name, inferred_type``. The tables are written below ``out_dir`` under the exports' names.
    """
    use_utc(spark)
    checkpoint_root(spark)
    target = out_dir or run_folder(spark, "undeclared_exports")
    found = []
    for source, path in exports.items():
        types = inferred_types(spark, path).checkpoint()  # one row a column
        scan_as_inferred(spark, path, types).write.parquet(f"{target}/{source}")
        found.append(types.select(F.lit(source).alias("source"), "position", "column_name", "inferred_type"))
    return reduce(DataFrame.unionAll, found)
