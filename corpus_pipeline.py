"""From raw documents to token files: language, near duplicates, benchmark leaks, source mix, token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``docs`` is what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.contamination import contaminated
from basketry.llm.language import UNDETERMINED, predicted_language, train_language_model
from basketry.llm.mixing import mix_sources
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.subwords import default_tokenizer
from basketry.llm.token_files import token_index, write_token_files
from basketry.plans.workspace import run_folder, table_path

LEAST_LANGUAGE_SCORE = 0.5
# Rows that go to a Python worker at a time; Spark's default of 10,000 long texts takes much memory on both sides.
ROWS_PER_BATCH = "1000"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is less certain than not."""
    bound_batches(spark)
    found = predicted_language(train_language_model(docs), "text")
    rows = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    bound_batches(spark)
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    leaks = contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_equal_shares(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that every source has the same share of characters."""
    return mix_sources(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files, in shuffled order, and return where each document's ids lie."""
    folder = run_folder(spark, "tokens")
    # The copies of a document differ only in their row, so the row is part of what the order is hashed from.
    place = F.xxhash64("doc_id", F.monotonically_increasing_id())
    write_token_files(docs, folder, default_tokenizer(), place=place)
    return token_index(spark, folder)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_equal_shares),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
