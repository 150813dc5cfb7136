"""Quality rules kept as a ledger: every rule is judged once and leaves one bit, and policies only read the bits.

The ledger holds each document's measurements and ``failed``, a mask with bit k set if rule k failed. A policy is a
mask of the rules that it enforces, so a new version, or the question what a rule costs, needs no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.native import SPACES, let, positions, words
from basketry.plans.workspace import table_path

SYMBOLS = "#*$%&|<>"

# Bit k belongs to the k-th rule. Add rules at the end: stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

BASE_POLICY = ("too_few_words", "repeated_words")
# Versions stay, so that an earlier corpus can be made again.
POLICIES = {1: BASE_POLICY, 2: tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(found: Column) -> Column:
    """Number of words that lie in a run of three words found at least twice in ``found``."""

    def runs(w: Column) -> Column:
        return F.array_sort(F.transform(positions(w, 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("run"), i.alias("at"))))

    def repeated(r: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(r, i)["run"] == F.get(r, j)["run"], F.lit(False))
        twice = F.filter(positions(r), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.array_sort(F.transform(twice, lambda i: r[i]["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            positions(starts), F.lit(0), lambda n, i: n + F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - starts[i], F.lit(3)))
        )

    return let(let(let(found, runs), repeated), covered)


def ledger(docs: DataFrame) -> DataFrame:
    """Measure every document and judge every rule.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns a row per input row: ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` and ``failed``. A null text is measured like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    distinct = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = docs.select(
        "doc_id",
        counted.alias("counted"),
        distinct.alias("lines"),
        without(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    long = lambda name: F.col(name).cast("long").alias(name.split(".")[1])
    flat = measured.select(
        "doc_id", long("counted.n_words"), "word_chars", "n_symbols", long("lines.n_lines"), long("lines.n_dup_lines"), long("counted.n_repeat_words")
    )
    bits = [F.when(F.expr(condition), 1 << k).otherwise(0) for k, condition in enumerate(RULES.values())]
    return flat.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: tuple[str, ...]) -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(judged: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy costs: documents that ``fail`` it, and those that ``only`` it removes."""
    failed = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(failed.bitwiseAND(F.lit(mask((rule,)))) != 0).alias("fail"),
            F.count_if(failed == mask((rule,))).alias("only"),
        )
        for rule in policy
    ]
    return judged.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of the documents table with the verdicts of the base rules and of the latest policy."""
    judged = ledger(spark.read.parquet(table_path(data_dir, "documents")))
    kept = passes(BASE_POLICY) & passes(POLICIES[max(POLICIES)])
    return judged.select("*", (~passes(BASE_POLICY)).alias("base_failed"), kept.alias("kept"))
