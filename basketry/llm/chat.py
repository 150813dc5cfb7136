"""Chat training data that shows a conversation from every participant's side.

For each participant, the dialogue is rendered with that speaker as the assistant and everyone else as a named user.
Only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.workspace import checkpoint_root, table_path

NARRATOR = "system"


def perspectives(turns: DataFrame) -> DataFrame:
    """Render every conversation once for each of its speakers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``; other columns are not read. Returns one
    row per turn and perspective, so that a conversation of any length is spread over tasks:

    * ``conv_id``, ``assistant`` (the speaker whose side this is), ``turn`` and ``speaker``;
    * ``rendered``: the turn's part of the dialogue. Parts in order of turn, speaker and text make up the dialogue;
    * ``trained_from``: characters of ``rendered`` before the trained ones. The rest, with the end mark, is trained
      on. For other speakers than the assistant it is the length of ``rendered``.

    Turns of ``system`` set the scene: they are in every dialogue, and are no participant. A null role is a
    speaker without a name, whose side isn't taken. Names stand in quotes as in JSON, so different ones stay different. A null text is empty. Repeated turns are each rendered; a conversation
    without a participant gives no rows. Marks inside a text are broken up so that no text can end its own turn.
    """
    checkpoint_root(turns.sparkSession)
    said = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    # Stored first, so that Spark can split a conversation that holds many of the turns.
    sides = said.where(F.col("speaker") != NARRATOR).select(F.col("conv_id").alias("side_of"), F.col("speaker").alias("assistant"))
    sides = sides.distinct().checkpoint()
    seen = said.join(sides, F.col("conv_id").eqNullSafe(F.col("side_of")))
    own = F.col("speaker").eqNullSafe(F.col("assistant"))
    name = F.col("speaker")
    for mark, code in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("|", "\\u007c")):
        name = F.replace(name, F.lit(mark), F.lit(code))
    head = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(F.col("speaker") == NARRATOR, F.lit("<|system|>\n"))
        .when(F.col("speaker").isNull(), F.lit("<|user|>\n"))
        .otherwise(F.concat(F.lit('<|user name="'), name, F.lit('"|>\n')))
    )
    parts = seen.select("conv_id", "assistant", "turn", "speaker", own.alias("own"), head.alias("head"), F.concat(F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n")).alias("body"))
    rendered = F.concat("head", "body")
    return parts.select(
        "conv_id", "assistant", "turn", "speaker", rendered.alias("rendered"),
        F.when(F.col("own"), F.length("head")).otherwise(F.length(rendered)).alias("trained_from"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the conversations table from each speaker's side."""
    return perspectives(spark.read.parquet(table_path(data_dir, "conversations")))
