"""Training dialogues seen from every participant.

Each participant of a conversation in turn plays the assistant: what they say
is what a model should learn, and the others speak as named users. Long
conversations are cut into parts of a fixed range of turns, so no dialogue or
group grows with the length of a conversation. Every participant gets every
part, also those in which they only listen: joined in order, the parts are the
whole conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.tables import read_table

PART_TURNS = 64
# Speakers that set the scene and take no part.
NARRATORS = ("system",)
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One dialogue for each part of a conversation and each participant of the whole conversation.

    ``turns``: ``conv_id``, ``turn`` (its place), ``role`` (the speaker) and ``text``; other columns are ignored. Returns
    ``conv_id``, ``part`` (turns ``part * PART_TURNS`` and on), ``speaker``, ``text`` and ``learn``, the spans (``start``,
    ``length`` in characters) of the speaker's words with their end marks (none where
    they only listen); everything else is masked. Equal rows count
    once; turns of equal number are ordered by speaker and text. Turns without a number come first in part 0, a missing
    speaker is called ``unknown``, a missing text is empty, and rows without ``conv_id`` are left out.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = (clean.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    speakers = (turns.select("conv_id", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"))
                .where(~F.col("speaker").isin(*NARRATORS)).distinct())
    seen = parts.join(speakers, "conv_id")

    def header(t):
        return (F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"].isin(*NARRATORS), t["role"])
                .otherwise(F.concat(F.lit("user name="), t["role"])))

    heads = F.transform("turns", lambda t: F.concat(F.lit(START), header(t), F.lit("\n")))
    said = F.transform("turns", lambda t: F.concat(t["text"], F.lit(END)))
    lengths = F.transform(F.arrays_zip("heads", "said"), lambda x: F.length(x["heads"]) + F.length(x["said"]))
    before = F.transform("lengths", lambda _, i: F.aggregate(F.slice("lengths", 1, i), F.lit(0), lambda a, b: a + b))
    spans = F.transform("turns", lambda t, i: F.when(t["role"] == F.col("speaker"), F.struct(
        (F.get("before", i) + F.length(F.get("heads", i))).alias("start"), F.length(F.get("said", i)).alias("length"))))
    return (seen.withColumn("heads", heads).withColumn("said", said).withColumn("lengths", lengths).withColumn("before", before)
            .select("conv_id", "part", "speaker",
                    F.array_join(F.transform(F.arrays_zip("heads", "said"), lambda x: F.concat(x["heads"], x["said"])), "").alias("text"),
                    F.array_compact(spans).alias("learn")))


def conversation_perspectives_job(spark, root):
    return rotate_perspectives(read_table(spark, root, "conversations"))
