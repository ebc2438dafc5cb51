"""Multi-party dialogues rendered once from every speaker's side.

For each participant the dialogue is written with that speaker as the
assistant and all others as named users, and the spans that a model should
learn are those the speaker said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turn numbers per rendered part; a longer dialogue continues in further parts.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, system_role: str = "system") -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) from each participant's side.

    Returns per dialogue part and ``speaker``: ``conv_id``, ``part``, ``n_turns``,
    ``text`` and ``learn``, the spans (``start``, ``length`` in characters of
    ``text``) of the speaker's own words with their end mark.  The texts of a speaker's
    parts, one after the other, are the whole dialogue, however long it is: every part is
    rendered for all speakers of the dialogue, also for those silent in it.
    System turns have no side of their own, so a dialogue of system turns only
    gives no row, nor does an empty table.  A null text is an empty turn, a null role is the
    speaker ``unknown``; turns of equal number are ordered by role and text, repeated
    rows stay, and a null turn number comes first.
    """
    said = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    dialogues = said.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"), F.collect_set(F.when(F.col("t.role") != system_role, F.col("t.role"))).alias("speakers"))
    # The speakers join a part's turns as one more row, so turns are shuffled once and null ids meet too.
    shared = dialogues.select("conv_id", F.explode("parts").alias("part"), "speakers")
    parts = (said.unionByName(shared, allowMissingColumns=True).groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list("t")).alias("turns"), F.first("speakers", ignorenulls=True).alias("speakers")))
    sides = parts.select("conv_id", "part", F.size("turns").alias("n_turns"), "turns", F.explode("speakers").alias("speaker"))

    def message(t):
        own = t["role"] == F.col("speaker")
        header = (F.when(own, F.lit("<|im_start|>assistant\n")).when(t["role"] == system_role, F.lit("<|im_start|>system\n"))
                  .otherwise(F.concat(F.lit("<|im_start|>user name="), t["role"], F.lit("\n"))))
        return F.struct(own.alias("own"), header.alias("header"), F.concat(t["text"], F.lit("<|im_end|>")).alias("body"))

    sides = sides.withColumn("messages", F.transform("turns", message))
    nothing = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>))")
    spans = F.aggregate(
        "messages", nothing,
        lambda a, m: F.struct(
            (a["at"] + F.length(m["header"]) + F.length(m["body"]) + 1).alias("at"),
            F.when(m["own"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["header"])).alias("start"), F.length(m["body"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    text = F.concat(F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["body"])), "\n"), F.lit("\n"))
    return sides.select("conv_id", "part", "speaker", "n_turns", text.alias("text"), spans.alias("learn"))
