"""Preference pairs for training: one prompt, two completions.

A chosen and a rejected conversation usually begin alike. Their longest common
prefix of turns is rendered once as the prompt; what follows on each side
becomes a completion, with the spans a model should learn from (the
assistant's turns). Everything is built from Spark's own functions. Turns are
compared one by one across the cluster, so the length of a conversation does
not matter before its text is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"


def rendered_turn(role: Column, text: Column) -> Column:
    """A turn as text: its role in a marked line, then its words."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def preference_pairs(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Prompt and completions of every pair.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. Returns ``pair_id``, ``prompt``, ``prompt_turns``,
    ``chosen``, ``chosen_spans``, ``rejected`` and ``rejected_spans``; spans are
    character ranges of a completion, end exclusive, that count in training.

    Null roles and texts are empty. Rows without a pair, turn or known side
    are left out. A turn stored more than once counts once (the last by role
    and text). Sides that are equal, or a side without turns, have empty
    completions. Other columns are ignored.
    """
    turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.max(F.when(F.col("side") == name, turn)).alias(name)
    usable = turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin(CHOSEN, REJECTED))
    both = usable.groupBy("pair_id", "turn").agg(side(CHOSEN), side(REJECTED))
    differs = ~F.col(CHOSEN).eqNullSafe(F.col(REJECTED))
    parting = both.groupBy("pair_id").agg(F.min(F.when(differs, F.col("turn"))).alias("parting"))
    placed = both.join(parting, "pair_id")
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))

    def listed(wanted: Column, name: str) -> Column:
        kept = F.when(wanted & F.col(name).isNotNull(), F.struct("turn", F.col(name)["role"].alias("role"), F.col(name)["text"].alias("text")))
        return F.transform(F.sort_array(F.collect_list(kept)), lambda t: F.struct(rendered_turn(t["role"], t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")))

    grouped = placed.groupBy("pair_id").agg(
        listed(common, CHOSEN).alias("prompt"), listed(~common, CHOSEN).alias(CHOSEN), listed(~common, REJECTED).alias(REJECTED)
    )

    def spans(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

        def step(state: Column, part: Column) -> Column:
            end = state["at"] + F.length(part["text"])
            span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(parts, start, step, lambda state: state["spans"])

    text = lambda name: F.array_join(F.col(f"{name}.text"), "").alias(name)
    return grouped.select(
        "pair_id", text("prompt"), F.size("prompt").alias("prompt_turns"),
        text(CHOSEN), spans(F.col(CHOSEN)).alias("chosen_spans"), text(REJECTED), spans(F.col(REJECTED)).alias("rejected_spans"),
    )
