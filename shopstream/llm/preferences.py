"""Training examples from pairs of a chosen and a rejected conversation.

The turns both conversations start with are rendered once as the prompt.  What
follows becomes two completions, each with the spans a model should learn:
the assistant's words and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, and per side a completion and its learned spans.

    Reads ``pair_id``, ``chosen`` and ``rejected``, the last two
    ARRAY<STRUCT<role STRING, text STRING>> in turn order.  Spans are
    ``start`` and ``length`` in code points of the completion.  A null
    conversation counts as empty, a null role as ``user``, a null text as
    empty.  Equal conversations give a prompt and two empty completions.
    Repeated rows come back once each.
    """
    turns = {side: _turns(F.col(side)).alias(side) for side in ("chosen", "rejected")}
    split = pairs.select("pair_id", *turns.values()).withColumn("common", common_turns(F.col("chosen"), F.col("rejected")))
    after = {side: F.slice(side, F.col("common") + 1, F.greatest(F.lit(1), F.size(side))) for side in turns}
    return split.select(
        "pair_id",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("common")), rendered), "").alias("prompt"),
        *(F.array_join(F.transform(rest, rendered), "").alias(f"{side}_completion") for side, rest in after.items()),
        *(learned_spans(rest).alias(f"{side}_spans") for side, rest in after.items()),
    )


def common_turns(left: Column, right: Column) -> Column:
    """How many turns two conversations share from the start."""
    shorter = F.least(F.size(left), F.size(right))
    differ = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), shorter)), lambda i: F.try_element_at(left, i) != F.try_element_at(right, i))
    return F.coalesce(F.array_min(differ) - 1, shorter)


def rendered(turn: Column) -> Column:
    """One turn as text: a role line, the words, and an end mark."""
    return F.concat(_opening(turn), turn["text"], F.lit("<|end|>\n"))


def learned_spans(turns: Column) -> Column:
    """Spans of the assistant's words and end marks in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        first = state["at"] + F.length(_opening(turn))
        length = F.length(turn["text"]) + len("<|end|>")
        span = F.array(F.struct(first.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(rendered(turn))).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _turns(conversation: Column) -> Column:
    kept = F.filter(conversation, lambda turn: turn.isNotNull())
    filled = F.transform(kept, lambda turn: F.struct(F.coalesce(turn["role"], F.lit("user")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))
    return F.coalesce(filled, F.array().cast("array<struct<role:string,text:string>>"))
