"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n<|end|>\n"


def _turns(conversations: DataFrame, pair_column: str, side: str) -> DataFrame:
    """The turns of every conversation in order; exact repeats of a turn count once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.select(F.col(pair_column).alias("_pair"), turn.alias("_turn")).groupBy("_pair").agg(
        F.sort_array(F.collect_set("_turn")).alias(side))


def _rendered(turn: Column) -> Column:
    before, between, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    return F.concat(F.lit(before), turn["role"], F.lit(between), turn["text"], F.lit(after))


def _completion(turns: Column, shared: Column) -> Column:
    """The turns after the first `shared` ones as text, with the stretches that training learns from."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    before, between, _ = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    end = F.lit(TURN.rsplit("{text}", 1)[1].rstrip("\n"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learned"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(before) + len(between)
        stop = start + F.length(turn["text"]) + F.length(end)
        learned = F.when(turn["role"] == "assistant", F.concat(state["learned"], F.array(F.struct(start.alias("start"), stop.alias("end")))))
        return F.struct((state["at"] + F.length(_rendered(turn))).alias("at"), learned.otherwise(state["learned"]).alias("learned"))

    return F.struct(
        F.array_join(F.transform(rest, _rendered), "").alias("text"),
        F.aggregate(rest, empty, step)["learned"].alias("learned"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, pair_column: str = "conv_id") -> DataFrame:
    """One row per pair of conversations: a shared prompt and two completions.

    Both tables hold turns: the pair's id, `turn`, `role` and `text`.  The
    longest run of first turns that agree in role and text is the prompt,
    rendered once.  What follows is the completion of either side: `text`, and
    `learned`, the stretches (code points, end exclusive) of assistant replies
    with their end mark.  Everything outside them is masked.

    A missing role is `unknown` and never learned, a missing text is empty.  A
    side without any turn, and one that adds nothing to the prompt, has an
    empty completion; `differs` tells the pairs that can be trained on, those
    with something to learn on both sides.  Turns are gathered by
    conversation, since each is rendered whole.
    """
    both = _turns(chosen, pair_column, "_chosen").join(_turns(rejected, pair_column, "_rejected"), "_pair", "full")
    none = F.array().cast(both.schema["_chosen"].dataType)
    both = both.select("_pair", F.coalesce("_chosen", none).alias("_chosen"), F.coalesce("_rejected", none).alias("_rejected"))
    said = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    differing = F.array_position(F.zip_with(said(F.col("_chosen")), said(F.col("_rejected")), lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differing > 0, differing - 1).otherwise(F.size("_chosen")).cast("int")
    pairs = both.withColumn("_shared", shared)
    pairs = pairs.select(
        F.col("_pair").alias(pair_column), F.col("_shared").alias("prompt_turns"),
        F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("_shared")), _rendered), "").alias("prompt"),
        _completion(F.col("_chosen"), F.col("_shared")).alias("chosen"),
        _completion(F.col("_rejected"), F.col("_shared")).alias("rejected"))
    return pairs.withColumn("differs", (F.size("chosen.learned") > 0) & (F.size("rejected.learned") > 0))
