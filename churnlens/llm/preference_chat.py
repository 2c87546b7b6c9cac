"""Preference pairs for training: one shared prompt, two masked completions.

The prompt is the longest run of first turns that the chosen and the rejected
conversation have in common. It is rendered once. What follows it in either
conversation is a completion, in segments that say whether the loss counts
them: only the assistant's own words do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its turns in order, from one row per turn.

    Turns with a null number come first; turns that repeat a number are
    ordered by role and text. Turns without a ``conv_id`` belong to no
    conversation and give no row.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of first turns with the same role and text in both; nulls equal each other."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differs = F.filter(
        F.sequence(F.lit(0), shorter),
        lambda i: (i == shorter) | ~F.get(chosen, i).eqNullSafe(F.get(rejected, i)),
    )
    return F.get(differs, F.lit(0))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n<|end|>\n"))


def completion_segments(turns: Column, after: Column) -> Column:
    """Text segments of the turns after the first ``after``, each with ``trained``.

    The header of a turn is never trained on, the body only if it is the
    assistant's.
    """
    rest = F.slice(turns, after + 1, F.greatest(F.size(turns) - after, F.lit(0)))
    return F.flatten(
        F.transform(
            rest,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")),
            ),
        )
    )


def format_preferences(pairs: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """One row per pair: id, ``prompt``, ``prompt_turns``, ``chosen``, ``rejected`` and ``usable``.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of turns with ``role``
    and ``text``. Null conversations count as empty. Pairs that don't differ,
    or where a side has nothing to train on after the prompt, come out with
    ``usable`` false. Repeated pairs and null ids are formatted like others.
    """
    sides = pairs.select(
        F.col(id_col).alias("id"),
        *[F.coalesce(F.col(side).cast(f"array<{TURN}>"), F.array().cast(f"array<{TURN}>")).alias(side) for side in ("chosen", "rejected")],
    ).withColumn("shared", common_turns(F.col("chosen"), F.col("rejected")))
    rendered = F.transform(F.slice("chosen", F.lit(1), F.col("shared")), lambda t: F.concat(_header(t), _body(t)))
    out = sides.select(
        "id",
        F.array_join(rendered, "").alias("prompt"),
        F.col("shared").alias("prompt_turns"),
        completion_segments(F.col("chosen"), F.col("shared")).alias("chosen"),
        completion_segments(F.col("rejected"), F.col("shared")).alias("rejected"),
    )
    trained = [F.exists(side, lambda s: s["trained"]) for side in ("chosen", "rejected")]
    return out.withColumn("usable", trained[0] & trained[1]).withColumnRenamed("id", id_col)
