"""Preference pairs: one prompt and two masked completions.

The turns that the chosen and the rejected conversation share from their start
are rendered once, as the prompt.  What follows on each side is a completion:
a list of text segments, each marked with whether a model should learn it.
Only what the assistant says is learnt, with its end mark.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a mark of the template; empty for null."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def _segments(turns: Column) -> Column:
    """Header and body of each turn, the body learnt for the assistant only."""
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(OPEN), _plain(t["role"]), F.lit(CLOSE)), F.lit(False)),
        part(F.concat(_plain(t["text"]), F.lit(END)), t["role"].eqNullSafe(F.lit(LEARNT_ROLE))))))


def preference_pairs(turns: DataFrame, id_col: str = "pair_id", side_col: str = "chosen", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per pair: ``id_col``, ``shared_turns``, ``prompt``, ``chosen`` and ``rejected``.

    ``side_col`` is true on turns of the chosen conversation and false on those
    of the rejected one; rows where it or the id is null are left out.  Turns are taken
    in the order of their number, then role and text; null numbers come first.
    Null roles and texts equal each other and render as nothing.  A side
    without further turns, or without any, has an empty completion.

    A pair's turns meet in one row, as the result asks for.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    side = lambda wanted: F.sort_array(F.collect_list(F.when(F.col(side_col) == wanted, turn)))
    pairs = (turns.where(F.col(side_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
             .agg(side(True).alias("_chosen"), side(False).alias("_rejected")))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_other = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("shared_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int"))
    rest = lambda name: _segments(F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1))))
    prompt = _segments(F.slice("_chosen", F.lit(1), F.col("shared_turns")))
    return pairs.select(F.col("_id").alias(id_col), "shared_turns",
                        F.array_join(F.transform(prompt, lambda s: s["text"]), "").alias("prompt"),
                        rest("_chosen").alias("chosen"), rest("_rejected").alias("rejected"))
