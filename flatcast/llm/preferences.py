"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, END = "<|im_start|>", "<|im_end|>"


def _safe(text: Column) -> Column:
    """Text in which the template's own marks are broken up, so that no message can pose as a turn."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit("< |im_start|>")), F.lit(END), F.lit("< |im_end|>"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(MARK), _safe(turn["role"]), F.lit("\n"))


def _segments(turns: Column, trained_role: str) -> Column:
    """Each turn as its header, then its text; only text of the trained role is learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(_safe(t["text"]), F.lit(END)).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("train")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")))))


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render what two conversations share once, as the prompt, and what follows in each as its completion.

    pairs: chosen and rejected, arrays of turns (structs of role and text), and any other columns.  The
    prompt is the longest run of first turns that are equal in both; null equals null.  A completion is a
    list of segments (text, train) to tokenize in order, with a loss only where train is true.  If one
    conversation is the start of the other, its completion is empty.  A null conversation counts as one
    without turns, a null turn as one without role and text.

    Returns the other columns, then prompt, n_prompt_turns, chosen and rejected (segments), which replace
    columns of these names.  Nothing is shuffled.
    """
    turns = "array<struct<role:string,text:string>>"
    plain = {side: F.transform(F.coalesce(F.col(side), F.array().cast(turns)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
             for side in ("chosen", "rejected")}
    others = [c for c in pairs.columns if c.lower() not in ("chosen", "rejected", "prompt", "n_prompt_turns")]
    both = pairs.select(*(F.col(f"`{c}`") for c in others), *(column.alias(side) for side, column in plain.items()))
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    first = F.array_position(differs, True)
    both = both.withColumn("n_prompt_turns", F.when(first > 0, F.least(first - 1, shorter)).otherwise(shorter).cast("int"))
    rest = {side: F.slice(side, F.col("n_prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))) for side in plain}
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), lambda t: F.concat(_header(t), _safe(t["text"]), F.lit(END + "\n"))), "")
    return both.select(*(F.col(f"`{c}`") for c in others), prompt.alias("prompt"), "n_prompt_turns",
                       *(_segments(column, trained_role).alias(side) for side, column in rest.items()))
