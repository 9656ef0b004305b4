"""Format pairs of conversations for preference training, in DataFrame functions only.

The turns that the chosen and the rejected conversation share at their start are
rendered once, as the prompt.  What follows becomes one completion each, cut into
segments of which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_HEAD, TURN_END = "<|", "|>\n", "<|end|>\n"


def _turns(side: str) -> Column:
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_list(F.when(F.col("side") == side, turn)))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(TURN_HEAD))


def _segments(turns: Column, shared: Column) -> Column:
    """The turns after the shared ones: a masked header and the words, masked unless the assistant's."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id``, ``shared_turns``, ``prompt``, and ``chosen`` and ``rejected`` as segments.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role``
    and ``text``.  Each segment is a ``text`` and whether it is ``trained`` on.  Turns
    are equal if role and text are; null text is empty, and a null role is a role of
    its own that is never trained on.  Repeated turns are kept in order of their
    text.  A missing side has no segments, and equal conversations are all prompt.
    Rows with a null ``pair_id`` or another ``side`` are ignored, as are other columns.
    """
    pairs = turns.where("pair_id is not null and side in ('chosen', 'rejected')").groupBy("pair_id").agg(
        _turns("chosen").alias("a"), _turns("rejected").alias("b"))
    same = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first_other = F.array_position(same, False).cast("int")
    counted = pairs.withColumn("shared", F.when(first_other > 0, first_other - 1).otherwise(F.size("a")))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared")), lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")
    return counted.select("pair_id", F.col("shared").alias("shared_turns"), prompt.alias("prompt"),
                          _segments(F.col("a"), F.col("shared")).alias("chosen"), _segments(F.col("b"), F.col("shared")).alias("rejected"))
