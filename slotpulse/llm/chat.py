"""Collapse snapshots of growing conversations, then render them for chat training.

Logs often hold a conversation again after every turn. Each prefix of a
conversation has a rolling hash over its turns. A conversation whose whole hash
is a proper prefix of another is a snapshot of it and goes; of equal ones the
smallest id stays.

Turns are ordered by ``turn``, then role and text; repeated rows count once and
null turns come first. A null role reads ``unknown``, a null text is empty. Rows
without a conversation id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpulse.llm.common import staged


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the conversations that no longer one begins with."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    keys = rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role", F.lit(1)).alias("two"), F.struct("role", "text").alias("row"))
    order = Window.partitionBy("conv_id").orderBy("turn", "row")
    placed = staged(keys.withColumn("place", F.row_number().over(order)).select("conv_id", "place", "one", "two", "row.*"), "turns")

    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("conv_id").orderBy("place")
    stamped = placed.select("conv_id", "place", F.xxhash64("place", "one").alias("one"), F.xxhash64("place", "two").alias("two"))
    prefixes = stamped.select("conv_id", F.bit_xor("one").over(upto).alias("one"), F.bit_xor("two").over(upto).alias("two"), F.lead("place").over(after).isNull().alias("whole"))
    prefixes = staged(prefixes, "prefixes")
    inner = prefixes.where("NOT whole").select("one", "two").distinct()
    whole = prefixes.where("whole").groupBy("one", "two").agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(inner, ["one", "two"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, chat``: one text for each conversation, with marked turns.

    Marks inside a turn's own text are broken up, so no text can pose as a turn.
    """
    said = F.concat(F.lit("<|im_start|>"), F.replace("role", F.lit("<|"), F.lit("< |")), F.lit("\n"), F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n"))
    gathered = turns.select("conv_id", F.struct("place", said.alias("said")).alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.said", "").alias("chat"))
