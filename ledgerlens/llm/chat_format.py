"""Logged conversations rendered as training text, without snapshots of longer ones.

A chat service often logs a conversation again after every turn. Rolling hashes
of each conversation's first 1, 2, 3, ... turns show which logged conversations
are the beginning of a longer one; an anti-join keeps the longest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved, table

BLOCK = 1024  # turn numbers handled together, so that a very long conversation spreads over tasks
PART = 256  # turns in a rendered row


def _numbered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place ``i`` from 1, and hashes ``a`` and ``b`` of all turns up to each."""
    block = F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct().withColumn("_block", block)
    within = Window.partitionBy("conv_id", "_block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    placed = rows.withColumn("_row", F.row_number().over(within)).join(before, ["conv_id", "_block"])
    placed = placed.withColumn("i", F.col("_row") + F.col("_before"))
    for name, seed in (("a", 1), ("b", 2)):
        placed = placed.withColumn(f"_{name}", F.xxhash64(F.lit(seed), "i", F.isnull("role"), "role", F.isnull("text"), "text"))
    blocks = placed.groupBy("conv_id", "_block").agg(F.bit_xor("_a").alias("_xa"), F.bit_xor("_b").alias("_xb"))
    blocks = blocks.select("conv_id", "_block", *[F.coalesce(F.bit_xor(f"_x{c}").over(earlier), F.lit(0)).alias(f"_x{c}") for c in "ab"])
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    rolled = placed.join(blocks, ["conv_id", "_block"])
    for name in "ab":
        rolled = rolled.withColumn(name, F.bit_xor(f"_{name}").over(running).bitwiseXOR(F.col(f"_x{name}")))
    return rolled.select("conv_id", "i", "role", "text", "a", "b")


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns, with their place ``i``, of each conversation that no other one contains as its beginning.

    Of equal conversations the one with the smallest ``conv_id`` stays. Rows
    that repeat are one turn; different turns with one number follow each other
    by role and text, a null number coming first. Rows without ``conv_id``
    belong to no conversation and are left out.
    """
    rolled = saved(_numbered(turns), "turns")
    whole = rolled.groupBy("conv_id").agg(F.max(F.struct("i", "a", "b")).alias("end")).select("conv_id", "end.*")
    whole = saved(whole, "conversations")
    inner = rolled.join(whole.select("conv_id", F.col("i").alias("n")), "conv_id").where("i < n").select("i", "a", "b").distinct()
    kept = whole.groupBy("i", "a", "b").agg(F.min("conv_id").alias("conv_id")).join(inner, ["i", "a", "b"], "left_anti")
    return rolled.select("conv_id", "i", "role", "text").join(kept.select("conv_id"), "conv_id")


def render(turns: DataFrame) -> DataFrame:
    """Conversations as text, ``part`` after ``part`` of 256 turns each, so that none has to fit in a row.

    A turn is ``<|im_start|>role``, a line end, its text and ``<|im_end|>``. A
    mark within a text gets a space, so a text cannot end its turn. A null role
    counts as ``user`` and a null text as empty.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), text, F.lit("<|im_end|>\n"))
    parts = turns.groupBy("conv_id", F.floor((F.col("i") - 1) / PART).alias("part")).agg(
        F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(F.struct("i", line.alias("line")))).alias("lines")
    )
    return parts.select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All longest conversations in training format."""
    return render(longest_conversations(table(spark, tables_dir, "conversations")))
