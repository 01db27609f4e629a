"""Logged chat snapshots collapsed to whole conversations and rendered as one text each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How a turn is written: its role and text between two markers.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def collapse_snapshots(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """Keep conversations that are no beginning of a longer one, rendered as training text.

    A chat log often stores a conversation again after every turn. Each turn's prefix hash combines
    the hashes of all turns up to it; a conversation whose last hash is an earlier hash of another
    one is a snapshot of that one and goes. Of conversations equal in every turn the smallest id
    stays. Returns ``conv_id, n_turns, n_equal`` (conversations equal to it, itself included) and
    ``text``: per turn the role and text between markers, one turn per line group. Marker strings
    inside a role or text are broken up by a backslash after ``<``, so that turns can be read back.

    Turns are ordered by number, then role and text, nulls first. Repeated turns of a conversation
    count once. A null role is written as ``unknown`` and a null text as empty. Turns without a
    conversation id belong to none and are left out.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("conv_id IS NOT NULL").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("at", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = (placed.withColumn("h1", F.bit_xor(F.xxhash64("at", "role", "text")).over(so_far))
              .withColumn("h2", F.bit_xor(F.xxhash64(F.lit("second"), "text", "at", "role")).over(so_far))
              .withColumn("last", F.lead("at").over(order).isNull()))
    prefixes = hashed.where(~F.col("last")).select("at", "h1", "h2").distinct()
    whole = (hashed.where("last").groupBy("at", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_equal"))
             .join(prefixes, ["at", "h1", "h2"], "left_anti"))
    safe = lambda c: F.regexp_replace(c, r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")
    turn = F.concat(F.lit(OPEN), safe(F.col("role")), F.lit("\n"), safe(F.col("text")), F.lit(CLOSE + "\n"))
    written = (placed.join(whole.select("conv_id", "n_equal"), "conv_id")
               .groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.first("n_equal").alias("n_equal"),
                                       F.array_sort(F.collect_list(F.struct("at", turn.alias("said")))).alias("said")))
    return written.select("conv_id", "n_turns", "n_equal", F.array_join("said.said", "").alias("text"))
