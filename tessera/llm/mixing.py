"""Mixing sources to target weights by temperature, as budgeted permutations of document blocks."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tessera.workspace import stored



def mixing_exponent(sources: DataFrame, entropy_share: float, max_repeats: float, steps: int = 20) -> float:
    """The exponent in 0..1 that takes source token shares to weights, found by bisection.

    It is the largest one whose weights reach ``entropy_share`` of the greatest possible entropy, but
    never so small that, with every source used up at least once, one is repeated more than
    ``max_repeats`` times. ``sources`` has one row per source with its ``tokens``.
    """
    totals = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count(F.lit(1))).first()
    total, least, most, count = totals
    if count < 2:
        return 1.0

    def entropy(exponent: float) -> float:
        raised = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(exponent))
        z, dot = sources.agg(F.sum(raised), F.sum(raised * F.log(raised))).first()
        return log(z) - dot / z

    def bisect(fits) -> float:
        low, high = 0.0, 1.0
        for _ in range(steps):
            mid = (low + high) / 2
            low, high = (mid, high) if fits(mid) else (low, mid)
        return low

    goal = entropy_share * log(count)
    flat = 1.0 if entropy(1.0) >= goal else bisect(lambda x: entropy(x) >= goal)
    ratio = float(most) / float(least)
    steep = 0.0 if ratio <= max_repeats else 1.0 - bisect(lambda x: ratio**x <= max_repeats)
    return max(flat, steep)


def mix_sources(docs: DataFrame, entropy_share: float = 0.92, max_repeats: float = 4.0, budget: float | None = None,
                block_tokens: int = 1 << 20, seed: int = 17, source_col: str = "source", id_col: str = "doc_id",
                text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """Repeat and shuffle documents so that each source has its target share of the tokens.

    Returns the rows of ``docs``, each as often as it is drawn, with ``tokens``, ``pass`` (from 0) and
    ``position`` (0 to 1): sorted by position, every stretch of the result has about the target
    weights. Columns of these names are replaced. Tokens are words unless ``tokens`` says otherwise.

    Weights are source shares raised to an exponent (``mixing_exponent``). ``budget`` is the number of
    tokens drawn; by default the smallest that uses every document at least once. One that would repeat a
    source more than ``max_repeats`` times is refused. Each source is
    dealt into blocks of about ``block_tokens`` by a hash. Whole passes take all blocks; the last,
    partial pass takes blocks in a permuted order until the source's budget is used up, and of the
    block where that happens the matching share of documents. So a source is off its budget by less
    than one block.

    Rows with a null source are a source of their own. Sources without tokens are passed on once.
    Only sources and blocks are counted and joined to the documents, so a source with a third of all
    rows is no hot key.
    """
    counted = F.coalesce(tokens if tokens is not None else F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), counted.cast("long").alias("tokens"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    fine = 4096  # hash slots; a source's blocks are runs of them, so one scan serves every block count
    slots = stored(rows.groupBy("source", F.pmod("draw", F.lit(fine)).alias("slot"))
                   .agg(F.sum("tokens").alias("tokens")), "source-tokens")
    sources = slots.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    counted_sources = stored(sources.where("tokens > 0"), "sources")
    exponent = mixing_exponent(counted_sources, entropy_share, max_repeats)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    z, cover, most = counted_sources.agg(F.sum(weight), F.max(F.col("tokens") / weight), F.max(weight / F.col("tokens"))).first()
    if budget is not None and z and budget / z * most > max(1.0, max_repeats) * 1.001:
        raise ValueError(f"{budget:.0f} tokens repeat a source {budget / z * most:.1f} times; at most {max_repeats:g} are allowed")
    spent = budget / z if budget is not None and z else cover
    repeats = F.when(F.col("tokens") > 0, weight * F.lit(float(spent or 0)) / F.col("tokens")).otherwise(1.0)
    planned = (sources.withColumn("repeats", F.round(repeats, 9))
               .withColumn("blocks", F.least(F.lit(fine), F.ceil(F.col("tokens") / block_tokens) + 1).cast("int"))
               .select("source", "repeats", "blocks", F.col("tokens").alias("whole")))
    block = (F.col("slot") * F.col("blocks") / fine).cast("int").alias("block")
    sized = (slots.withColumnRenamed("source", "of").join(planned, F.col("of").eqNullSafe(F.col("source")))
             .select("source", "repeats", "blocks", "whole", "tokens", block)
             .groupBy("source", "repeats", "blocks", "whole", "block").agg(F.sum("tokens").alias("tokens")))
    passes = sized.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int"))))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    left = F.least(F.lit(1.0), F.col("repeats") - F.col("pass")) * F.col("whole")
    before = F.sum("tokens").over(order) - F.col("tokens")
    schedule = (passes.withColumn("turn", F.row_number().over(order) - 1).withColumn("left", left - before)
                .where("repeats > pass")
                .withColumn("share", F.when(F.col("tokens") > 0, F.col("left") / F.col("tokens"))
                            .otherwise(F.when(F.col("left") >= 0, 1.0).otherwise(0.0)))
                .where("share > 0").groupBy("source", "block", "blocks", "repeats")
                .agg(F.collect_list(F.struct("pass", "turn", "share")).alias("draws")))
    # One row per source holds all its blocks' draws. It is stored, so that Spark knows its size before
    # it plans the join: a small plan is broadcast, and beyond that a large source is split.
    plan = stored(schedule.groupBy(F.col("source").alias("of"), "blocks", "repeats")
                  .agg(F.map_from_entries(F.collect_list(F.struct("block", "draws"))).alias("plan")), "mixing-plan")
    drawn = (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("at", (F.pmod("draw", F.lit(fine)) * F.col("blocks") / fine).cast("int"))
             .withColumn("d", F.explode(F.col("plan")[F.col("at")])))
    luck = F.pmod(F.xxhash64(F.col("draw"), F.col("d.pass")), F.lit(1 << 30)) / float(1 << 30)
    kept = [c for c in docs.columns if c not in ("tokens", "pass", "position")]
    return (drawn.withColumn("luck", luck).where(F.col("luck") < F.col("d.share"))
            .select(*[F.col("row").getField(c).alias(c) for c in kept], "tokens", F.col("d.pass").alias("pass"),
                    F.least(F.lit(1.0), (F.col("d.pass") + (F.col("d.turn") + F.col("luck")) / F.col("blocks"))
                            / F.col("repeats")).alias("position")))
