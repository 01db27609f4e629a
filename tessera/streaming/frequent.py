"""The most frequent words of a stream, kept as sketches of fixed size.

Exact running counts need a row for every word ever seen. Here each day of record time has one sketch of
the words that matter, however many words pass by. Sketches can be merged in any order, so the tasks of a
batch, the batches of a day and the days of any period are all put together in the same way.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import lower_word_runs
from tessera.streaming.batches import read_batches, write_batch

#: Words that one sketch keeps track of.
TRACKED = 10_000


def word_sketches(records: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """One sketch per day of the records: ``day, sketch, words``, the last being the number of words in all."""
    words = records.select(F.to_date("ts").alias("day"), F.explode(lower_word_runs(F.col("value"))).alias("word"))
    return words.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"),
                                    F.count(F.lit(1)).alias("words"))


def merged_sketches(sketches: DataFrame, *by: str) -> DataFrame:
    """The sketches put together, one for each value of ``by``, or a single one."""
    # Without a key, a task that has no sketch would fail, as an empty one can't be passed on.
    return (sketches.groupBy(*(by or [F.lit(0).alias("all")]))
            .agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"), F.sum("words").alias("words")))


def error_share(tracked: int) -> float:
    """The largest possible error of a count, as a share of all words: 3.5 over the size of the sketch's table.

    The table has the power of two above ``tracked / 0.75``, as it is never more than three quarters full.
    """
    return 3.5 / 2 ** math.ceil(math.log2(math.ceil(tracked / 0.75)))


def start_frequent_words(records: DataFrame, out: str, checkpoint: str, tracked: int = TRACKED,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily sketches of the words of ``records`` under ``out``; ``frequent_words`` reads them.

    Words are runs of ASCII word characters of the lower-cased value; null values have none. A record that
    is delivered twice counts twice, as in the other word counts. No record is too late. A batch that is
    repeated after a failure replaces what it had written. Keep ``tracked`` the same across restarts.
    """
    by_day = lambda sketches: merged_sketches(sketches, "day")
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, n: write_batch(word_sketches(batch, tracked), out, n, by_day))
            .trigger(**(trigger or {"availableNow": True})).start())


def frequent_words(spark: SparkSession, out: str, k: int = 100, first: dt.date | None = None,
                   last: dt.date | None = None, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most frequent words from the day ``first`` to ``last``: ``place, word, count, max_error``.

    ``count`` is never too low and at most ``max_error`` too high. Every word that occurs more than twice
    ``max_error`` times has its place, so with many rare words there can be fewer than ``k`` rows. As long
    as no sketch has met more words than it can keep, the counts are exact. Ties go to the word that sorts
    first. Records without a time belong to no day and count only when neither end is given.
    """
    sketches = read_batches(spark, out)
    if first is not None:
        sketches = sketches.where(F.col("day") >= F.lit(first))
    if last is not None:
        sketches = sketches.where(F.col("day") <= F.lit(last))
    held = F.expr(f"approx_top_k_estimate(sketch, {tracked})")
    ranked = F.sort_array(F.transform(held, lambda w: F.struct((-w["count"]).alias("down"), w["item"].alias("word"))))
    return (merged_sketches(sketches)
            .select(F.ceil(F.col("words") * error_share(tracked)).alias("max_error"), F.posexplode(F.slice(ranked, 1, k)))
            .select((F.col("pos") + 1).alias("place"), "col.word", (-F.col("col.down")).alias("count"), "max_error"))
