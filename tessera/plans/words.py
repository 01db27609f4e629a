"""Word counts over a text column, under two tokenizers that disagree on purpose.

Tokens are produced by ``explode`` and counted by ``groupBy().count()``, whose map-side partial
count plays the role of a combiner: a frequent word leaves each task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import clean_tokens, letter_runs, whitespace_tokens
from tessera.operators import top_k
from tessera.sinks import write_bucketed


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of every white-space-separated token; case and punctuation are kept."""
    words = lines.where(F.col(column).isNotNull()).select(F.explode(whitespace_tokens(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def clean_word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of tokens made only of ASCII word characters, case-sensitive, most frequent first."""
    words = lines.where(F.col(column).isNotNull()).select(F.explode(clean_tokens(F.col(column))).alias("word"))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("word")))


def top_words(lines: DataFrame, k: int = 20, column: str = "line") -> DataFrame:
    """The ``k`` most frequent clean words; ties go to the smaller word."""
    counts = clean_word_count(lines, column)
    return top_k(counts, k, [F.desc("count"), F.asc("word")])


def text_index(lines: DataFrame) -> DataFrame:
    """Per word and source, how often it occurs and the ids of the lines that hold it, ascending.

    Words are runs of letters, marks and digits, whatever their case. Both columns are gathered within
    each task first, so a word in every line leaves a task as one row per source.
    """
    words = lines.select("source", "line_id", F.explode(letter_runs(F.col("line"))).alias("word"))
    return (words.groupBy("word", "source")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_id")).alias("line_ids")))


def store_text_index(index: DataFrame, table: str, buckets: int = 16) -> None:
    """Replace ``table`` with the index, hashed by word into ``buckets`` parts, so that a look-up reads one."""
    write_bucketed(index, table, "word", buckets)


def look_up(spark: SparkSession, table: str, word: str) -> DataFrame:
    """The rows of a stored index for one word, in any case."""
    return spark.table(table).where(F.col("word") == F.lower(F.lit(word)))


# Reference SQL (DuckDB, over view text_lines).
WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""
CLEAN_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n",()*]+')) AS word FROM text_lines WHERE line IS NOT NULL)
WHERE regexp_full_match(word, '[A-Za-z0-9_]+')
GROUP BY word ORDER BY count DESC, word
"""
TOP_WORDS_SQL = f"SELECT * FROM ({CLEAN_WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 20"
