"""Word count jobs over the text_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import words as plan
from tessera.sinks import write_delimited
from tessera.sources import read_lines, read_table
from tessera.workspace import fresh_database, fresh_path


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word TAB count`` lines back as rows; a word never holds a tab."""
    parts = F.split(F.col("line"), "\t", -1)
    return read_lines(spark, path).select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts white-space tokens, writes ``word TAB count`` lines to a new folder and returns them."""
    out = fresh_path(spark, "word_count")
    write_delimited(plan.word_count(read_table(spark, folder, "text_lines")), out, "\t")
    return _read_counts(spark, out)


def clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts clean words, writes the sorted counts to a new folder and returns them, most first."""
    out = fresh_path(spark, "clean_word_count")
    write_delimited(plan.clean_word_count(read_table(spark, folder, "text_lines")), out, "\t")
    return _read_counts(spark, out).orderBy(F.desc("count"), "word")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent clean words; ties go to the smaller word. Reads text_lines."""
    return plan.top_words(read_table(spark, folder, "text_lines"))


def text_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, for every word, the files and lines that hold it, and returns the index. Reads text_lines."""
    table = f"{fresh_database(spark, 'index')}.words"
    plan.store_text_index(plan.text_index(read_table(spark, folder, "text_lines")), table)
    return spark.table(table)
