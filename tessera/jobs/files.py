"""File jobs: write-once datasets, listings, delimited and nested delimited writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import films
from tessera.sinks import write_delimited as write_text_rows
from tessera.sinks import write_if_absent as write_once
from tessera.sources import file_inventory as list_files
from tessera.sources import read_lines, read_table
from tessera.workspace import fresh_path


def write_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Writes guests to a new path, then tries hotels on the same path (skipped); reads it back."""
    path = fresh_path(spark, "write_once")
    write_once(read_table(spark, folder, "guests"), path)
    write_once(read_table(spark, folder, "hotels"), path)
    return spark.read.parquet(path)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder)


def write_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Writes employees as comma text to a new folder and returns the lines read back."""
    path = fresh_path(spark, "employees_text")
    write_text_rows(read_table(spark, folder, "employees"), path)
    return read_lines(spark, path)


def write_nested_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Writes films per director (with the film bag) as comma text and returns the lines read back."""
    path = fresh_path(spark, "films_by_director_text")
    write_text_rows(films.films_by_director(read_table(spark, folder, "films")), path)
    return read_lines(spark, path)
