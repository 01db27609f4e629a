"""Film jobs over the films and artists tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import films as plan
from tessera.sources import read_table


def _f(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def _a(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artists")


def films_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Films per year with their (title, genre) pairs. Reads films."""
    return plan.films_by_year(_f(spark, folder))


def films_by_director(spark: SparkSession, folder: str) -> DataFrame:
    """Films per director id with their (title, year) pairs, busiest first. Reads films."""
    return plan.films_by_director(_f(spark, folder))


def film_roles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cast entry; films with a null or empty cast give none. Reads films."""
    return plan.film_roles(_f(spark, folder))


def film_cast_details(spark: SparkSession, folder: str) -> DataFrame:
    """Cast entries of known artists with the artist's names and birth date. Reads films, artists."""
    return plan.film_cast_details(_f(spark, folder), _a(spark, folder))


def films_with_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each film with the (first name, last name, role) of its cast entries naming a known artist.

    Reads films, artists.
    """
    return plan.films_with_cast(_f(spark, folder), _a(spark, folder))


def artist_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """For every artist id that directs or acts: the films directed and the roles played. Reads films."""
    return plan.artist_filmography(_f(spark, folder))


def film_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 words that best tell each film's summary from all others. Reads films."""
    return plan.film_keywords(_f(spark, folder))


def cast_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each artist's co-actors are linked among themselves. Reads films."""
    return plan.cast_triangles(_f(spark, folder))
