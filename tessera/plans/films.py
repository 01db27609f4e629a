"""Film analytics over nested ``films`` records (a director struct and an array of cast entries)
and ``artists``.

Every question keeps only films whose country is exactly the given one. Collected arrays are
sorted ascending by their fields in order, nulls first, so results repeat; duplicates stay.
Arrays are collected per key *before* any outer join, so a key with nothing on one side gets an
empty array rather than an array holding a struct of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import ratio, whitespace_tokens
from tessera.operators import triangle_counts


def _films_of(films: DataFrame, country: str) -> DataFrame:
    return films.where(F.col("country") == country)


def _sorted_bag(*fields: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _empty_if_null(column: str, element: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast(f"array<{element}>")).alias(column)


def films_by_year(films: DataFrame, country: str = "US") -> DataFrame:
    """Films per year with their (title, genre) pairs."""
    return (_films_of(films, country).groupBy("year")
            .agg(F.count("_id").alias("nb_films"), _sorted_bag("title", "genre").alias("films"))
            .orderBy(F.asc_nulls_first("year")))


def films_by_director(films: DataFrame, country: str = "US") -> DataFrame:
    """Films per director id with their (title, year) pairs, busiest first."""
    return (_films_of(films, country).groupBy(F.col("director.id").alias("director_id"))
            .agg(F.count("_id").alias("nb_films"), _sorted_bag("title", "year").alias("films"))
            .orderBy(F.desc("nb_films"), F.asc_nulls_first("director_id")))


def _cast_entries(films: DataFrame, country: str) -> DataFrame:
    """One row per cast entry: film_id, film_title, year, actor_id, role."""
    return (_films_of(films, country)
            .select(F.col("_id").alias("film_id"), F.col("title").alias("film_title"), "year",
                    F.inline("actors"))
            .withColumnRenamed("id", "actor_id"))


def film_roles(films: DataFrame, country: str = "US") -> DataFrame:
    """One row per cast entry; films with a null or empty cast give none."""
    return (_cast_entries(films, country).select("film_id", "actor_id", "role")
            .orderBy("film_id", F.asc_nulls_first("actor_id"), F.asc_nulls_first("role")))


def film_cast_details(films: DataFrame, artists: DataFrame, country: str = "US") -> DataFrame:
    """Cast entries of known artists with the artist's names and birth date."""
    people = artists.select(F.col("_id").alias("actor_id"), F.col("first_name").alias("actor_first_name"),
                            F.col("last_name").alias("actor_last_name"),
                            F.col("birth_date").alias("actor_birth_date"))
    return (_cast_entries(films, country).join(people, "actor_id")
            .select("film_id", "film_title", "year", "actor_id", "actor_first_name", "actor_last_name",
                    "actor_birth_date", "role")
            .orderBy("film_id", "actor_id", F.asc_nulls_first("role")))


def films_with_cast(films: DataFrame, artists: DataFrame, country: str = "US", limit: int | None = None) -> DataFrame:
    """Each film with the (first name, last name, role) of its cast entries naming a known artist.

    ``limit`` keeps only the first rows, as a preview.
    """
    people = artists.select(F.col("_id").alias("actor_id"), "first_name", "last_name")
    cast = (_cast_entries(films, country).select("film_id", "actor_id", "role").join(people, "actor_id")
            .groupBy("film_id")
            .agg(_sorted_bag(F.col("first_name").alias("actor_first"), F.col("last_name").alias("actor_last"),
                             "role").alias("actors")))
    heads = _films_of(films, country).select(F.col("_id").alias("film_id"), "title", "year", "genre",
                                              F.col("director.id").alias("director_id"))
    element = "struct<actor_first:string,actor_last:string,role:string>"
    result = (heads.join(cast, "film_id", "left")
              .select("film_id", "title", "year", "genre", "director_id", _empty_if_null("actors", element))
              .orderBy(F.asc_nulls_first("year"), "film_id"))
    return result.limit(limit) if limit is not None else result


def artist_filmography(films: DataFrame, country: str = "US", limit: int | None = None) -> DataFrame:
    """For every artist id that directs or acts: the films directed and the roles played.

    ``limit`` keeps only the first rows, as a preview.
    """
    us = _films_of(films, country)
    directed = (us.where(F.col("director.id").isNotNull())
                .groupBy(F.col("director.id").alias("artist_id"))
                .agg(_sorted_bag(F.col("_id").alias("film_id"), F.col("title").alias("film_title"))
                     .alias("films_directed")))
    acted = (_cast_entries(films, country).where(F.col("actor_id").isNotNull())
             .groupBy(F.col("actor_id").alias("artist_id"))
             .agg(_sorted_bag("film_id", "film_title", "role").alias("films_acted")))
    result = (directed.join(acted, "artist_id", "full")
              .select("artist_id",
                      _empty_if_null("films_directed", "struct<film_id:string,film_title:string>"),
                      _empty_if_null("films_acted", "struct<film_id:string,film_title:string,role:string>"))
              .orderBy("artist_id"))
    return result.limit(limit) if limit is not None else result


def film_keywords(films: DataFrame, k: int = 5, salts: int = 16) -> DataFrame:
    """The ``k`` words that best tell each film's summary from all others.

    A word scores its occurrences in the summary times the logarithm of films / films with the word.
    Scores equal to 6 decimals go to the smaller word. A common word occurs in nearly every film, so the
    counts per film meet the counts per word in ``salts`` parts.
    """
    tokens = whitespace_tokens(F.lower("summary"))
    told = films.select(F.col("_id").alias("film_id"), tokens.alias("words")).where(F.size("words") > 0)
    part = F.pmod(F.xxhash64("film_id"), F.lit(salts)).cast("int").alias("part")
    used = (told.select("film_id", F.explode("words").alias("word")).groupBy("film_id", "word")
            .agg(F.count(F.lit(1)).alias("times")).select("*", part))
    spread = (used.groupBy("word").agg(F.count(F.lit(1)).alias("films"))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("part")))
    score = F.col("times") * F.log(F.lit(float(told.count())) / F.col("films"))
    scored = used.join(spread, ["word", "part"]).select("film_id", "word", score.alias("score"))
    order = Window.partitionBy("film_id").orderBy(F.desc(F.round("score", 6)), "word")
    return (scored.select("film_id", F.row_number().over(order).alias("place"), "word", "score")
            .where(F.col("place") <= k))


def cast_triangles(films: DataFrame) -> DataFrame:
    """How closely each artist's co-actors are linked: those are the others in the cast of a same film.

    ``linked_pairs`` counts the pairs of an artist's co-actors who acted together in any film, and
    ``closeness`` is their share of all such pairs, null for a single co-actor.
    """
    ids = F.array_distinct(F.filter(F.transform("actors", lambda a: a["id"]), lambda i: i.isNotNull()))
    together = (films.select(ids.alias("cast")).select("cast", F.explode("cast").alias("a"))
                .select("a", F.explode("cast").alias("b")).where(F.col("a") < F.col("b")).distinct())
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return triangle_counts(together).select(
        F.col("node").alias("artist_id"), F.col("degree").alias("co_actors"), F.col("triangles").alias("linked_pairs"),
        ratio(F.col("triangles"), pairs).alias("closeness"))


# Reference SQL (DuckDB, over views films and artists) for the flat results.
FILM_ROLES_SQL = """
SELECT f._id AS film_id, a.id AS actor_id, a.role
FROM films f, unnest(f.actors) AS t(a) WHERE f.country = 'US' ORDER BY film_id
"""
FILM_CAST_DETAILS_SQL = """
SELECT f._id AS film_id, f.title AS film_title, f.year, a.id AS actor_id, p.first_name AS actor_first_name,
       p.last_name AS actor_last_name, p.birth_date AS actor_birth_date, a.role
FROM films f, unnest(f.actors) AS t(a) JOIN artists p ON a.id = p._id
WHERE f.country = 'US' ORDER BY film_id
"""
