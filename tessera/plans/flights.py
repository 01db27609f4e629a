"""Flight traffic, delay and route analytics. Every analysis starts from ``valid_flights``.

The busiest origin can hold a large share of all rows; every grouping here is a plain
``groupBy`` whose partial aggregation collapses such a key in each task before the shuffle, so no
hot key reaches one reducer as raw rows. A group's flight count skips rows whose first grouped
field is null, so a null-carrier group counts 0 flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import ratio
from tessera.operators import fewest_legs, top_k, visit_shares



def valid_flights(flights: DataFrame, late_after: int = 15) -> DataFrame:
    """Uncancelled flights with a year, plus ``is_delayed``: 1 when arriving more than
    ``late_after`` minutes late, else 0 (a null delay counts as on time). Diverted flights stay."""
    late = F.when(F.col("arr_delay") > late_after, 1).otherwise(0)
    return (flights.where((F.col("cancelled") == 0) & F.col("year").isNotNull())
            .withColumn("is_delayed", late.cast("int")))


def carrier_day_counts(valid: DataFrame) -> DataFrame:
    """Valid flights counted per carrier, month and day of week: ``flights``, and those late as ``is_delayed``.

    ``CARRIER_DAY_ANALYSES`` give the same result over these few rows as over the flights themselves.
    """
    return (valid.groupBy("year", "month", "day_of_week", "carrier")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("is_delayed")))


CARRIER_DAY_ANALYSES = {"carrier_volume_by_year", "carrier_popularity", "delays_by_year", "delays_by_month", "delays_by_weekday",
                        "carrier_delays", "carrier_delays_by_year", "carrier_delays_by_month", "carrier_delays_by_weekday",
                        "worst_carriers"}


def _number(rows: DataFrame, known: str | None = None) -> Column:
    """The number of flights in a group of ``rows``, which are flights or ``carrier_day_counts``; only those with ``known``."""
    if "flights" not in rows.columns:
        return F.count(known or F.lit(1))
    return F.sum(F.when(F.col(known).isNotNull(), F.col("flights")).otherwise(0) if known else "flights")


def _delay_measures(valid: DataFrame, keys: list[Column | str], counted: str | None, rate: str) -> DataFrame:
    total = _number(valid, counted)
    return (valid.groupBy(*keys)
            .agg(total.alias("total_flights"), F.sum("is_delayed").cast("bigint").alias("delayed_flights"))
            .withColumn(rate, ratio(F.col("delayed_flights"), F.col("total_flights"))))


def busiest_airports(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` airports with most departures plus arrivals, ties to the smaller code.

    Flights are counted per route first, so only one row per route is doubled into its two ends.
    """
    routes = valid.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    ends = F.explode(F.array(F.struct(F.col("origin").alias("airport"), F.col("n").alias("dep"), F.lit(0).alias("arr")),
                             F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.col("n").alias("arr"))))
    moves = routes.select(ends.alias("m")).select("m.*").where(F.col("airport").isNotNull())
    counts = (moves.groupBy("airport")
              .agg(F.sum("dep").cast("bigint").alias("departures"),
                   F.sum("arr").cast("bigint").alias("arrivals"))
              .withColumn("total_flights", F.col("departures") + F.col("arrivals")))
    return top_k(counts, k, [F.desc("total_flights"), F.asc("airport")])


def airport_traffic_by_year(valid: DataFrame) -> DataFrame:
    """Departures plus arrivals per year and airport (a null code is its own airport)."""
    routes = valid.groupBy("year", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    return (routes.select("year", "n", F.explode(F.array("origin", "dest")).alias("airport"))
            .groupBy("year", "airport").agg(F.sum("n").alias("flight_count"))
            .orderBy("year", F.desc("flight_count"), F.asc_nulls_first("airport")))


def _carrier_years(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("year", "carrier").agg(_number(valid).alias("flight_count"))
            .withColumn("log_volume", F.log10(F.col("flight_count").cast("double"))))


def carrier_volume_by_year(valid: DataFrame) -> DataFrame:
    """Flights per year and carrier with the base-10 logarithm of the count."""
    return (_carrier_years(valid)
            .orderBy("year", F.desc("flight_count"), F.asc_nulls_first("carrier")))


def carrier_popularity(valid: DataFrame) -> DataFrame:
    """Per carrier: years flown, and mean, minimum and maximum of the yearly log volume."""
    yearly = _carrier_years(valid)
    return (yearly.groupBy("carrier")
            .agg(F.count("carrier").alias("nb_years"), F.avg("log_volume").alias("avg_log_volume"),
                 F.min("log_volume").alias("min_log_volume"), F.max("log_volume").alias("max_log_volume"))
            .orderBy(F.desc("avg_log_volume"), F.asc_nulls_first("carrier")))


def delays_by_year(valid: DataFrame) -> DataFrame:
    """Late-arrival share per year."""
    return _delay_measures(valid, ["year"], None, "delay_proportion").orderBy("year")


def delays_by_month(valid: DataFrame) -> DataFrame:
    """Late-arrival share per year and month."""
    return _delay_measures(valid, ["year", "month"], None, "delay_proportion").orderBy("year", "month")


def delays_by_weekday(valid: DataFrame) -> DataFrame:
    """Late-arrival share per day of week as given in the data."""
    return _delay_measures(valid, ["day_of_week"], None, "delay_proportion").orderBy("day_of_week")


def delays_by_hour(valid: DataFrame) -> DataFrame:
    """Late-arrival share per hour of actual departure (``dep_time`` / 100 rounded down, 0 to 23)."""
    hourly = (valid.withColumn("hour", F.floor(F.col("dep_time") / 100).cast("int"))
              .where(F.col("hour").between(0, 23)))
    return _delay_measures(hourly, ["hour"], None, "delay_proportion").orderBy("hour")


def carrier_delays(valid: DataFrame) -> DataFrame:
    """Late-arrival rate per carrier, highest first."""
    return (_delay_measures(valid, ["carrier"], "carrier", "delay_rate")
            .orderBy(F.desc_nulls_last("delay_rate"), F.asc_nulls_first("carrier")))


def carrier_delays_by_year(valid: DataFrame) -> DataFrame:
    """Late-arrival rate per carrier and year."""
    return (_delay_measures(valid, ["carrier", "year"], "carrier", "delay_rate")
            .orderBy("year", F.desc_nulls_last("delay_rate"), F.asc_nulls_first("carrier")))


def carrier_delays_by_month(valid: DataFrame) -> DataFrame:
    """Late-arrival rate per carrier, year and month."""
    return (_delay_measures(valid, ["carrier", "year", "month"], "carrier", "delay_rate")
            .orderBy("year", "month", F.desc_nulls_last("delay_rate"), F.asc_nulls_first("carrier")))


def carrier_delays_by_weekday(valid: DataFrame) -> DataFrame:
    """Late-arrival rate per carrier and day of week."""
    return (_delay_measures(valid, ["carrier", "day_of_week"], "carrier", "delay_rate")
            .orderBy("day_of_week", F.desc_nulls_last("delay_rate"), F.asc_nulls_first("carrier")))


def worst_carriers(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the highest late-arrival rate; null rates last."""
    rates = _delay_measures(valid, ["carrier"], "carrier", "delay_rate")
    return top_k(rates, k, [F.desc_nulls_last("delay_rate"), F.asc_nulls_first("carrier")])


def popular_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest airport pairs with both directions merged; a1 is the smaller code."""
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    pairs = valid.select(F.when(known, F.least("origin", "dest")).alias("a1"),
                         F.when(known, F.greatest("origin", "dest")).alias("a2"), "distance")
    counts = pairs.groupBy("a1", "a2").agg(F.count("a1").alias("flights"), F.avg("distance").alias("avg_dist"))
    return top_k(counts, k, [F.desc("flights"), F.asc_nulls_first("a1"), F.asc_nulls_first("a2")])


def popular_directed_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest origin-destination routes with their mean distance."""
    counts = (valid.groupBy("origin", "dest")
              .agg(F.count("origin").alias("flights"), F.avg("distance").alias("avg_dist")))
    return top_k(counts, k, [F.desc("flights"), F.asc_nulls_first("origin"), F.asc_nulls_first("dest")])


def popular_carrier_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (carrier, origin, dest) routes over all carriers."""
    counts = valid.groupBy("carrier", "origin", "dest").agg(F.count("carrier").alias("flights"))
    return top_k(counts, k, [F.desc("flights"), F.asc_nulls_first("carrier"), F.asc_nulls_first("origin"),
                             F.asc_nulls_first("dest")])


def longest_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest distinct (origin, dest, distance) routes; null distances last."""
    routes = valid.select("origin", "dest", "distance").distinct()
    return top_k(routes, k, [F.desc_nulls_last("distance"), F.asc_nulls_first("origin"),
                             F.asc_nulls_first("dest")])


def carrier_route_share(valid: DataFrame) -> DataFrame:
    """Per directed route, each carrier's flights and its share of the route's valid flights.

    Flights are counted per (origin, dest, carrier) first; the route totals are then a window over
    those few rows per route, so a busy route never gathers its flights in one task.
    """
    known = F.col("carrier").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    per_carrier = valid.where(known).groupBy("origin", "dest", "carrier").agg(F.count(F.lit(1)).alias("flights"))
    route = Window.partitionBy("origin", "dest")
    return (per_carrier.withColumn("route_flights", F.sum("flights").over(route))
            .withColumn("share", ratio(F.col("flights"), F.col("route_flights")))
            .orderBy("origin", "dest", F.desc("flights"), "carrier"))


def _minutes(hhmm: str) -> Column:
    """Minutes since midnight of an hhmm clock time (2400 is 1440)."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def _with_days(valid: DataFrame) -> DataFrame:
    """Flights with the calendar days of their actual departure and arrival.

    The recorded day is that of the scheduled departure; a delay can move the actual one to the next
    day. A flight whose arrival clock time is before its departure's lands the day after.
    """
    recorded = F.try_make_timestamp("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    moved = F.floor((_minutes("crs_dep_time") + F.coalesce("dep_delay", F.lit(0))) / 1440).cast("int")
    overnight = F.coalesce(F.col("arr_time") < F.col("dep_time"), F.lit(False)).cast("int")
    return (valid.withColumn("departure_day", F.date_add(recorded, moved))
            .withColumn("arrival_day", F.date_add("departure_day", overnight)))


def _per_hour(flights: DataFrame, airport: str, day: str, time: str, count: str) -> DataFrame:
    """Flights per airport, day and clock hour of one end of the flight."""
    hour = F.floor(F.col(time) / 100).cast("int")
    return (flights.where(F.col(airport).isNotNull() & F.col(day).isNotNull() & hour.between(0, 23))
            .groupBy(F.col(airport).alias("airport"), F.col(day).alias("day"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias(count)))


def airport_peak_hours(valid: DataFrame) -> DataFrame:
    """Per airport and day of actual departure, the clock hour with most departures, ties to the earlier."""
    hours = _per_hour(_with_days(valid), "origin", "departure_day", "dep_time", "departures")
    best = F.max(F.struct("departures", (-F.col("hour")).alias("early"))).alias("best")
    return (hours.groupBy("airport", "day").agg(best)
            .select("airport", "day", (-F.col("best.early")).alias("hour"), F.col("best.departures").alias("departures")))


def hub_connections(valid: DataFrame) -> DataFrame:
    """Per airport, connection opportunities: pairs of a valid flight arriving there and one
    departing there within the same clock hour of the same calendar day (by actual times).

    Arrivals and departures are counted per (airport, day, hour) first and the two counts are
    joined and multiplied, so no pair of flights is ever produced, and a busy hub is reduced to
    a few hundred rows per day before the join.
    """
    flights = _with_days(valid)
    arrivals = _per_hour(flights, "dest", "arrival_day", "arr_time", "arrivals")
    departures = _per_hour(flights, "origin", "departure_day", "dep_time", "departures")
    return (arrivals.join(departures, ["airport", "day", "hour"])
            .groupBy("airport").agg(F.sum(F.col("arrivals") * F.col("departures")).cast("bigint").alias("connections"))
            .orderBy(F.desc("connections"), "airport"))


def tail_rotations(valid: DataFrame) -> DataFrame:
    """Per aircraft and day: legs flown, and the ground minutes between consecutive legs.

    Exactly repeated flights count once. The legs of one tail number that depart on one calendar day
    are ordered by actual departure. A leg's ground time runs from the previous leg's arrival, which
    may be after midnight; it is null for the first leg or when a time is missing. Rows without a
    tail number, a departure time or a day are left out.
    """
    day = ["tail_num", "departure_day"]
    legs = (_with_days(valid.distinct()).where(F.col("tail_num").isNotNull() & F.col("dep_time").isNotNull()
                                               & F.col("departure_day").isNotNull())
            .withColumn("landed", _minutes("arr_time") + 1440 * F.datediff("arrival_day", "departure_day")))
    order = Window.partitionBy(*day).orderBy("dep_time", F.asc_nulls_first("landed"), "flight_num",
                                             F.asc_nulls_first("origin"), F.asc_nulls_first("dest"),
                                             F.asc_nulls_first("carrier"))
    ground = (_minutes("dep_time") - F.lag("landed").over(order)).cast("int")
    return (legs.select(*day, ground.alias("ground"))
            .groupBy(*day)
            .agg(F.count(F.lit(1)).alias("legs"), F.min("ground").alias("min_ground_minutes"),
                 F.avg("ground").alias("avg_ground_minutes"))
            .select("tail_num", F.year("departure_day").alias("year"), F.month("departure_day").alias("month"),
                    F.day("departure_day").alias("day"), "legs", "min_ground_minutes", "avg_ground_minutes")
            .orderBy("tail_num", "year", "month", "day"))


def route_delay_trend(valid: DataFrame) -> DataFrame:
    """Per directed route and year: flights, late arrivals, the late-arrival rate, and its change
    from the route's previous year with flights (null for its first year).

    Flights are counted per (route, year) first; the year-over-year step is a window over those
    few rows per route.
    """
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    yearly = (valid.where(known).groupBy("origin", "dest", "year")
              .agg(F.count(F.lit(1)).alias("total_flights"), F.sum("is_delayed").cast("bigint").alias("delayed_flights"))
              .withColumn("delay_rate", ratio(F.col("delayed_flights"), F.col("total_flights"))))
    previous = F.lag("delay_rate").over(Window.partitionBy("origin", "dest").orderBy("year"))
    return (yearly.withColumn("rate_change", F.col("delay_rate") - previous)
            .orderBy("origin", "dest", "year"))


DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def delay_cause_minutes(valid: DataFrame) -> DataFrame:
    """Per carrier and year, the minutes of late arrival attributed to each cause, and their total.

    The cause columns are filled only for arrivals more than 15 minutes late; nulls are skipped.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c.replace("_delay", "_minutes")) for c in DELAY_CAUSES]
    per = valid.where(F.col("carrier").isNotNull()).groupBy("carrier", "year").agg(*sums)
    minutes = [F.col(c.replace("_delay", "_minutes")) for c in DELAY_CAUSES]
    total = minutes[0]
    for m in minutes[1:]:
        total = total + m
    return per.withColumn("total_minutes", total).orderBy("year", F.desc("total_minutes"), "carrier")


def carrier_delay_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per carrier, so a large carrier is summarised
    in every task before the shuffle. Its rank error is at most 1/accuracy of the group.
    """
    q = F.percentile_approx("arr_delay", [0.5, 0.9], accuracy)
    return (valid.where(F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
            .groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("carrier", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
            .orderBy("carrier"))


def approx_distinct_routes_by_carrier(valid: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Estimated distinct (origin, dest) routes per carrier, by HyperLogLog++ sketches.

    Each route is hashed to 64 bits first so the sketch sees one value per pair. The relative
    standard deviation ``rsd`` sets the sketch size: 1.25% gives 8,192 registers per carrier, so a
    5% error is about four standard errors, and below a few thousand routes the sketch counts
    almost exactly. Halving ``rsd`` quadruples the sketch and its merge cost.
    """
    known = F.col("carrier").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    return (valid.where(known)
            .groupBy("carrier").agg(F.approx_count_distinct(F.xxhash64("origin", "dest"), rsd).alias("routes"))
            .orderBy("carrier"))


def route_reachability(valid: DataFrame, hub: str = "N7H") -> DataFrame:
    """Fewest flight legs from ``hub`` to every airport reachable over flown routes."""
    legs = fewest_legs(valid.select(F.col("origin").alias("src"), F.col("dest").alias("dst")), hub,
                       node="airport", hops="legs")
    return legs.orderBy("legs", "airport")


def airport_centrality(valid: DataFrame) -> DataFrame:
    """The share of time that a traveller taking random flights spends at each airport."""
    routes = (valid.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count(F.lit(1)).alias("n")))
    return visit_shares(routes, "airport", "centrality")


# Reference SQL (DuckDB). The view ``valid_flights`` is the filtered table, defined below.
VALID_FLIGHTS_VIEW_SQL = """
SELECT *, CAST(CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed
FROM flights WHERE cancelled = 0 AND year IS NOT NULL
"""
VALID_FLIGHTS_SQL = VALID_FLIGHTS_VIEW_SQL
BUSIEST_AIRPORTS_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL}),
d AS (SELECT origin AS airport, count(*) AS n FROM v WHERE origin IS NOT NULL GROUP BY 1),
a AS (SELECT dest AS airport, count(*) AS n FROM v WHERE dest IS NOT NULL GROUP BY 1)
SELECT coalesce(d.airport, a.airport) AS airport, CAST(coalesce(d.n, 0) AS BIGINT) AS departures,
       CAST(coalesce(a.n, 0) AS BIGINT) AS arrivals, CAST(coalesce(d.n, 0) + coalesce(a.n, 0) AS BIGINT) AS total_flights
FROM d FULL JOIN a ON d.airport = a.airport ORDER BY total_flights DESC, airport LIMIT 20
"""
AIRPORT_TRAFFIC_BY_YEAR_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL}),
u AS (SELECT year, origin AS airport FROM v UNION ALL SELECT year, dest FROM v)
SELECT year, airport, CAST(count(*) AS BIGINT) AS flight_count FROM u GROUP BY year, airport
"""
CARRIER_VOLUME_BY_YEAR_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT year, carrier, CAST(count(*) AS BIGINT) AS flight_count, log10(count(*)) AS log_volume
FROM v GROUP BY year, carrier
"""
CARRIER_POPULARITY_SQL = f"""
WITH y AS ({CARRIER_VOLUME_BY_YEAR_SQL})
SELECT carrier, CAST(count(carrier) AS BIGINT) AS nb_years, avg(log_volume) AS avg_log_volume,
       min(log_volume) AS min_log_volume, max(log_volume) AS max_log_volume
FROM y GROUP BY carrier
"""


def _delay_sql(keys: str, counted: str, rate: str, where: str = "", key_expr: str | None = None) -> str:
    source = f"(SELECT *, {key_expr} FROM v)" if key_expr else "v"
    return f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT {keys}, CAST(count({counted}) AS BIGINT) AS total_flights, CAST(sum(is_delayed) AS BIGINT) AS delayed_flights,
       CASE WHEN count({counted}) = 0 THEN NULL ELSE sum(is_delayed) / count({counted}) END AS {rate}
FROM {source} {where} GROUP BY {keys}
"""


DELAYS_BY_YEAR_SQL = _delay_sql("year", "*", "delay_proportion")
DELAYS_BY_MONTH_SQL = _delay_sql("year, month", "*", "delay_proportion")
DELAYS_BY_WEEKDAY_SQL = _delay_sql("day_of_week", "*", "delay_proportion")
DELAYS_BY_HOUR_SQL = _delay_sql("hour", "*", "delay_proportion", "WHERE hour BETWEEN 0 AND 23",
                                "CAST(floor(dep_time / 100) AS INTEGER) AS hour")
CARRIER_DELAYS_SQL = _delay_sql("carrier", "carrier", "delay_rate")
CARRIER_DELAYS_BY_YEAR_SQL = _delay_sql("carrier, year", "carrier", "delay_rate")
CARRIER_DELAYS_BY_MONTH_SQL = _delay_sql("carrier, year, month", "carrier", "delay_rate")
CARRIER_DELAYS_BY_WEEKDAY_SQL = _delay_sql("carrier, day_of_week", "carrier", "delay_rate")
WORST_CARRIERS_SQL = f"""
SELECT * FROM ({CARRIER_DELAYS_SQL}) ORDER BY delay_rate DESC NULLS LAST, carrier NULLS FIRST LIMIT 10
"""
POPULAR_ROUTES_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL}),
p AS (SELECT CASE WHEN origin IS NULL OR dest IS NULL THEN NULL WHEN origin < dest THEN origin ELSE dest END AS a1,
             CASE WHEN origin IS NULL OR dest IS NULL THEN NULL WHEN origin < dest THEN dest ELSE origin END AS a2,
             distance FROM v)
SELECT a1, a2, CAST(count(a1) AS BIGINT) AS flights, avg(distance) AS avg_dist FROM p GROUP BY a1, a2
ORDER BY flights DESC, a1 NULLS FIRST, a2 NULLS FIRST LIMIT 20
"""
POPULAR_DIRECTED_ROUTES_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT origin, dest, CAST(count(origin) AS BIGINT) AS flights, avg(distance) AS avg_dist FROM v
GROUP BY origin, dest ORDER BY flights DESC, origin NULLS FIRST, dest NULLS FIRST LIMIT 20
"""
POPULAR_CARRIER_ROUTES_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT carrier, origin, dest, CAST(count(carrier) AS BIGINT) AS flights FROM v GROUP BY carrier, origin, dest
ORDER BY flights DESC, carrier NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST LIMIT 20
"""
LONGEST_ROUTES_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT DISTINCT origin, dest, distance FROM v
ORDER BY distance DESC NULLS LAST, origin NULLS FIRST, dest NULLS FIRST LIMIT 20
"""
ROUTE_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT origin AS a, dest AS b FROM ({VALID_FLIGHTS_VIEW_SQL})
                     WHERE origin IS NOT NULL AND dest IS NOT NULL),
walk(airport, legs) AS (SELECT 'N7H', 0
                        UNION SELECT e.b, walk.legs + 1 FROM walk JOIN e ON walk.airport = e.a
                        WHERE walk.legs < (SELECT count(*) FROM e))
SELECT airport, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY airport
"""
CARRIER_ROUTE_SHARE_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL}),
c AS (SELECT origin, dest, carrier, count(*) AS flights FROM v
      WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest, carrier)
SELECT origin, dest, carrier, CAST(flights AS BIGINT) AS flights,
       CAST(sum(flights) OVER (PARTITION BY origin, dest) AS BIGINT) AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, dest) AS share
FROM c
"""
DELAY_CAUSE_MINUTES_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL})
SELECT carrier, year,
       CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes,
       CAST(coalesce(sum(carrier_delay), 0) + coalesce(sum(weather_delay), 0) + coalesce(sum(nas_delay), 0)
            + coalesce(sum(security_delay), 0) + coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS total_minutes
FROM v WHERE carrier IS NOT NULL GROUP BY carrier, year
"""
ROUTE_DELAY_TREND_SQL = f"""
WITH v AS ({VALID_FLIGHTS_VIEW_SQL}),
y AS (SELECT origin, dest, year, CAST(count(*) AS BIGINT) AS total_flights,
             CAST(sum(is_delayed) AS BIGINT) AS delayed_flights, sum(is_delayed) / count(*) AS delay_rate
      FROM v WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest, year)
SELECT *, delay_rate - lag(delay_rate) OVER (PARTITION BY origin, dest ORDER BY year) AS rate_change FROM y
"""
