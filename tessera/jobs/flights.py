"""Flight jobs over the flights table. Every analysis starts from the valid flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import flights as plan
from tessera.plans import forecast, timetable
from tessera.sources import read_table


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return plan.valid_flights(read_table(spark, folder, "flights"))


def valid_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Uncancelled flights with a year, plus ``is_delayed`` (more than 15 minutes late). Reads flights."""
    return _valid(spark, folder)


def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 airports with most departures plus arrivals, ties to the smaller code. Reads flights."""
    return plan.busiest_airports(_valid(spark, folder))


def airport_traffic_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Departures plus arrivals per year and airport (a null code is its own airport). Reads flights."""
    return plan.airport_traffic_by_year(_valid(spark, folder))


def carrier_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per year and carrier with the base-10 logarithm of the count. Reads flights."""
    return plan.carrier_volume_by_year(_valid(spark, folder))


def carrier_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: years flown, and mean, minimum and maximum of the yearly log volume. Reads flights."""
    return plan.carrier_popularity(_valid(spark, folder))


def delays_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival share per year. Reads flights."""
    return plan.delays_by_year(_valid(spark, folder))


def delays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival share per year and month. Reads flights."""
    return plan.delays_by_month(_valid(spark, folder))


def delays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival share per day of week as given in the data. Reads flights."""
    return plan.delays_by_weekday(_valid(spark, folder))


def delays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival share per hour of actual departure (``dep_time`` / 100 rounded down, 0 to 23). Reads flights."""
    return plan.delays_by_hour(_valid(spark, folder))


def carrier_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival rate per carrier, highest first. Reads flights."""
    return plan.carrier_delays(_valid(spark, folder))


def carrier_delays_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival rate per carrier and year. Reads flights."""
    return plan.carrier_delays_by_year(_valid(spark, folder))


def carrier_delays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival rate per carrier, year and month. Reads flights."""
    return plan.carrier_delays_by_month(_valid(spark, folder))


def carrier_delays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival rate per carrier and day of week. Reads flights."""
    return plan.carrier_delays_by_weekday(_valid(spark, folder))


def worst_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 carriers with the highest late-arrival rate; null rates last. Reads flights."""
    return plan.worst_carriers(_valid(spark, folder))


def popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest airport pairs with both directions merged; a1 is the smaller code. Reads flights."""
    return plan.popular_routes(_valid(spark, folder))


def popular_directed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest origin-destination routes with their mean distance. Reads flights."""
    return plan.popular_directed_routes(_valid(spark, folder))


def popular_carrier_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest (carrier, origin, dest) routes over all carriers. Reads flights."""
    return plan.popular_carrier_routes(_valid(spark, folder))


def longest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 longest distinct (origin, dest, distance) routes; null distances last. Reads flights."""
    return plan.longest_routes(_valid(spark, folder))


def carrier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier, with the exact count. Reads flights."""
    return plan.carrier_delay_quantiles(_valid(spark, folder))


def approx_distinct_routes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (origin, dest) routes per carrier, by HyperLogLog++ sketches. Reads flights."""
    return plan.approx_distinct_routes_by_carrier(_valid(spark, folder))


def route_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flight legs from N7H to every airport reachable over flown routes. Reads flights."""
    return plan.route_reachability(_valid(spark, folder))


def carrier_route_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route, each carrier's flights and its share of the route's valid flights. Reads flights."""
    return plan.carrier_route_share(_valid(spark, folder))


def delay_cause_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year, the minutes of late arrival attributed to each cause, and their total. Reads flights."""
    return plan.delay_cause_minutes(_valid(spark, folder))


def airport_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and day, the clock hour with the most departures."""
    return plan.airport_peak_hours(_valid(spark, folder))


def hub_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, pairs of valid flights arriving and departing in the same hour of a day. Reads flights."""
    return plan.hub_connections(_valid(spark, folder))


def tail_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and day, legs flown and ground minutes between consecutive legs. Reads flights."""
    return plan.tail_rotations(_valid(spark, folder))


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route and year, the late-arrival rate and its change from the previous year. Reads flights."""
    return plan.route_delay_trend(_valid(spark, folder))


def airport_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """The share of time a traveller taking random flights spends at each airport. Reads flights."""
    return plan.airport_centrality(_valid(spark, folder))


def late_arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of a late arrival for each flight of the latest year, learnt from all years before.

    Reads flights.
    """
    return forecast.late_arrival_forecast(_valid(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and day, connections within two hours and those that a late arrival cost. Reads flights."""
    return timetable.missed_connections(_valid(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from 2018-01-01 until a traveller at N7H can be at each other airport. Reads flights."""
    return timetable.earliest_arrivals(_valid(spark, folder))
