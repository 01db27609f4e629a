"""When flights are due, which connections late arrivals cost, and the soonest way to anywhere.

Scheduled times are minutes since 1970 on one clock for all airports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.journeys import earliest_arrivals as search

DAY = 1440


def _clock(hhmm: str) -> Column:
    """Minutes since midnight of an hhmm clock time (2400 is 1440), null if there is no such time."""
    time = F.col(hhmm)
    return F.when(time.between(0, 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def with_due_times(valid: DataFrame) -> DataFrame:
    """Flights with ``due_out`` and ``due_in``; an arrival clock time before the departure's is on the next day.

    A time is null if the date or its clock time doesn't exist.
    """
    midnight = F.unix_date(F.try_make_timestamp("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")) * F.lit(DAY)
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).otherwise(0)
    return (valid.withColumn("due_out", (midnight + _clock("crs_dep_time")).cast("long"))
            .withColumn("due_in", (midnight + _clock("crs_arr_time") + overnight).cast("long")))


def missed_connections(valid: DataFrame, within: int = 120) -> DataFrame:
    """Per airport and day, how many connections there are and how many a late arrival cost.

    A connection is a flight in and another one out that is due at most ``within`` minutes later. It is
    missed if the first is late and lands after the second has left.

    Flights meet in slots of twice ``within`` minutes, so a hub's flights are never compared across days. A
    departure goes to every slot from which it can be reached, mostly one. Departures are counted per minute
    where they meet the arrivals: each arrival is compared with a hub's minutes, however many flights leave in them.
    """
    flights = with_due_times(valid)
    landed = F.when(F.col("is_delayed") == 1, F.col("due_in") + F.coalesce("arr_delay", F.lit(0))).alias("landed")
    left = (F.col("due_out") + F.coalesce("dep_delay", F.lit(0))).alias("left")
    width = max(2 * within, 1)
    slot = lambda minute: F.floor(minute / width)
    arrivals = (flights.where(F.col("dest").isNotNull() & F.col("due_in").isNotNull())
                .select(F.col("dest").alias("airport"), slot(F.col("due_in")).alias("slot"), "due_in", landed))
    slots = F.explode(F.sequence(slot(F.col("due_out") - within), slot(F.col("due_out"))))
    # Equal departures are counted in the order that the join needs anyway, so neither is sorted or shuffled again.
    equal = Window.partitionBy("airport", "slot", "due_out", "left").orderBy("left")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    departures = (flights.where(F.col("origin").isNotNull() & F.col("due_out").isNotNull())
                  .select(F.col("origin").alias("airport"), slots.alias("slot"), "due_out", left)
                  .repartition("airport", "slot")
                  .withColumn("departures", F.count(F.lit(1)).over(whole))
                  .withColumn("copy", F.row_number().over(equal)).where(F.col("copy") == 1).drop("copy"))
    in_time = F.col("due_out").between(F.col("due_in"), F.col("due_in") + within)
    lost = F.coalesce(F.col("landed") > F.col("left"), F.lit(False)).cast("long")
    pairs = (arrivals.join(departures, ["airport", "slot"]).where(in_time)
             .select("airport", "due_in", F.col("departures").alias("n"), lost.alias("lost")))
    # A round trip without flying time would connect with itself.
    itself = (flights.where((F.col("origin") == F.col("dest")) & in_time)
              .select(F.col("dest").alias("airport"), "due_in", landed, left)
              .select("airport", "due_in", F.lit(-1).cast("long").alias("n"), lost.alias("lost")))
    return (pairs.union(itself)
            .groupBy("airport", F.date_from_unix_date(F.floor(F.col("due_in") / DAY).cast("int")).alias("day"))
            .agg(F.sum("n").alias("connections"), F.sum(F.col("n") * F.col("lost")).alias("missed"))
            .where(F.col("connections") > 0))


def earliest_arrivals(valid: DataFrame, start: str = "N7H", moment: dt.datetime = dt.datetime(2018, 1, 1)) -> DataFrame:
    """From ``start`` at ``moment``, the minutes until a traveller can be at each airport by scheduled flights.

    A flight can be taken from the minute of arrival on. Airports out of reach have no row.
    """
    now = int((moment - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    flights = with_due_times(valid).select(F.col("origin").alias("src"), F.col("dest").alias("dst"),
                                           F.col("due_out").alias("leave"), F.col("due_in").alias("arrive"))
    return (search(flights.dropna(), start, now, first_span=28 * DAY)
            .select(F.col("node").alias("airport"), (F.col("at") - now).alias("minutes")))
