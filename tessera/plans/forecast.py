"""Forecasting late arrivals at the moment of departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORECAST_COLUMNS = ["year", "month", "day", "carrier", "flight_num", "tail_num", "origin", "dest", "crs_dep_time",
                    "dep_delay", "is_delayed"]
# Departure delays beyond these minutes say no more about the arrival.
EARLIEST, LATEST = -30, 180


def _shrunk(late: Column, flights: Column, towards: Column, weight: int) -> Column:
    """The late share of a group, drawn towards that of a wider group as if by ``weight`` more flights."""
    return (late + weight * towards) / (flights + weight)


def late_arrival_forecast(valid: DataFrame, weight: int = 20) -> DataFrame:
    """The chance of a late arrival for every flight of the latest year, learnt from all years before.

    What is known at departure and tells most is the departure delay. Past flights give the late share of
    each minute of delay; a minute with few flights leans on its ten-minute band, and a band on all
    flights. Flights without a recorded delay are a band of their own. The learnt table has one row per
    minute between the two bounds, so it is small enough to go to every task.
    """
    minute = F.greatest(F.least("dep_delay", F.lit(LATEST)), F.lit(EARLIEST))
    flights = valid.withColumn("minute", F.when(F.col("dep_delay").isNotNull(), minute).otherwise(LATEST + 10))
    latest = valid.agg(F.max("year")).first()[0]
    past = (flights.where(F.col("year") < latest).groupBy("minute")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("late")))
    minutes = (valid.sparkSession.range(EARLIEST, LATEST + 11).select(F.col("id").cast("int").alias("minute"))
               .join(past, "minute", "left").na.fill(0))
    every, band = Window.partitionBy(F.lit(0)), Window.partitionBy(F.floor(F.col("minute") / 10))
    overall = _shrunk(F.sum("late").over(every), F.sum("flights").over(every), F.lit(0.5), 1)
    in_band = _shrunk(F.sum("late").over(band), F.sum("flights").over(band), overall, weight)
    learnt = minutes.select("minute", _shrunk(F.col("late"), F.col("flights"), in_band, weight).alias("late_probability"))
    return (flights.where(F.col("year") == latest).join(F.broadcast(learnt), "minute")
            .select(*FORECAST_COLUMNS, "late_probability"))
