"""Declared schemas of the inputs, in file order. Delimited and JSON inputs are read with these,
never with inferred types: phone numbers keep their leading 0 and a bad field becomes null."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


CLIENTS = _schema(("client_id", LongType()), ("nom", StringType()), ("email", StringType()),
                  ("telephone", StringType()))
HOTELS = _schema(("hotel_id", LongType()), ("nom", StringType()), ("etoiles", IntegerType()),
                 ("ville", StringType()))
RESERVATIONS = _schema(("reservation_id", LongType()), ("client_id", LongType()), ("hotel_id", LongType()),
                       ("date_debut", DateType()), ("date_fin", DateType()),
                       ("prix_total", DecimalType(10, 2)))
EMPLOYEES = _schema(("id", LongType()), ("nom", StringType()), ("prenom", StringType()),
                    ("depno", IntegerType()), ("region", StringType()), ("salaire", DoubleType()))
DEPARTMENTS = _schema(("depno", IntegerType()), ("name", StringType()))

FILMS = _schema(("_id", StringType()), ("title", StringType()), ("year", IntegerType()), ("genre", StringType()),
                ("summary", StringType()), ("country", StringType()),
                ("director", _schema(("id", StringType()))),
                ("actors", ArrayType(_schema(("id", StringType()), ("role", StringType())))))
ARTISTS = _schema(("_id", StringType()), ("last_name", StringType()), ("first_name", StringType()),
                  ("birth_date", StringType()))

# The 29 flight columns: clock times are hhmm integers, delays are minutes.
_FLIGHT_STRINGS = {"carrier", "tail_num", "origin", "dest", "cancellation_code"}
FLIGHT_COLUMNS = ["year", "month", "day", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
                  "crs_arr_time", "carrier", "flight_num", "tail_num", "actual_elapsed_time",
                  "crs_elapsed_time", "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance",
                  "taxi_in", "taxi_out", "cancelled", "cancellation_code", "diverted", "carrier_delay",
                  "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
FLIGHTS = _schema(*[(c, StringType() if c in _FLIGHT_STRINGS else IntegerType()) for c in FLIGHT_COLUMNS])

# Cell writes to the wide-column table, and records of a topic.
CELLS = _schema(("row_key", StringType()), ("family", StringType()), ("qualifier", StringType()),
                ("value", StringType()), ("version", LongType()))
RECORDS = _schema(("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
                  ("key", StringType()), ("value", StringType()), ("ts", TimestampType()))
