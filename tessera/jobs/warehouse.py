"""Warehouse load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import sinks
from tessera.plans import warehouse as plan
from tessera.plans.flights import valid_flights
from tessera.sources import read_table
from tessera.workspace import fresh_database, fresh_path


def booking_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads a fresh booking database from the raw export and reports its row counts."""
    database = fresh_database(spark, "booking")
    return plan.booking_warehouse_load(spark, read_table(spark, folder, "reservation_lines"),
                                       read_table(spark, folder, "guests"), read_table(spark, folder, "hotels"),
                                       database)


def checked_booking_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads complete bookings of the raw export once each and quarantines faulty lines, in a fresh
    database; returns the outcome and the faults of every line. Reads reservation_lines."""
    path = fresh_path(spark, "checked_bookings")
    plan.check_reservation_export(read_table(spark, folder, "reservation_lines")).write.parquet(path)
    checked = spark.read.parquet(path)
    plan.store_checked_bookings(checked, fresh_database(spark, "checked"))
    return checked.select("line_id", "outcome", "faults")


def booking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings added, changed and gone between the raw export and its next load.

    Reads reservation_lines, reservation_lines_next.
    """
    return plan.booking_changes(read_table(spark, folder, "reservation_lines"),
                                read_table(spark, folder, "reservation_lines_next"))


def flights_partitioned_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the valid flights by year and month in a fresh table and reports each month's rows."""
    table = f"{fresh_database(spark, 'flights')}.flights_by_month"
    return plan.flights_partitioned_load(valid_flights(read_table(spark, folder, "flights")), table)


PROJECT_TABLES = ["guests", "hotels", "reservations", "reservation_lines", "departments", "employees", "artists",
                  "films", "flights", "text_lines", "topic_records", "ledger_puts"]


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the guests into a fresh catalog table, replacing its rows, and returns the table."""
    table = f"{fresh_database(spark, 'load')}.clients"
    sinks.load_table(read_table(spark, folder, "guests"), table)
    return spark.table(table)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the hotels partitioned by city (the city column last) and returns the stored rows."""
    table = f"{fresh_database(spark, 'partitioned')}.hotels_partitioned"
    sinks.write_partitioned(read_table(spark, folder, "hotels"), table, "ville")
    return spark.table(table)


def write_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the reservations in 4 hash buckets on client id and returns the stored rows."""
    table = f"{fresh_database(spark, 'bucketed')}.reservations_bucketed"
    sinks.write_bucketed(read_table(spark, folder, "reservations"), table, "client_id", 4)
    return spark.table(table)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of the folder, as a load check."""
    views = {name: f"counted_{name}" for name in PROJECT_TABLES}
    for name, view in views.items():
        read_table(spark, folder, name).createOrReplaceTempView(view)
    return sinks.table_row_counts(spark, views)


def reset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads a fresh booking database, empties every table of it, and reports each table's rows."""
    database = fresh_database(spark, "reset")
    plan.booking_warehouse_load(spark, read_table(spark, folder, "reservation_lines"),
                                read_table(spark, folder, "guests"), read_table(spark, folder, "hotels"), database)
    remaining = [r["tableName"] for r in sinks.reset_tables(spark, database).collect()]
    return sinks.table_row_counts(spark, {name: f"{database}.{name}" for name in remaining})
