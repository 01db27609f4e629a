"""Physical plans: the shapes that keep the jobs fast on large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.jobs import bookings, flights, ledger
from tessera.operators import top_k
from tessera.plans import bookings as booking_plan
from tessera.sinks import write_partitioned
from tessera.workspace import fresh_database


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_grouping_needs_no_shuffle(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_of(bookings.client_spend(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "hashpartitioning(client_id" not in text
    assert "Bucketed: true" in text or "SelectedBucketsCount" in text


def test_city_filter_prunes_partitions(spark, small):
    table = f"{fresh_database(spark, 'plans')}.hotels_by_city"
    write_partitioned(spark.read.parquet(f"{small}/hotels.parquet"), table, "ville")
    text = plan_of(booking_plan.hotels_in_city(spark.table(table)))
    assert "PartitionFilters: [isnotnull(ville" in text and "(ville" in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_of(flights.delays_by_year(spark, small))
    assert "ReadSchema: struct<year:int,arr_delay:int,cancelled:int>" in text
    assert "EqualTo(cancelled,0)" in text and "IsNotNull(year)" in text


def test_top_k_keeps_k_rows_per_task(spark, small):
    df = spark.read.parquet(f"{small}/flights.parquet")
    assert "TakeOrderedAndProject" in plan_of(top_k(df, 5, [F.desc("distance"), F.asc("origin")]))


def test_row_key_lookups_reach_the_scan(spark, small):
    text = plan_of(ledger.get_row(spark, small))
    assert "PushedFilters: [In(row_key" in text


def test_joins_to_reservations_see_one_row_per_hotel(spark, small):
    text = plan_of(bookings.revenue_per_hotel(spark, small))
    assert "HashAggregate(keys=[hotel_id" in text and "partial_sum(prix_total" in text


def test_hub_connections_join_counts_not_flights(spark, small):
    text = plan_of(flights.hub_connections(spark, small))
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:] and "CartesianProduct" not in text
    assert "partial_count(1)" in text


def test_connections_shuffle_each_end_of_a_flight_once(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(flights.missed_connections(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count("Exchange hashpartitioning(airport") == 3  # arrivals, departures and the sums per day
    assert text.count("Exchange") == 3 and text.count("Sort [airport") == 2
