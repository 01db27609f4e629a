"""Report scripts: read delimited or JSON inputs with declared schemas and write every analysis of
a subject as a comma-separated result folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.plans import bookings, films, flights, payroll
from tessera.plans.reports import write_reports
from tessera.sinks import load_table, reset_tables, write_bucketed, write_partitioned
from tessera.sources import read_delimited, read_nested_json, read_table
from tessera.workspace import fresh_database, fresh_path, stored

FLIGHT_REPORTS = ["busiest_airports", "airport_traffic_by_year", "carrier_volume_by_year", "carrier_popularity",
                  "delays_by_year", "delays_by_month", "delays_by_weekday", "delays_by_hour", "carrier_delays",
                  "carrier_delays_by_year", "carrier_delays_by_month", "carrier_delays_by_weekday",
                  "worst_carriers", "popular_routes", "popular_directed_routes", "popular_carrier_routes",
                  "longest_routes"]


#: The columns that the flight analyses use.
FLIGHT_FIELDS = ["year", "month", "day_of_week", "dep_time", "carrier", "origin", "dest", "distance", "arr_delay",
                 "cancelled"]


def _parsed_once(rows: DataFrame, label: str) -> DataFrame:
    """Rows typed from text once and kept as Parquet, for several analyses to read."""
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def employee_reports(spark: SparkSession, employees_path: str, departments_path: str, out: str) -> DataFrame:
    """The ten payroll analyses over delimited employees and departments, one folder each."""
    e = _parsed_once(read_delimited(spark, employees_path, schemas.EMPLOYEES), "employees_parsed")
    d = _parsed_once(read_delimited(spark, departments_path, schemas.DEPARTMENTS), "departments_parsed")
    results = {
        "avg_salary_by_dept": payroll.avg_salary_by_dept(e),
        "headcount_by_dept": payroll.headcount_by_dept(e),
        "employees_with_dept": payroll.employees_with_dept(e, d),
        "high_earners": payroll.high_earners(e),
        "top_salary_dept": payroll.top_salary_dept(e),
        "empty_departments": payroll.empty_departments(d, e),
        "total_headcount": payroll.total_headcount(e),
        "employees_in_region": payroll.employees_in_region(e, d),
        "payroll_by_city": payroll.payroll_by_city(e),
        "headcount_by_first_names": payroll.headcount_by_first_names(e, d),
    }
    return write_reports(spark, results, out)


def film_reports(spark: SparkSession, films_path: str, artists_path: str, out: str) -> DataFrame:
    """The six film analyses over JSON films and artists, one folder each, bags as ``{(a,b)}``."""
    f = _parsed_once(read_nested_json(spark, films_path, schemas.FILMS).drop("summary"), "films_parsed")
    a = _parsed_once(read_nested_json(spark, artists_path, schemas.ARTISTS), "artists_parsed")
    results = {
        "films_by_year": films.films_by_year(f),
        "films_by_director": films.films_by_director(f),
        "film_roles": films.film_roles(f),
        "film_cast_details": films.film_cast_details(f, a),
        "films_with_cast": films.films_with_cast(f, a),
        "artist_filmography": films.artist_filmography(f),
    }
    return write_reports(spark, results, out)


def flight_reports(spark: SparkSession, flights_path: str, out: str, parsed: str | None = None) -> DataFrame:
    """The seventeen flight analyses over the delimited 29-column flight file, one folder each.

    A header line reads as a row with a null year, which the validity filter drops. The text is
    parsed once into a Parquet table at ``parsed`` (a fresh folder under the checkpoint folder by
    default): every analysis then reads only its own columns, and a lost executor re-reads that
    table instead of re-parsing the text. Analyses of carriers and days share one count of it.
    """
    parsed = parsed or fresh_path(spark, "flights_parsed")
    # Valid flights are picked from the table: a filter on the text would split each line again for every test.
    read_delimited(spark, flights_path, schemas.FLIGHTS).select(*FLIGHT_FIELDS).write.mode("error").parquet(parsed)
    valid = flights.valid_flights(spark.read.parquet(parsed))
    counts = stored(flights.carrier_day_counts(valid), "flights_counted")
    return write_reports(spark, {name: getattr(flights, name)(counts if name in flights.CARRIER_DAY_ANALYSES else valid)
                                 for name in FLIGHT_REPORTS}, out)


def booking_reports(guests: DataFrame, hotels: DataFrame, reservations: DataFrame, out: str) -> DataFrame:
    """The sixteen booking analyses over a booking database made for them, one folder each.

    The database holds the clients, the hotels partitioned by city, and the reservations partitioned by
    check-in date and in 4 buckets on client id. Only the analysis by date reads the many files of the
    former. The database is dropped afterwards, also if an analysis fails.
    """
    spark = guests.sparkSession
    db = fresh_database(spark, "booking_reports")
    try:
        load_table(guests, f"{db}.clients")
        write_partitioned(hotels, f"{db}.hotels", "ville")
        write_partitioned(reservations, f"{db}.reservations", "date_debut")
        write_bucketed(reservations, f"{db}.reservations_bucketed", "client_id", 4)
        c, h, r = (spark.table(f"{db}.{name}") for name in ["clients", "hotels", "reservations_bucketed"])
        results = {
            "list_clients": bookings.list_clients(c),
            "hotels_in_city": bookings.hotels_in_city(h),
            "reservation_details": bookings.reservation_details(r, c, h),
            "reservations_per_client": bookings.reservations_per_client(c, r),
            "long_stays": bookings.long_stays(c, r),
            "hotels_per_client": bookings.hotels_per_client(r, c, h),
            "repeat_booked_hotels": bookings.repeat_booked_hotels(h, r),
            "unbooked_hotels": bookings.unbooked_hotels(h, r),
            "luxury_hotel_clients": bookings.luxury_hotel_clients(c, r, h),
            "revenue_per_hotel": bookings.revenue_per_hotel(h, r),
            "revenue_per_city": bookings.revenue_per_city(h, r),
            "client_spend": bookings.client_spend(r),
            "city_stats": bookings.city_stats(h, r),
            "top_spenders": bookings.top_spenders(c, r),
            "hotel_nights": bookings.hotel_nights(h, r),
            "monthly_bookings": bookings.monthly_bookings(spark.table(f"{db}.reservations")),
        }
        return write_reports(spark, results, out)
    finally:
        reset_tables(spark, db, drop=True)


def booking_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sixteen booking analyses as result folders. Reads guests, hotels, reservations."""
    tables = [read_table(spark, folder, name) for name in ["guests", "hotels", "reservations"]]
    return booking_reports(*tables, fresh_path(spark, "booking_reports"))
