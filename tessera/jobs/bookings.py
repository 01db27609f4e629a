"""Hotel booking jobs over the guests, hotels and reservations tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import bookings as plan
from tessera.plans import clients, stays
from tessera.sinks import write_bucketed, write_partitioned
from tessera.sources import read_table
from tessera.workspace import fresh_database


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def list_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every client with contact details, unchanged. Reads guests."""
    return plan.list_clients(_t(spark, folder, "guests"))


def clean_client_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Every client with normalized contacts, and how many clients share the cleaned email. Reads guests."""
    return plan.clean_client_contacts(_t(spark, folder, "guests"))


def hotels_in_city(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels whose city is exactly Paris (case and spaces count). Reads hotels."""
    return plan.hotels_in_city(_t(spark, folder, "hotels"))


def hotels_in_city_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the hotels partitioned by city, then lists one city's hotels; only its folder is read."""
    db = fresh_database(spark, "bookings")
    write_partitioned(_t(spark, folder, "hotels"), f"{db}.hotels_partitioned", "ville")
    return plan.hotels_in_city(spark.table(f"{db}.hotels_partitioned"))


def reservation_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each reservation whose client and hotel exist, with their details. Reads reservations, guests, hotels."""
    return plan.reservation_details(_t(spark, folder, "reservations"), _t(spark, folder, "guests"),
                                    _t(spark, folder, "hotels"))


def reservations_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Reservation rows per client, 0 for clients without any, most first. Reads guests, reservations."""
    return plan.reservations_per_client(_t(spark, folder, "guests"), _t(spark, folder, "reservations"))


def long_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations of more than 2 nights, with the client. Reads guests, reservations."""
    return plan.long_stays(_t(spark, folder, "guests"), _t(spark, folder, "reservations"))


def hotels_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per client name, hotel name and city; namesakes merge. Reads reservations, guests, hotels."""
    return plan.hotels_per_client(_t(spark, folder, "reservations"), _t(spark, folder, "guests"),
                                  _t(spark, folder, "hotels"))


def repeat_booked_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels, by name and city, with more than 1 booking. Reads hotels, reservations."""
    return plan.repeat_booked_hotels(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def unbooked_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels whose id appears in no reservation. Reads hotels, reservations."""
    return plan.unbooked_hotels(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def luxury_hotel_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with at least one booking at a hotel of more than 4 stars, once each.

    Reads guests, reservations, hotels.
    """
    return plan.luxury_hotel_clients(_t(spark, folder, "guests"), _t(spark, folder, "reservations"),
                                     _t(spark, folder, "hotels"))


def revenue_per_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every hotel, 0 when unbooked, highest first. Reads hotels, reservations."""
    return plan.revenue_per_hotel(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def revenue_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the hotels partitioned by city, then answers from that table."""
    db = fresh_database(spark, "bookings")
    write_partitioned(_t(spark, folder, "hotels"), f"{db}.hotels_partitioned", "ville")
    return plan.revenue_per_city(spark.table(f"{db}.hotels_partitioned"), _t(spark, folder, "reservations"))


def client_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the reservations in 4 buckets on client id, then groups that table without a shuffle."""
    db = fresh_database(spark, "bookings")
    write_bucketed(_t(spark, folder, "reservations"), f"{db}.reservations_bucketed", "client_id", 4)
    return plan.client_spend(spark.table(f"{db}.reservations_bucketed"))


def city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: hotels, bookings, booking-weighted mean stars, revenue and mean booking price.

    Reads hotels, reservations.
    """
    return plan.city_stats(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 clients with the largest total spend; null totals last, ties to the smaller id.

    Reads guests, reservations.
    """
    return plan.top_spenders(_t(spark, folder, "guests"), _t(spark, folder, "reservations"))


def hotel_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Booked nights and bookings per hotel name and city; nights are null without a booking.

    Reads hotels, reservations.
    """
    return plan.hotel_nights(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def stay_length_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per hotel city and stay length in nights (negative and null lengths kept apart).

    Reads hotels, reservations.
    """
    return plan.stay_length_by_city(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def monthly_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and revenue per check-in month, in date order. Reads reservations."""
    return plan.monthly_bookings(_t(spark, folder, "reservations"))


def hotel_occupancy_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms taken per hotel and night, each reservation counted once. Reads reservations."""
    return stays.hotel_occupancy_calendar(_t(spark, folder, "reservations"))


def client_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's overlapping and back-to-back stays joined into trips. Reads reservations."""
    return stays.client_trips(_t(spark, folder, "reservations"))


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each first-booking month return in each later month. Reads reservations."""
    return stays.client_retention(_t(spark, folder, "reservations"))


def hotels_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every hotel, the 5 others with the most clients in common. Reads reservations."""
    return stays.hotels_booked_together(_t(spark, folder, "reservations"))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per hotel city and check-in month, with subtotals. Reads hotels, reservations."""
    return plan.revenue_cube(_t(spark, folder, "hotels"), _t(spark, folder, "reservations"))


def duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients who seem to be entered more than once, in groups. Reads guests."""
    return clients.duplicate_clients(_t(spark, folder, "guests"))
