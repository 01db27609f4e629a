"""Hotel booking analytics over clients (``guests``), ``hotels`` and ``reservations``.

Every reservation row counts, repeats included. Where a question joins the reservations to a
smaller table and then aggregates, the reservations are aggregated per join key first: a popular
hotel or client then reaches the join as one row instead of a hot partition, and the join moves
one row per key instead of every booking. Thresholds are strict. Column names are those of the
booking database: ``nom`` name, ``ville`` city, ``etoiles`` stars, ``prix_total`` price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions import decimal_mean
from tessera.operators import top_k

MONEY_SUM = DecimalType(20, 2)


def list_clients(guests: DataFrame) -> DataFrame:
    """Every client with contact details, unchanged."""
    return guests.select("client_id", "nom", "email", "telephone")


def clean_client_contacts(guests: DataFrame) -> DataFrame:
    """Every client with normalized contacts, and how many clients share the cleaned email.

    The email is trimmed and lower-cased, and an empty one is null. The phone keeps only its
    digits, with a ``+33`` country prefix written as a leading 0; a result that is not ten digits
    is null. ``email_clients`` counts the clients holding the same cleaned email (null without one).
    The counts are a map-side aggregate joined back on the email, so a popular email does not
    gather its clients in one task.
    """
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.col("telephone"), "[^0-9]", "")
    national = F.when(F.col("telephone").startswith("+33"), F.regexp_replace(digits, r"\A33", "0"))
    phone = F.coalesce(national, digits)
    clean = guests.select("client_id", "nom", F.when(email != "", email).alias("email"),
                          F.when(phone.rlike(r"\A[0-9]{10}\z"), phone).alias("telephone"))
    shared = clean.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("email_clients"))
    return clean.join(shared, "email", "left").select("client_id", "nom", "email", "telephone", "email_clients")


def hotels_in_city(hotels: DataFrame, city: str = "Paris") -> DataFrame:
    """Hotels whose city equals ``city`` exactly (case and spaces count)."""
    return hotels.where(F.col("ville") == city).select("hotel_id", "nom", "etoiles", "ville")


def reservation_details(reservations: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each reservation whose client and hotel exist, with their details."""
    r, g, h = reservations.alias("r"), guests.alias("g"), hotels.alias("h")
    return (r.join(g, F.col("r.client_id") == F.col("g.client_id"))
            .join(h, F.col("r.hotel_id") == F.col("h.hotel_id"))
            .select("r.reservation_id", F.col("g.nom").alias("nom_client"), "g.email",
                    F.col("h.nom").alias("nom_hotel"), "h.ville", "h.etoiles",
                    "r.date_debut", "r.date_fin", "r.prix_total"))


def _per_hotel(reservations: DataFrame) -> DataFrame:
    """Reservation totals per hotel id: rows, priced rows, revenue and booked nights."""
    return (reservations.where(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("prix_total").alias("n_priced"),
                 F.sum("prix_total").alias("revenue"),
                 F.sum(F.datediff("date_fin", "date_debut")).alias("nights")))


def _per_client(reservations: DataFrame) -> DataFrame:
    return (reservations.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("prix_total").alias("n_priced"),
                 F.sum("prix_total").alias("revenue")))


def reservations_per_client(guests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservation rows per client, 0 for clients without any, most first."""
    counts = _per_client(reservations).select("client_id", "n")
    return (guests.join(counts, "client_id", "left")
            .select("client_id", "nom", F.coalesce("n", F.lit(0)).cast("bigint").alias("nombre_reservations"))
            .orderBy(F.desc("nombre_reservations"), "client_id"))


def long_stays(guests: DataFrame, reservations: DataFrame, more_than: int = 2) -> DataFrame:
    """Reservations of more than ``more_than`` nights, with the client."""
    nights = F.datediff("date_fin", "date_debut")
    stays = (reservations.where(nights > more_than)
             .select("client_id", "reservation_id", nights.alias("nombre_nuitees")))
    return (stays.join(guests.select("client_id", "nom"), "client_id")
            .select("client_id", "nom", "reservation_id", "nombre_nuitees")
            .orderBy(F.desc("nombre_nuitees"), "client_id", "reservation_id"))


def hotels_per_client(reservations: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings per client name, hotel name and city; namesakes merge."""
    pairs = (reservations.where(F.col("client_id").isNotNull() & F.col("hotel_id").isNotNull())
             .groupBy("client_id", "hotel_id").agg(F.count(F.lit(1)).alias("n")))
    joined = (pairs.join(guests.select("client_id", F.col("nom").alias("nom_client")), "client_id")
              .join(hotels.select("hotel_id", F.col("nom").alias("nom_hotel"), "ville"), "hotel_id"))
    return (joined.groupBy("nom_client", "nom_hotel", "ville")
            .agg(F.sum("n").cast("bigint").alias("nombre_reservations"))
            .orderBy("nom_client", F.desc("nombre_reservations"), "nom_hotel", "ville"))


def repeat_booked_hotels(hotels: DataFrame, reservations: DataFrame, more_than: int = 1) -> DataFrame:
    """Hotels, by name and city, with more than ``more_than`` bookings."""
    joined = _per_hotel(reservations).select("hotel_id", "n").join(hotels, "hotel_id")
    return (joined.groupBy(F.col("nom").alias("nom_hotel"), "ville")
            .agg(F.sum("n").cast("bigint").alias("nombre_reservations"))
            .where(F.col("nombre_reservations") > more_than)
            .orderBy(F.desc("nombre_reservations"), "nom_hotel", "ville"))


def unbooked_hotels(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Hotels whose id appears in no reservation.

    Reservation ids are never null, so testing for a missing reservation id after an outer join
    equals an anti join; the booked ids are made distinct map-side before it.
    """
    booked = reservations.where(F.col("hotel_id").isNotNull()).select("hotel_id").distinct()
    return (hotels.join(booked, "hotel_id", "left_anti")
            .select("hotel_id", F.col("nom").alias("nom_hotel"), "ville", "etoiles"))


def luxury_hotel_clients(guests: DataFrame, reservations: DataFrame, hotels: DataFrame,
                         more_than: int = 4) -> DataFrame:
    """Clients with at least one booking at a hotel of more than ``more_than`` stars, once each.

    The qualifying client ids are made distinct map-side first, so a client with many bookings
    is one key on the probe side of the final semi join.
    """
    luxury = hotels.where(F.col("etoiles") > more_than).select("hotel_id")
    clients = reservations.join(luxury, "hotel_id", "left_semi").select("client_id").distinct()
    return guests.join(clients, "client_id", "left_semi").select("client_id", "nom", "email")


def revenue_per_hotel(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue of every hotel, 0 when unbooked, highest first."""
    revenue = _per_hotel(reservations).select("hotel_id", "revenue")
    return (hotels.join(revenue, "hotel_id", "left")
            .select("hotel_id", F.col("nom").alias("nom_hotel"), "ville", "etoiles",
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenus_totaux"))
            .orderBy(F.desc("revenus_totaux"), "hotel_id"))


def revenue_per_city(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue per city over booked hotels; ``hotels`` is meant to be the city-partitioned table."""
    revenue = _per_hotel(reservations).select("hotel_id", "revenue")
    return (hotels.select("hotel_id", "ville").join(revenue, "hotel_id")
            .groupBy("ville").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenus_totaux_ville"))
            .orderBy(F.desc("revenus_totaux_ville"), "ville"))


def client_spend(reservations: DataFrame) -> DataFrame:
    """Bookings and spend per client id; on a table bucketed by client id this needs no shuffle."""
    return (reservations.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("nombre_reservations"),
                 F.sum("prix_total").cast(MONEY_SUM).alias("total_depense"))
            .orderBy(F.desc("nombre_reservations"), F.desc("total_depense"), "client_id"))


def city_stats(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per city: hotels, bookings, booking-weighted mean stars, revenue and mean booking price.

    A hotel weighs once per booking, or once when unbooked, in the mean of stars. Hotel ids are unique.
    """
    per_hotel = _per_hotel(reservations)
    rows = hotels.join(per_hotel, "hotel_id", "left")
    weight = F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))
    rated = F.col("etoiles").isNotNull()
    stats = (rows.groupBy("ville")
             .agg(F.count(F.lit(1)).alias("nombre_hotels"),
                  F.sum(F.coalesce("n", F.lit(0))).alias("nombre_reservations"),
                  F.sum(F.when(rated, F.col("etoiles") * weight)).alias("star_weight"),
                  F.sum(F.when(rated, weight)).alias("rated_weight"),
                  F.sum("revenue").alias("revenue"),
                  F.sum("n_priced").alias("n_priced")))
    return (stats.select("ville", "nombre_hotels",
                         F.col("nombre_reservations").cast("bigint").alias("nombre_reservations"),
                         F.try_divide(F.col("star_weight").cast("double"),
                                      F.col("rated_weight").cast("double")).alias("moyenne_etoiles"),
                         F.col("revenue").cast(MONEY_SUM).alias("revenus_totaux"),
                         decimal_mean(F.col("revenue"), F.col("n_priced")).alias("prix_moyen_reservation"))
            .orderBy(F.desc("revenus_totaux"), "ville"))


def top_spenders(guests: DataFrame, reservations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` clients with the largest total spend; null totals last, ties to the smaller id."""
    spend = _per_client(reservations)
    rows = (guests.select("client_id", "nom").join(spend, "client_id")
            .select("client_id", "nom", F.col("n").alias("nombre_reservations"),
                    F.col("revenue").cast(MONEY_SUM).alias("total_depense"),
                    decimal_mean(F.col("revenue"), F.col("n_priced")).alias("depense_moyenne")))
    return top_k(rows, k, [F.desc_nulls_last("total_depense"), F.asc("client_id")])


def hotel_nights(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Booked nights and bookings per hotel name and city; nights are null without a booking."""
    rows = hotels.join(_per_hotel(reservations).select("hotel_id", "n", "nights"), "hotel_id", "left")
    return (rows.groupBy(F.col("nom").alias("nom_hotel"), "ville")
            .agg(F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("nombre_reservations"),
                 F.sum("nights").cast("bigint").alias("total_nuitees"))
            .orderBy(F.desc_nulls_last("total_nuitees"), "nom_hotel", "ville"))


def stay_length_by_city(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Bookings per hotel city and stay length in nights (negative and null lengths kept apart).

    Reservations are counted per (hotel, length) first, so the join to hotels moves one row per
    hotel and length.
    """
    nights = F.datediff("date_fin", "date_debut").alias("nuitees")
    per_hotel = (reservations.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id", nights)
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_hotel.join(hotels.select("hotel_id", "ville"), "hotel_id")
            .groupBy("ville", "nuitees").agg(F.sum("n").cast("bigint").alias("nombre_reservations"))
            .orderBy(F.asc_nulls_first("ville"), F.asc_nulls_first("nuitees")))


def monthly_bookings(reservations: DataFrame) -> DataFrame:
    """Bookings and revenue per check-in month, in date order."""
    return (reservations.groupBy(F.year("date_debut").alias("annee"), F.month("date_debut").alias("mois"))
            .agg(F.count(F.lit(1)).alias("nombre_reservations"),
                 F.sum("prix_total").cast(MONEY_SUM).alias("revenus_mensuels"))
            .orderBy("annee", "mois"))


#: What ``revenue_cube`` sums over, by Spark's grouping id of (ville, month).
CUBE_LEVELS = ["city_month", "city", "month", "total"]


def revenue_cube(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Bookings and revenue per hotel city and check-in month, with subtotals per city, per month and overall.

    ``level`` says what a row sums over, so a subtotal isn't mistaken for the group without a city or
    without a date. Reservations are summed per hotel and month before the join, so a popular hotel
    reaches it as a few rows.
    """
    sums = (reservations.where(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id", F.trunc("date_debut", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("prix_total").alias("revenue")))
    cube = (sums.join(hotels.select("hotel_id", "ville"), "hotel_id").cube("ville", "month")
            .agg(F.grouping_id().cast("int").alias("summed"), F.sum("bookings").alias("nombre_reservations"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenus")))
    level = F.get(F.array(*map(F.lit, CUBE_LEVELS)), F.col("summed"))
    return cube.select(level.alias("level"), "ville", "month", "nombre_reservations", "revenus")


# Reference SQL (DuckDB, over views guests, hotels and reservations) stating each result.
LIST_CLIENTS_SQL = "SELECT client_id, nom, email, telephone FROM guests"
HOTELS_IN_PARIS_SQL = "SELECT hotel_id, nom, etoiles, ville FROM hotels WHERE ville = 'Paris'"
HOTEL_ROWS_SQL = "SELECT hotel_id, nom, etoiles, ville FROM hotels"
RESERVATION_ROWS_SQL = "SELECT * FROM reservations"
CLEAN_CLIENT_CONTACTS_SQL = """
WITH c AS (
  SELECT client_id, nom, nullif(lower(trim(email)), '') AS email,
         CASE WHEN telephone LIKE '+33%' THEN '0' || substr(regexp_replace(telephone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(telephone, '[^0-9]', '', 'g') END AS phone
  FROM guests)
SELECT client_id, nom, email, CASE WHEN regexp_full_match(phone, '[0-9]{10}') THEN phone END AS telephone,
       CASE WHEN email IS NOT NULL THEN CAST(count(*) OVER (PARTITION BY email) AS BIGINT) END AS email_clients
FROM c
"""
STAY_LENGTH_BY_CITY_SQL = """
SELECT h.ville, CAST(r.date_fin - r.date_debut AS INTEGER) AS nuitees, CAST(count(*) AS BIGINT) AS nombre_reservations
FROM reservations r JOIN hotels h ON r.hotel_id = h.hotel_id GROUP BY 1, 2
"""
