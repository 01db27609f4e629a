"""Stays over time: rooms taken per night, trips, returning clients and hotels that share clients.

A client or hotel can hold a large share of all bookings. Rows are therefore reduced to one per key and
day, or per client and hotel, before any window or join sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import ratio
from tessera.operators import largest_overlaps
from tessera.plans.bookings import MONEY_SUM
from tessera.workspace import stored


def _stays(reservations: DataFrame, key: str) -> DataFrame:
    """Bookings of at least one night with a ``key``, each reservation once."""
    return (reservations.where(F.col(key).isNotNull() & (F.col("date_fin") > F.col("date_debut")))
            .dropDuplicates(["reservation_id"]))


def hotel_occupancy_calendar(reservations: DataFrame) -> DataFrame:
    """Rooms taken per hotel and night; nights without a booking have no row.

    Arrivals and departures are summed per day and accumulated, then each span between two changes is
    written out night by night. The work follows the size of the calendar, not the length of all stays.
    """
    change = F.explode(F.array(F.struct(F.col("date_debut").alias("day"), F.lit(1).alias("rooms")),
                               F.struct(F.col("date_fin").alias("day"), F.lit(-1).alias("rooms"))))
    changes = (_stays(reservations, "hotel_id").select("hotel_id", change.alias("c"))
               .groupBy("hotel_id", F.col("c.day").alias("day")).agg(F.sum("c.rooms").alias("change")))
    order = Window.partitionBy("hotel_id").orderBy("day")
    spans = changes.select("hotel_id", "day", F.lead("day").over(order).alias("until"),
                           F.sum("change").over(order).alias("rooms")).where(F.col("rooms") > 0)
    nights = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return spans.select("hotel_id", nights.alias("night"), "rooms")


def client_trips(reservations: DataFrame) -> DataFrame:
    """Each client's overlapping and back-to-back stays joined into trips.

    Trips are found on one row per client and arrival day, the latest departure among the stays that
    begin there. The bookings, summed per hotel and arrival day, then join the trip of that day.
    """
    day = ["client_id", "date_debut"]
    sums = (_stays(reservations, "client_id").groupBy(*day, "hotel_id")
            .agg(F.max("date_fin").alias("date_fin"), F.count(F.lit(1)).alias("bookings"),
                 F.sum("prix_total").alias("price")))
    order = Window.partitionBy("client_id").orderBy("date_debut")
    before = F.max("date_fin").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (sums.groupBy(*day).agg(F.max("date_fin").alias("date_fin"))
              .withColumn("start", F.when(before.isNull() | (F.col("date_debut") > before), F.col("date_debut")))
              .select(*day, F.max("start").over(order).alias("trip_start")))
    return (sums.join(starts, day).groupBy("client_id", "trip_start")
            .agg(F.max("date_fin").alias("trip_end"), F.sum("bookings").alias("bookings"),
                 F.count_distinct("hotel_id").alias("hotels"), F.sum("price").cast(MONEY_SUM).alias("total_price")))


def client_retention(reservations: DataFrame) -> DataFrame:
    """Per month of first booking, how many of its clients are active 0, 1, 2, ... months later."""
    months = (reservations.where(F.col("client_id").isNotNull() & F.col("date_debut").isNotNull())
              .select("client_id", F.trunc("date_debut", "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("client_id")).alias("cohort_month")
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = (months.select("month", cohort).groupBy("cohort_month", later.cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_clients")))
    first = F.first("active_clients").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return (active.withColumn("cohort_clients", first)
            .select("cohort_month", "months_later", "cohort_clients", "active_clients",
                    ratio(F.col("active_clients"), F.col("cohort_clients")).alias("retention")))


def _best(rows: DataFrame, by: str, order: list, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def _promising_pairs(visits: DataFrame, large: DataFrame, k: int) -> DataFrame:
    """Hotels ``a, b`` with common clients in ``visits``, as ``few``, if ``b`` can be among the ``k`` best of ``a``.

    ``large`` has the number of further clients of a hotel, as ``large``. Each pair comes in both directions.
    """
    sized = visits.join(large, "hotel_id", "left").select("client_id", "hotel_id", F.coalesce("large", F.lit(0)).alias("large"))
    counts = (sized.toDF("client_id", "a", "large_a").join(sized.toDF("client_id", "b", "large_b"), "client_id")
              .where(F.col("a") < F.col("b")).groupBy("a", "b", F.least("large_a", "large_b").alias("more"))
              .agg(F.count(F.lit(1)).alias("few")))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = stored(counts, "hotel-pairs").select(both.alias("p"), "few", "more").select("p.*", "few", "more")
    as_good = F.sum("count").over(Window.partitionBy("a").orderBy(F.desc("few")))
    last = stored(pairs.groupBy("a", "few").count().withColumn("as_good", as_good).where(F.col("as_good") >= k)
                  .groupBy("a").agg(F.max("few").alias("least")), "hotel-bounds")
    return (pairs.join(last, "a", "left").where(F.col("least").isNull() | (F.col("few") + F.col("more") >= F.col("least")))
            .select("a", "b", "few"))


def hotels_booked_together(reservations: DataFrame, k: int = 5, large_client: int = 200) -> DataFrame:
    """For every hotel, the ``k`` others with the most clients in common, ties to the smaller id.

    Clients of up to ``large_client`` hotels are counted pair by pair. A larger client, such as an agency,
    would give a pair for every two of its hotels. Hotels with the same large clients form a group
    instead, whose common large clients are counted in blocks of groups. Of the hotels that share only large
    clients with a hotel, the first ``k`` by that count can alone be among its best, so no others are
    listed. The result is exact and doesn't depend on ``large_client``.

    Two hotels have at most as many large clients in common as either has. Pairs that this can't lift to the
    ``k``-th best count of a hotel are dropped before the large clients are looked at.
    """
    visits = stored(reservations.where(F.col("client_id").isNotNull() & F.col("hotel_id").isNotNull())
                    .select("client_id", "hotel_id").distinct(), "hotel-visits")
    large = stored(visits.groupBy("client_id").count().where(F.col("count") > large_client)
                   .select("client_id", F.monotonically_increasing_id().alias("number")), "large-clients")
    profiles = (visits.join(large, "client_id").groupBy("hotel_id")
                .agg(F.array_sort(F.collect_set("number")).alias("clients")))
    profiles = stored(profiles, "hotel-clients")
    pairs = stored(_promising_pairs(visits.join(large, "client_id", "left_anti"),
                                    profiles.select("hotel_id", F.size("clients").alias("large")), k), "promising-pairs")

    groups = stored(profiles.groupBy("clients").agg(F.min("hotel_id").alias("group")), "hotel-groups")
    member = profiles.join(groups, "clients").select("hotel_id", "group")
    a_group = member.select(F.col("hotel_id").alias("a"), F.col("group").alias("ga"))
    b_group = member.select(F.col("hotel_id").alias("b"), F.col("group").alias("gb"))
    pairs = pairs.join(a_group, "a", "left").join(b_group, "b", "left")
    wanted = pairs.where("ga IS NOT NULL AND gb IS NOT NULL").select(F.col("ga").alias("a"), F.col("gb").alias("b"))
    common = stored(largest_overlaps(groups.toDF("members", "id"), wanted, k + 1).toDF("ga", "gb", "many"), "group-overlaps")

    first = _best(b_group, "gb", ["b"], k + 1).drop("place")
    listed = _best(common.join(first, "gb"), "ga", [F.desc("many"), "b"], k + 1)
    through_large = (a_group.join(listed, "ga").where(F.col("a") != F.col("b"))
                     .select("a", "b", F.lit(0).cast("bigint").alias("few"), "many"))
    through_few = (pairs.join(common, ["ga", "gb"], "left")
                   .select("a", "b", "few", F.coalesce("many", F.lit(0)).alias("many")))
    shared = (through_few.unionByName(through_large).groupBy("a", "b")
              .agg((F.max("few") + F.max("many")).alias("shared_clients")))
    return (_best(shared, "a", [F.desc("shared_clients"), "b"], k)
            .select(F.col("a").alias("hotel_id"), "place", F.col("b").alias("other_hotel_id"), "shared_clients"))
