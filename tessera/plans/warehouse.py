"""Loading the booking database from a raw export, and storing flights by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import RESERVATIONS
from tessera.sinks import load_table, table_row_counts, write_bucketed, write_partitioned
from tessera.sources.text import delimited_fields, parse_delimited

# Null spellings in the export, besides an empty field.
EXPORT_NULLS = ("", r"\N")


def _has_booking(line: Column) -> Column:
    """Whether an export line is neither blank after trimming nor a header."""
    first = F.regexp_replace(F.split(line, ",", 2)[0], r"\A\s+|\s+\z", "")
    return ~line.rlike(r"\A\s*\z") & (first != "reservation_id")


def parse_reservation_export(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed reservations from comma-separated export lines.

    Fields are split on every comma (no quoting), trimmed, and typed by position; a missing, empty,
    ``\\N`` or invalid field is null and fields past the sixth are dropped. Lines that are blank
    after trimming and header lines (first field ``reservation_id``) give no row.
    """
    body = lines.where(_has_booking(F.col(column)))
    return parse_delimited(body, RESERVATIONS, ",", column, trim=True, null_tokens=EXPORT_NULLS)


def booking_warehouse_load(spark: SparkSession, lines: DataFrame, guests: DataFrame, hotels: DataFrame,
                           database: str) -> DataFrame:
    """Load the booking database and report the row count of each table.

    Creates ``database`` if absent; replaces the staging table ``reservations_staged`` with the
    parsed export; writes ``reservations`` partitioned by check-in date (replacing only the dates present,
    null dates kept), hotels partitioned by city, and reservations in 4 buckets on client id;
    replaces the ``clients`` and ``hotels`` tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    db = database
    load_table(parse_reservation_export(lines), f"{db}.reservations_staged")
    staged = spark.table(f"{db}.reservations_staged")
    load_table(guests, f"{db}.clients")
    load_table(hotels, f"{db}.hotels")
    write_partitioned(staged, f"{db}.reservations", "date_debut")
    write_partitioned(spark.table(f"{db}.hotels"), f"{db}.hotels_partitioned", "ville")
    write_bucketed(staged, f"{db}.reservations_bucketed", "client_id", 4)
    return table_row_counts(spark, {name: f"{db}.{name}" for name in
                                    ["clients", "hotels", "reservations", "hotels_partitioned",
                                     "reservations_bucketed"]})


def check_reservation_export(lines: DataFrame) -> DataFrame:
    """Every export line with its typed fields, an outcome and its faults.

    ``outcome`` is ``skipped`` for blank and header lines; ``rejected`` if a field is null, the names of
    such fields being the faults; ``repeated`` if a line with a smaller id holds the same booking; else
    ``loaded``. The first line of each booking is found by grouping, so many copies of one booking reduce
    to one row in every task.
    """
    names = RESERVATIONS.names
    fields = delimited_fields(F.col("line"), RESERVATIONS, trim=True, null_tokens=EXPORT_NULLS)
    missing = F.filter(F.array(*[F.when(F.col(n).isNull(), n) for n in names]), lambda name: name.isNotNull())
    parsed = (lines.select("line_id", "file_name", "line", _has_booking(F.col("line")).alias("booking"), *fields)
              .withColumn("faults", F.when(F.col("booking"), missing).otherwise(F.array().cast("array<string>"))))
    complete = F.col("booking") & (F.size("faults") == 0)
    first = (parsed.where(complete).groupBy(*names).agg(F.min("line_id").alias("line_id"))
             .select("line_id", F.lit(True).alias("first")))
    outcome = (F.when(~F.col("booking"), "skipped").when(F.size("faults") > 0, "rejected")
               .when(F.col("first"), "loaded").otherwise("repeated"))
    return (parsed.join(first, "line_id", "left")
            .select("line_id", outcome.alias("outcome"), "faults", "file_name", "line", *names))


def _latest_bookings(lines: DataFrame) -> DataFrame:
    """The booking of the last line of each reservation id, as a struct of its other fields."""
    names = [n for n in RESERVATIONS.names if n != "reservation_id"]
    fields = delimited_fields(F.col("line"), RESERVATIONS, trim=True, null_tokens=EXPORT_NULLS)
    return (lines.where(_has_booking(F.col("line"))).select("line_id", *fields).where(F.col("reservation_id").isNotNull())
            .groupBy("reservation_id").agg(F.max(F.struct("line_id", F.struct(*names).alias("booking"))).alias("last"))
            .select("reservation_id", F.col("last.booking").alias("booking")))


def booking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The bookings added, changed and gone between two loads of the raw export.

    Of several lines with one reservation id the last counts; lines without a valid id are left out.
    ``changed_fields`` names the fields of a changed booking that differ, an emptied or filled one
    included. Lines written differently that hold the same values are no change.
    """
    names = [n for n in RESERVATIONS.names if n != "reservation_id"]
    both = (_latest_bookings(before).withColumnRenamed("booking", "before")
            .join(_latest_bookings(after).withColumnRenamed("booking", "after"), "reservation_id", "full"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "gone").otherwise("changed")
    differ = [F.when(~F.col(f"before.{n}").eqNullSafe(F.col(f"after.{n}")), n) for n in names]
    fields = F.when(F.col("change") == "changed", F.array_compact(F.array(*differ))).otherwise(F.array().cast("array<string>"))
    return (both.withColumn("change", change).withColumn("changed_fields", fields)
            .where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
            .select("reservation_id", "change", "changed_fields", "before", "after"))


def store_checked_bookings(checked: DataFrame, database: str) -> None:
    """Add the loaded bookings to ``bookings`` and the rejected lines to ``quarantine`` in ``database``.

    What a table already holds isn't added again, so a load can be repeated, also after it broke off.
    """
    spark = checked.sparkSession
    names = RESERVATIONS.names
    loaded = checked.where(F.col("outcome") == "loaded").select(*names)
    rejected = checked.where(F.col("outcome") == "rejected").select("line_id", "file_name", "line", "faults")
    for rows, table, key in [(loaded, f"{database}.bookings", names), (rejected, f"{database}.quarantine", ["line_id"])]:
        if spark.catalog.tableExists(table):
            rows.join(spark.table(table).select(*key), key, "left_anti").select(*rows.columns).write.insertInto(table)
        else:
            rows.write.format("parquet").saveAsTable(table)


def flights_partitioned_load(valid: DataFrame, table: str) -> DataFrame:
    """Store valid flights partitioned by year and month, replacing only the months loaded, and
    return the row count of every stored month."""
    write_partitioned(valid, table, ["year", "month"])
    stored = valid.sparkSession.table(table)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("flights")).orderBy("year", "month")


# Reference SQL (DuckDB, over view reservation_lines) for the parsed export.
_FIELD = "trim(split_part(line, ',', {i}), ' \t\r\n')"
RESERVATION_EXPORT_SQL = f"""
SELECT
  CASE WHEN regexp_full_match({_FIELD.format(i=1)}, '[+-]?[0-9]+') THEN TRY_CAST({_FIELD.format(i=1)} AS BIGINT) END AS reservation_id,
  CASE WHEN regexp_full_match({_FIELD.format(i=2)}, '[+-]?[0-9]+') THEN TRY_CAST({_FIELD.format(i=2)} AS BIGINT) END AS client_id,
  CASE WHEN regexp_full_match({_FIELD.format(i=3)}, '[+-]?[0-9]+') THEN TRY_CAST({_FIELD.format(i=3)} AS BIGINT) END AS hotel_id,
  CASE WHEN regexp_full_match({_FIELD.format(i=4)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_FIELD.format(i=4)} AS DATE) END AS date_debut,
  CASE WHEN regexp_full_match({_FIELD.format(i=5)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_FIELD.format(i=5)} AS DATE) END AS date_fin,
  CASE WHEN regexp_full_match({_FIELD.format(i=6)}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({_FIELD.format(i=6)} AS DECIMAL(10,2)) END AS prix_total
FROM reservation_lines
WHERE NOT regexp_full_match(line, '\\s*') AND {_FIELD.format(i=1)} <> 'reservation_id'
"""
BOOKING_WAREHOUSE_LOAD_SQL = f"""
SELECT 'clients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM guests
UNION ALL SELECT 'hotels', count(*) FROM hotels
UNION ALL SELECT 'reservations', count(*) FROM ({RESERVATION_EXPORT_SQL})
UNION ALL SELECT 'hotels_partitioned', count(*) FROM hotels
UNION ALL SELECT 'reservations_bucketed', count(*) FROM ({RESERVATION_EXPORT_SQL})
"""
FLIGHTS_PARTITIONED_LOAD_SQL = """
SELECT year, month, CAST(count(*) AS BIGINT) AS flights FROM flights
WHERE cancelled = 0 AND year IS NOT NULL GROUP BY year, month
"""
