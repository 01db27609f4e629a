"""A wide-column cell table: row key -> family -> qualifier -> value, with versions.

The table is stored as a catalog table of cell writes ``(row_key, family, qualifier, value,
version)``, appended to by every put and resolved on read: the current cell is the write with the
largest version, and among writes of one version the larger value in binary text order. Resolution
is a ``max(struct(version, value))`` per cell, so applying writes again, in any order or in
batches, gives the same cells, and new qualifiers need no schema change. The declared families
live in the table properties; writes to other families are rejected.

Every put is spread over its files by ranges of row keys and sorted within them, so key lookups and
prefix or range scans open few files and skip row groups by their min/max statistics. Filters on the row key are pushed below the resolution, since
the row key is a grouping key. Resolution shuffles by (row_key, family, qualifier) with a map-side
max, so a row with many writes spreads over its cells rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import CELLS

FAMILIES_PROPERTY = "cell.families"
CELL_KEY = ["row_key", "family", "qualifier"]


def create_cell_table(spark: SparkSession, table: str, families: list[str], replace: bool = False) -> None:
    """Create the cell table with its declared families, unless it exists (or ``replace`` it)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    declared = ",".join(families)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (row_key STRING, family STRING, qualifier STRING, "
              f"value STRING, version BIGINT) USING parquet "
              f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{declared}')")


def declared_families(spark: SparkSession, table: str) -> list[str]:
    """The families the table accepts."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return [f for f in props.get(FAMILIES_PROPERTY, "").split(",") if f]


def cells_from_wide(rows: DataFrame, row_key: str, family: str, version: Column | int,
                    qualifiers: list[str] | None = None) -> DataFrame:
    """Cell writes from wide rows: one write per (row, qualifier column) with a non-null value.

    ``qualifiers`` are the columns to write (all but ``row_key`` by default); each becomes a
    qualifier of ``family``, with its value as text, written at ``version``.
    """
    columns = qualifiers or [c for c in rows.columns if c != row_key]
    text = rows.select(F.col(row_key).cast("string").alias("row_key"),
                       *[F.col(c).cast("string").alias(c) for c in columns])
    long = text.unpivot(["row_key"], columns, "qualifier", "value").where(F.col("value").isNotNull())
    stamp = version if isinstance(version, Column) else F.lit(version)
    return long.select("row_key", F.lit(family).alias("family"), "qualifier", "value",
                       stamp.cast("bigint").alias("version"))


def _by_row_key(cells: DataFrame) -> DataFrame:
    """Cells in ranges of row keys; a row with very many cells or versions spreads over several ranges."""
    order = [*CELL_KEY, "version"]
    return cells.repartitionByRange(*order).sortWithinPartitions(*order)


def put_cells(spark: SparkSession, table: str, writes: DataFrame) -> DataFrame:
    """Append the writes to declared families and return the rejected ones (lazily).

    Identical repeated writes are kept in the log; resolution counts them once.
    """
    families = declared_families(spark, table)
    cells = writes.select(*[F.col(f.name).cast(f.dataType) for f in CELLS.fields])
    accepted = cells.where(F.col("family").isin(*families))
    _by_row_key(accepted).write.insertInto(table)
    return cells.where(~F.col("family").isin(*families) | F.col("family").isNull())


def compact_cells(spark: SparkSession, table: str, target: str) -> None:
    """Write only the current cells of ``table`` into the new table ``target``, with the same
    declared families, leaving overwritten and repeated writes behind.

    Reads of ``target`` give the same cells as reads of ``table``, from one write per cell. The
    source table is left as it is; pointing readers at the compacted table is the caller's step.
    """
    if spark.catalog.tableExists(target):
        raise ValueError(f"{target} already exists")
    create_cell_table(spark, target, declared_families(spark, table))
    _by_row_key(current_cells(spark, table)).write.insertInto(target)


def current_cells(spark: SparkSession, table: str) -> DataFrame:
    """The current cell for every (row_key, family, qualifier)."""
    return resolve_cells(spark.table(table))


def cell_history(writes: DataFrame, only_overwritten: bool = True) -> DataFrame:
    """Every distinct stored write of each cell, newest version first (value order breaks ties),
    with ``current`` marking the write reads return. With ``only_overwritten`` only cells holding
    more than one distinct write are listed. Counting versions per cell is a map-side aggregate, so
    a cell with many writes does not gather them in one task before the filter."""
    distinct = writes.select(*CELL_KEY, "value", "version").distinct()
    latest = distinct.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("cur"),
                                             F.count(F.lit(1)).alias("writes"))
    if only_overwritten:
        latest = latest.where(F.col("writes") > 1)
    joined = distinct.join(latest, CELL_KEY)
    is_current = (F.col("cur.version") == F.col("version")) & (F.col("cur.value") == F.col("value"))
    return (joined.select(*CELL_KEY, "value", "version", is_current.alias("current"))
            .orderBy(*CELL_KEY, F.desc("version"), F.desc("value")))


def resolve_cells(writes: DataFrame) -> DataFrame:
    """Latest version per cell; on a version tie the larger value wins."""
    latest = F.max(F.struct("version", "value")).alias("cur")
    return (writes.groupBy(*CELL_KEY).agg(latest)
            .select(*CELL_KEY, F.col("cur.value").alias("value"), F.col("cur.version").alias("version")))


def cell_as_of(writes: DataFrame, family: str, qualifier: str, moments: DataFrame) -> DataFrame:
    """The value that one cell of each row had at a version: ``row_key, at, value``.

    ``moments`` has ``row_key`` and ``at``. The latest write up to that version counts, one at the very
    version included; among several of one version the larger value. Moments before the first write are
    left out. Writes are reduced within each task before they meet in one place.
    """
    own = writes.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "value", "version")
    return (own.join(moments.select("row_key", "at"), "row_key").where(F.col("version") <= F.col("at"))
            .groupBy("row_key", "at").agg(F.max(F.struct("version", "value")).alias("cur"))
            .select("row_key", "at", F.col("cur.value").alias("value")))


def get_row(cells: DataFrame, keys: list[str]) -> DataFrame:
    """All current cells of the given row keys."""
    return cells.where(F.col("row_key").isin(*keys))


def row_view(cells: DataFrame) -> DataFrame:
    """One row per row key with its current cells as a map ``family:qualifier -> value``.

    Each row's map holds only that row's cells, so the group collected per key is one row's
    width, never a table-sized group.
    """
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("column"), F.col("value"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("cells"))


def get_cell(cells: DataFrame, row_key: str, family: str, qualifier: str) -> DataFrame:
    """The one current cell at (row_key, family, qualifier), or no row."""
    return cells.where((F.col("row_key") == row_key) & (F.col("family") == family)
                       & (F.col("qualifier") == qualifier))


def get_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """The current cell of every row at (family, qualifier), where there is one."""
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


_COMPARE = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "=": "__eq__", "!=": "__ne__"}


def scan_row_key(cells: DataFrame, op: str, key: str) -> DataFrame:
    """Whole rows whose key compares true against ``key``, byte by byte (binary text order)."""
    return cells.where(getattr(F.col("row_key"), _COMPARE[op])(F.lit(key)))


def scan_family(cells: DataFrame, family: str) -> DataFrame:
    """Only the cells of one family."""
    return cells.where(F.col("family") == family)


def scan_qualifier(cells: DataFrame, qualifier: str) -> DataFrame:
    """Only cells with one qualifier, in any family."""
    return cells.where(F.col("qualifier") == qualifier)


def scan_value_contains(cells: DataFrame, text: str) -> DataFrame:
    """Cells whose current value contains ``text``, case ignored."""
    return cells.where(F.lower("value").contains(text.lower()))


def scan_column_equals(cells: DataFrame, family: str, qualifier: str, value: str,
                       drop_missing: bool = False) -> DataFrame:
    """Whole rows whose current (family, qualifier) cell equals ``value``, plus rows lacking the
    cell unless ``drop_missing``. Rows whose current cell differs are excluded."""
    column = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    if drop_missing:
        hits = cells.where(column & (F.col("value") == value)).select("row_key")
        return cells.join(hits, "row_key", "left_semi")
    misses = cells.where(column & ~(F.col("value") == value)).select("row_key")
    return cells.join(misses, "row_key", "left_anti")


def scan_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Whole rows whose key starts with ``prefix``."""
    return cells.where(F.col("row_key").startswith(prefix))


def scan_page(cells: DataFrame, n: int) -> DataFrame:
    """All cells of the first ``n`` rows in key order.

    The n smallest keys are found by a top-n (each task keeps only n keys). Spark broadcasts them to
    pick the cells while they are few, and joins by a shuffle beyond that.
    """
    first = cells.select("row_key").distinct().orderBy("row_key").limit(n)
    return cells.join(first, "row_key", "left_semi")
