"""Wide-column ledger jobs: build the cell table from the ledger_puts writes, then read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cells
from tessera.plans.ledger import sales_report, sales_with_city
from tessera.sources import read_table
from tessera.workspace import fresh_database

# Families the ledger declares.
LEDGER_FAMILIES = ["customer", "sales"]


def load_ledger(spark: SparkSession, folder: str) -> str:
    """Create a fresh ledger table, apply every write of ``ledger_puts`` and return the table's name."""
    table = f"{fresh_database(spark, 'ledger')}.ledger"
    cells.create_cell_table(spark, table, LEDGER_FAMILIES)
    cells.put_cells(spark, table, read_table(spark, folder, "ledger_puts"))
    return table


def build_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The current cells of a fresh ledger."""
    return cells.current_cells(spark, load_ledger(spark, folder))


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return build_ledger(spark, folder)


def put_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every write of ``ledger_puts`` twice to a fresh ledger; the cells equal one application."""
    table = f"{fresh_database(spark, 'ledger')}.ledger"
    cells.create_cell_table(spark, table, LEDGER_FAMILIES)
    writes = read_table(spark, folder, "ledger_puts")
    cells.put_cells(spark, table, writes)
    cells.put_cells(spark, table, writes)
    return cells.current_cells(spark, table)


def cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version of the ledger cells that were overwritten, newest first."""
    return cells.cell_history(spark.table(load_ledger(spark, folder)))


def cell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row as one map of its current cells."""
    return cells.row_view(build_ledger(spark, folder))


def get_row(spark: SparkSession, folder: str) -> DataFrame:
    return cells.get_row(build_ledger(spark, folder), ["102", "99"])


def get_cell(spark: SparkSession, folder: str) -> DataFrame:
    return cells.get_cell(build_ledger(spark, folder), "102", "sales", "product")


def scan_row_key(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_row_key(build_ledger(spark, folder), ">", "102")


def scan_family(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_family(build_ledger(spark, folder), "customer")


def scan_qualifier(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_qualifier(build_ledger(spark, folder), "amount")


def scan_value_contains(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_value_contains(build_ledger(spark, folder), "Sofa")


def scan_column_equals(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_column_equals(build_ledger(spark, folder), "sales", "amount", "$450.00")


def scan_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_prefix(build_ledger(spark, folder), "10")


def scan_page(spark: SparkSession, folder: str) -> DataFrame:
    return cells.scan_page(build_ledger(spark, folder), 2)


def ledger_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per customer city and product, from the ledger's current cells."""
    return sales_report(build_ledger(spark, folder))


def ledger_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale amount with the customer's city when it was written and now."""
    return sales_with_city(spark.table(load_ledger(spark, folder)))


# Reference SQL (DuckDB, over view ledger_puts) for the current cells and the scans.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM ledger_puts WHERE family IN ('customer', 'sales') GROUP BY row_key, family, qualifier
"""
GET_ROW_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE row_key IN ('102', '99')"
GET_CELL_SQL = (f"SELECT * FROM ({CURRENT_CELLS_SQL}) "
                "WHERE row_key = '102' AND family = 'sales' AND qualifier = 'product'")
SCAN_ROW_KEY_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE row_key > '102'"
SCAN_FAMILY_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE family = 'customer'"
SCAN_QUALIFIER_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE qualifier = 'amount'"
SCAN_VALUE_CONTAINS_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE contains(lower(value), 'sofa')"
SCAN_COLUMN_EQUALS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE row_key NOT IN (SELECT row_key FROM c WHERE family = 'sales' AND qualifier = 'amount'
                                      AND value <> '$450.00')
"""
SCAN_PREFIX_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE starts_with(row_key, '10')"
SCAN_PAGE_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE row_key IN (SELECT DISTINCT row_key FROM c ORDER BY row_key LIMIT 2)
"""
CELL_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT row_key, family, qualifier, value, version FROM ledger_puts
           WHERE family IN ('customer', 'sales')),
c AS (SELECT row_key, family, qualifier, max(version) AS cur_version,
             arg_max(value, (version, value)) AS cur_value FROM w
      GROUP BY row_key, family, qualifier HAVING count(*) > 1)
SELECT w.row_key, w.family, w.qualifier, w.value, w.version,
       (c.cur_version = w.version AND c.cur_value = w.value) AS current
FROM w JOIN c USING (row_key, family, qualifier)
"""
