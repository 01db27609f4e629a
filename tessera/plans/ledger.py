"""Reports over the cells of the wide-column ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import cell_as_of, get_column, resolve_cells
from tessera.plans.bookings import MONEY_SUM
from tessera.sources.text import typed_field


def _cell(family: str, qualifier: str) -> Column:
    return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))


def sales_report(cells: DataFrame) -> DataFrame:
    """Sales and revenue per customer city and product, ignoring case and outer spaces.

    A row with any cell of family ``sales`` is one sale. Amounts are text like ``$1,600.25``; missing and
    unreadable ones add nothing to the revenue, which is null if there is none to add.
    """
    sales = (cells.groupBy("row_key")
             .agg(F.bool_or(F.col("family") == "sales").alias("sold"),
                  F.lower(F.trim(_cell("customer", "city"))).alias("city"),
                  F.lower(F.trim(_cell("sales", "product"))).alias("product"),
                  _cell("sales", "amount").alias("amount"))
             .where("sold"))
    amount = typed_field(F.regexp_replace("amount", "[$,]", ""), MONEY_SUM, trim=True)
    return (sales.groupBy("city", "product")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum(amount).cast(MONEY_SUM).alias("revenue")))


def sales_with_city(writes: DataFrame) -> DataFrame:
    """Each row's current sale amount, with the customer's city when the amount was written and now."""
    current = resolve_cells(writes)
    sales = get_column(current, "sales", "amount").select("row_key", F.col("value").alias("amount"), F.col("version").alias("written"))
    then = (cell_as_of(writes, "customer", "city", sales.withColumnRenamed("written", "at"))
            .select("row_key", F.col("value").alias("city_then")))
    now = get_column(current, "customer", "city").select("row_key", F.col("value").alias("city_now"))
    return (sales.join(then, "row_key", "left").join(now, "row_key", "left")
            .select("row_key", "amount", "written", "city_then", "city_now"))
