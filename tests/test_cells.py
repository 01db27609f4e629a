"""The wide-column cell table: upserts, versions and scans."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import cells
from tessera.jobs import ledger
from tests.compare import duck, rows

# Cell writes made up for the test: overwrites, a version tie, a repeat and an undeclared family.
WRITES = [
    ("99", "customer", "name", "Ann", 1), ("99", "sales", "amount", "$450.00", 1),
    ("102", "customer", "name", "Bob", 1), ("102", "sales", "product", "Lamps", 2),
    ("102", "sales", "amount", "$450.00", 1), ("102", "sales", "amount", "$9.00", 5),  # overwritten
    ("1020", "customer", "city", "Metz", 3), ("1020", "customer", "city", "Nancy", 3),  # tie on version
    ("1019", "sales", "product", "Sofa bed", 1), ("1019", "sales", "product", "Sofa bed", 1),  # sent twice
    ("1019", "notes", "memo", "SOFA", 1),  # undeclared family
    ("2", "sales", "product", "sofa", 4),
]


@pytest.fixture()
def table(spark):
    name = f"cells_{uuid.uuid4().hex[:8]}"
    cells.create_cell_table(spark, name, ["customer", "sales"])
    rejected = cells.put_cells(spark, name, spark.createDataFrame(WRITES, "row_key string, family string, "
                                                                  "qualifier string, value string, version bigint"))
    assert rows(rejected.select("family")) == [("notes",)]
    return name


def test_latest_version_wins_then_larger_value(spark, table):
    cur = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows(cells.current_cells(spark, table))}
    assert cur[("102", "sales", "amount")] == ("$9.00", 5)
    assert cur[("1020", "customer", "city")] == ("Nancy", 3)
    assert ("1019", "notes", "memo") not in cur
    assert len(cur) == 8


def test_applying_again_in_batches_changes_nothing(spark, table):
    before = sorted(rows(cells.current_cells(spark, table)))
    df = spark.createDataFrame(WRITES[::-1], "row_key string, family string, qualifier string, value string, "
                                             "version bigint")
    cells.put_cells(spark, table, df.limit(5))
    cells.put_cells(spark, table, df)
    assert sorted(rows(cells.current_cells(spark, table))) == before


def test_scans(spark, table):
    cur = cells.current_cells(spark, table)
    keys = lambda df: sorted({r[0] for r in rows(df)})
    assert keys(cells.scan_row_key(cur, ">", "102")) == ["1020", "2", "99"]
    assert keys(cells.scan_prefix(cur, "10")) == ["1019", "102", "1020"]
    assert keys(cells.scan_page(cur, 2)) == ["1019", "102"]
    assert keys(cells.scan_value_contains(cur, "Sofa")) == ["1019", "2"]
    assert keys(cells.scan_value_contains(cur, "$450")) == ["99"]
    assert keys(cells.scan_column_equals(cur, "sales", "amount", "$450.00")) == ["1019", "1020", "2", "99"]
    assert keys(cells.scan_column_equals(cur, "sales", "amount", "$450.00", drop_missing=True)) == ["99"]
    assert len(rows(cells.scan_family(cur, "customer"))) == 3
    assert len(rows(cells.scan_qualifier(cur, "amount"))) == 2
    assert rows(cells.get_cell(cur, "102", "sales", "product")) == [("102", "sales", "product", "Lamps", 2)]
    assert rows(cells.get_cell(cur, "102", "sales", "nothing")) == []
    assert keys(cells.get_row(cur, ["102", "99"])) == ["102", "99"]


LEDGER_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM ledger_puts WHERE family IN ('customer', 'sales') GROUP BY row_key, family, qualifier
"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ledger_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = sorted(tuple(r) for r in duck(folder).execute(LEDGER_SQL).fetchall())
    assert sorted(rows(ledger.ledger_upsert(spark, folder))) == want


def test_compaction_keeps_current_cells_and_families(spark, table):
    before = sorted(rows(cells.current_cells(spark, table)))
    assert spark.table(table).count() == 11
    target = f"{table}_compact"
    cells.compact_cells(spark, table, target)
    assert spark.table(target).count() == 8
    assert sorted(rows(cells.current_cells(spark, target))) == before
    assert cells.declared_families(spark, target) == ["customer", "sales"]
    assert spark.table(table).count() == 11


def test_history_lists_distinct_writes_newest_first(spark, table):
    got = [r[3:] for r in rows(cells.cell_history(spark.table(table))) if r[0] in ("102", "1020")]
    assert got == [("$9.00", 5, True), ("$450.00", 1, False), ("Nancy", 3, True), ("Metz", 3, False)]


def test_wide_rows_become_cell_writes(spark, table):
    wide = spark.createDataFrame([(77, "Zed", "Metz"), (78, None, "Brest")], "id int, name string, city string")
    cells.put_cells(spark, table, cells.cells_from_wide(wide, "id", "customer", 9))
    cur = {(r[0], r[2]): r[3] for r in rows(cells.current_cells(spark, table)) if r[0] in ("77", "78")}
    assert cur == {("77", "name"): "Zed", ("77", "city"): "Metz", ("78", "city"): "Brest"}


def test_files_hold_ranges_of_row_keys(spark, data_root):
    name = f"cells_{uuid.uuid4().hex[:8]}"
    cells.create_cell_table(spark, name, ["customer", "sales"])
    writes = spark.read.parquet(f"{data_root}/sf0.1/ledger_puts.parquet")
    cells.put_cells(spark, name, writes)
    spans = sorted(rows(spark.table(name).groupBy(F.input_file_name()).agg(F.min("row_key"), F.max("row_key")).drop("input_file_name()")))
    assert len(spans) > 1
    assert all(high <= low for (_, high), (low, _) in zip(spans, spans[1:]))


def test_a_row_is_a_map_of_its_current_cells(spark, table):
    got = {r["row_key"]: r["cells"] for r in cells.row_view(cells.current_cells(spark, table)).collect()}
    assert got["102"] == {"customer:name": "Bob", "sales:product": "Lamps", "sales:amount": "$9.00"}
    assert got["1020"] == {"customer:city": "Nancy"} and len(got) == 5
