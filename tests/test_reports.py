"""The flight report script over a small delimited file."""

from __future__ import annotations

from tessera import schemas
from tessera.jobs import reports
from tessera.plans import flights
from tessera.sources import read_delimited
from tessera.workspace import fresh_path
from tests.compare import rows


def _line(**fields) -> tuple[str]:
    return (",".join(str(fields.get(c, "")) for c in schemas.FLIGHT_COLUMNS),)


def test_analyses_of_carriers_and_days_share_one_count(spark, monkeypatch):
    """Flights made up for the test: copies, no carrier, no delay, cancelled, no year, and a header line."""
    lines = [_line(year=2020 + n % 2, month=1 + n % 3, day_of_week=n % 4, carrier=["AA", "BB", ""][n % 3], dep_time=n * 40, origin=f"O{n % 5}",
                   dest=f"D{n % 7}", distance=n % 6 or "", arr_delay=["", 5, 15, 16, 90][n % 5], cancelled=int(n % 11 == 0)) for n in range(60)]
    lines += [*lines[:20], _line(carrier="AA", cancelled=0), _line(year=2022, carrier="AA"), (",".join(schemas.FLIGHT_COLUMNS),)]
    text, parsed, results = fresh_path(spark, "lines"), fresh_path(spark, "parsed"), {}
    spark.createDataFrame(lines, "line string").write.text(text)
    write = reports.write_reports
    monkeypatch.setattr(reports, "write_reports", lambda s, found, out: results.update(found) or write(s, found, out))
    counts = dict(rows(reports.flight_reports(spark, text, fresh_path(spark, "reports"), parsed)))
    valid = flights.valid_flights(read_delimited(spark, text, schemas.FLIGHTS))
    for name in reports.FLIGHT_REPORTS:
        want = getattr(flights, name)(valid)
        assert results[name].dtypes == want.dtypes and results[name].collect() == want.collect() and counts[name] == want.count()
    assert sum(any(parsed.rpartition("/")[2] in f for f in df.inputFiles()) for df in results.values()) == 7
