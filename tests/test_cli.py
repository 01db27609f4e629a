"""The command-line runner."""

from __future__ import annotations

import subprocess
import sys

from tessera.__main__ import job_names


def test_lists_every_table_job():
    names = job_names()
    assert "flights.carrier_delays" in names and "bookings.revenue_per_hotel" in names
    assert "streams.files_to_topic" not in names
    assert len(names) == len(set(names))


def test_runs_a_job_and_shows_rows(small):
    done = subprocess.run([sys.executable, "-m", "tessera", "payroll.total_headcount", small, "--master", "local[2]"],
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "total_employes" in done.stdout
