"""Session defaults and the shared folders jobs write to."""

from __future__ import annotations

import os

from tessera.session import DEFAULTS
from tessera.workspace import fresh_database, fresh_path, is_file, path_exists, release, scratch_root


def test_session_defaults_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        assert spark.conf.get(key) == DEFAULTS[key]
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_scratch_lives_under_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert first != second and first.startswith(root)
    assert not path_exists(spark, first)


def test_paths_and_databases(spark, scratch):
    with open(f"{scratch}/f.txt", "w") as f:
        f.write("x")
    assert is_file(spark, f"{scratch}/f.txt") and not is_file(spark, scratch)
    assert path_exists(spark, scratch) and not path_exists(spark, f"{scratch}/nothing")
    name = fresh_database(spark, "ws")
    assert spark.catalog.databaseExists(name)
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first()["info_value"]
    assert scratch_root(spark).replace("file:", "") in location and os.path.basename(location).startswith("ws_")


def test_release_removes_only_what_jobs_created(spark, scratch, monkeypatch):
    monkeypatch.setattr("tessera.workspace._folders", [])
    monkeypatch.setattr("tessera.workspace._databases", [])
    folder, database = fresh_path(spark, "gone"), fresh_database(spark, "gone")
    spark.range(3).write.parquet(folder)
    spark.range(3).write.saveAsTable(f"{database}.t")
    spark.sql(f"CREATE DATABASE kept_{database}")
    beside = f"{scratch_root(spark)}/kept-{database}"
    spark.range(3).write.parquet(beside)
    release(spark)
    assert not path_exists(spark, folder) and not spark.catalog.databaseExists(database)
    assert path_exists(spark, beside) and path_exists(spark, scratch) and spark.catalog.databaseExists(f"kept_{database}")
