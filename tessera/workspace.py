"""Where jobs put the folders and tables they create.

Jobs that write (report folders, topics, stream checkpoints, catalog tables) write under the
shared folder named by ``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. The setting is read from the session. Only a local session without it gets a private
folder, since there every task runs on this machine.

What jobs create stays until ``release`` removes it, so that their results can be read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Folders and databases named by this process, and by nothing else.
_folders: list[str] = []
_databases: list[str] = []


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A path under the scratch root that nothing has used yet."""
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    _folders.append(path)
    return path


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder, with the writer's ``options``, and read back.

    A lost executor then costs a re-read, not a recomputation.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty database stored under the scratch root and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{scratch_root(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    _databases.append(name)
    return name


def release(spark: SparkSession) -> None:
    """Remove the databases and folders that jobs of this process created, and nothing else.

    Call it when their results have been read or written elsewhere: DataFrames that still read from
    these places fail afterwards.
    """
    while _databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_databases.pop()} CASCADE")
    jvm = spark.sparkContext._jvm
    while _folders:
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    origin, place = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = origin.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(place) or not fs.rename(origin, place):
        raise FileExistsError(f"can't move {source} to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
