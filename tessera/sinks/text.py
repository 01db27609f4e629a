"""Text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import delimited_line


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; fails when ``path`` exists, leaving it as it was."""
    lines.select(F.col(column).alias("value")).write.mode("error").text(path)


def delimited(df: DataFrame, sep: str = ",") -> DataFrame:
    """The rows of ``df`` as delimited text lines (column ``line``).

    Fields are joined by ``sep`` with no quoting and no trimming; a null is an empty field, so
    every line has the same number of separators. Arrays of structs render as bags
    ``{(a,b),(c,d)}`` in array order. Numbers use Spark's text form (``60000.0`` for a double).
    """
    fields = [(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(delimited_line(fields, sep).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with no header; fails when ``path`` exists."""
    write_lines(delimited(df, sep), path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` only when nothing is there; otherwise do nothing, without error."""
    df.write.mode("ignore").format(fmt).save(path)
