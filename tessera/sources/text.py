"""Text inputs: lines, positional delimited fields and JSON with a declared nested schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType, StructType

# A field's surrounding white space is not part of its value.
_EDGE_SPACE = r"\A\s+|\s+\z"
# The only accepted spellings of a date and of a decimal number.
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, in column ``line``.

    Lines end at a line feed; one carriage return before it belongs to the ending and is
    dropped, so files written on either platform read the same. Empty lines are empty strings.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", "\r\\z", "").alias("line"))


def typed_field(text: Column, kind, trim: bool = False, null_tokens: tuple[str, ...] = ("",)) -> Column:
    """Parse one text field as ``kind``.

    A missing field, a null token or a value that is not a valid ``kind`` gives null. Dates must be
    ``yyyy-mm-dd`` and decimals use a dot. ``trim`` ignores white space around the field.
    """
    field = F.regexp_replace(text, _EDGE_SPACE, "") if trim else text
    present = ~field.isin(*null_tokens) if null_tokens else F.lit(True)
    if isinstance(kind, DateType):
        valid = field.rlike(_ISO_DATE)
    elif isinstance(kind, DecimalType):
        valid = field.rlike(_DECIMAL)
    elif isinstance(kind, IntegralType):
        valid = field.rlike(_INTEGER)
    elif isinstance(kind, StringType):
        return F.when(present, field)
    else:
        valid = F.lit(True)
    return F.when(present & valid, field).try_cast(kind)


def delimited_fields(text: Column, schema: StructType, sep: str = ",", trim: bool = False,
                     null_tokens: tuple[str, ...] = ("",)) -> list[Column]:
    """The fields of a text line split on every ``sep`` (no quoting), typed by position.

    Missing fields are null and fields past the schema are dropped.
    """
    parts = F.split(text, _regex_literal(sep), -1)
    return [typed_field(F.get(parts, i), f.dataType, trim, null_tokens).alias(f.name)
            for i, f in enumerate(schema.fields)]


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = ",", column: str = "line",
                    trim: bool = False, null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Each text line as a row of its ``delimited_fields``."""
    return lines.select(*delimited_fields(F.col(column), schema, sep, trim, null_tokens))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Read delimited text with a declared positional schema.

    An empty field is null. A header line gives a row whose typed fields are null, which
    callers drop by their own key test.
    """
    return parse_delimited(read_lines(spark, path), schema, sep, null_tokens=null_tokens)


def read_nested_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema; fields match by name, absent fields are null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
