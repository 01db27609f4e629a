"""Rendering rows as delimited text, with nested bags written as ``{(a,b),(c,d)}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def field_text(value: Column, kind: DataType) -> Column:
    """Text of one field: a null is the empty string; a bag of tuples renders in array order;
    floating-point numbers are written in plain decimal notation."""
    if isinstance(kind, ArrayType):
        return bag_text(value, kind)
    if isinstance(kind, StructType):
        return _tuple_text(value, kind)
    if isinstance(kind, (DoubleType, FloatType)):
        return F.coalesce(plain_decimal(value), F.lit(""))
    return F.coalesce(value.cast("string"), F.lit(""))


def plain_decimal(value: Column) -> Column:
    """The shortest digits that read back as the same number, without an exponent and with at
    least one digit after the point: ``60000.0``, ``10000000.0``, ``0.0001``.

    Spark's text form of a double already holds the shortest digits; only its exponent form
    (``1.0E7``, ``1.0E-4``) is rewritten, by moving the point.
    """
    text = value.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(unsigned, r"\.", "")
    whole = F.instr(unsigned, ".") - 1 + exponent
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), whole - F.length(digits)), F.lit(".0"))
    middle = F.concat(F.substr(digits, F.lit(1), whole), F.lit("."), F.substr(digits, whole + 1))
    moved = F.when(whole <= 0, small).when(F.length(digits) <= whole, large).otherwise(middle)
    tidy = F.regexp_replace(F.regexp_replace(moved, r"0+\z", ""), r"\.\z", ".0")
    return F.when(text.contains("E") & ~text.contains("Infinity"), F.concat(sign, tidy)).otherwise(text)


def bag_text(value: Column, kind: ArrayType) -> Column:
    """``{`` + elements joined by commas + ``}``: an empty array is ``{}``, a null one empty text."""
    inner = F.array_join(F.transform(value, lambda e: field_text(e, kind.elementType)), ",")
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit("{"), inner, F.lit("}")))


def _tuple_text(value: Column, kind: StructType) -> Column:
    parts = [field_text(value[f.name], f.dataType) for f in kind.fields]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def delimited_line(columns: list[tuple[Column, DataType]], sep: str = ",") -> Column:
    """One text line per row: fields joined by ``sep``, nulls as empty fields, no quoting."""
    return F.concat_ws(sep, *[field_text(c, kind) for c, kind in columns])
