"""Strict casts between staged strings and database column types."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from furrow.functions.cells import literal, number, quoted

_INTEGER = r"^[+-]?[0-9]+\z"
_TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TYPE_PATTERNS = {
    IntegralType: _INTEGER,
    TimestampNTZType: _TIMESTAMP,
    TimestampType: _TIMESTAMP,
    BooleanType: r"^[01]\z",
}


def strict_cast(name: str, target_type: DataType) -> Column:
    """Cast a string column to ``target_type``, returning null for invalid values.

    Spark's built-in casts are too lenient for loading: they parse ``yes`` as true and ``2024`` as
    a timestamp.
    """
    if isinstance(target_type, (DoubleType, FloatType)):
        return number(name).cast(target_type)
    value_sql = quoted(name)
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(target_type, type_class):
            value_sql = f"if({value_sql} RLIKE {literal(pattern)}, {value_sql}, NULL)"
    return F.expr(f"try_cast({value_sql} AS {target_type.simpleString()})")


def stringify(name: str, source_type: DataType) -> Column:
    """Format a typed column as a string for staging. Whole doubles have no ``.0`` or exponent."""
    value_sql = quoted(name)
    if isinstance(source_type, BooleanType):
        return F.expr(f"string(int({value_sql}))")
    if isinstance(source_type, FractionalType):
        integer_sql = (
            f"if({value_sql} % 1 = 0, try_cast({value_sql} AS decimal(38, 0)), NULL)"
        )
        return F.expr(f"coalesce(string({integer_sql}), string({value_sql}))")
    return F.expr(f"string({value_sql})")


def stringify_columns(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Convert ``columns`` (default: all columns) to strings."""
    string_exprs = {
        field.name: stringify(field.name, field.dataType)
        for field in df.schema
        if (columns is None or field.name in columns) and field.dataType != StringType()
    }
    return df.withColumns(string_exprs) if string_exprs else df


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'"
