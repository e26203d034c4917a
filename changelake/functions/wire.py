"""Conversion between a table's logical types and its change-envelope wire types.

Booleans travel as 0/1 and zoneless datetimes as epoch milliseconds. Both
directions use interval arithmetic on TIMESTAMP_NTZ values, so the session
time zone (and its daylight-saving gaps) never changes a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.spec import TableSpec

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 of a TIMESTAMP_NTZ, rounded down."""
    seconds = (ts - F.expr(_EPOCH)).cast("decimal(20,6)")
    return F.floor(seconds * 1000).cast("bigint")


def from_epoch_millis(ms: Column) -> Column:
    """TIMESTAMP_NTZ wall-clock value (read as UTC) of epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def flag_to_int(b: Column) -> Column:
    return F.when(b, F.lit(1)).when(~b, F.lit(0))


def int_to_flag(i: Column) -> Column:
    return F.when(i == 1, F.lit(True)).when(i == 0, F.lit(False))


def wire_column(spec: TableSpec, name: str, c: Column) -> Column:
    f = spec.field(name)
    if f.wire == "flag":
        return flag_to_int(c)
    if f.wire == "millis":
        return epoch_millis(c)
    return c


def logical_column(spec: TableSpec, name: str, c: Column) -> Column:
    f = spec.field(name)
    if f.wire == "flag":
        return int_to_flag(c)
    if f.wire == "millis":
        return from_epoch_millis(c)
    return c


def to_wire_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the spec's boolean and datetime columns with their wire forms."""
    return df.withColumns(
        {f.name: wire_column(spec, f.name, F.col(f.name)) for f in spec.fields if f.wire in ("flag", "millis")}
    )


def to_logical_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Inverse of ``to_wire_types``: 0/1 to booleans (anything else to null), millis to TIMESTAMP_NTZ."""
    return df.withColumns(
        {f.name: logical_column(spec, f.name, F.col(f.name)) for f in spec.fields if f.wire in ("flag", "millis")}
    )


def wire_image(spec: TableSpec, prefix: str = "") -> Column:
    """Struct of the spec's columns in wire types, built from logical columns."""
    return F.struct(
        *[wire_column(spec, f.name, F.col(prefix + f.name)).cast(f.wire_type).alias(f.name) for f in spec.fields]
    )
