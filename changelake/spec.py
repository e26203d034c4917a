"""Table specifications.

A ``TableSpec`` describes one captured source table: its columns with their
logical (source) types and wire (change envelope) types, its record key, the
columns that partition the lake table, the ordering column used to pick the
newest image, and the rules the source enforces on inserts. Every operator
takes a spec, so no operator hard-codes the bus report columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Wire kinds: how a column travels inside a JSON change envelope.
#   int     JSON integer within INT range
#   bigint  JSON integer within BIGINT range
#   double  any JSON number
#   string  JSON string
#   flag    0/1 (or true/false) standing for a boolean
#   millis  JSON integer, epoch milliseconds of a zoneless datetime
WIRE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "flag": T.IntegerType(),
    "millis": T.LongType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    wire: str
    logical: T.DataType
    required: bool = False
    max_length: int | None = None
    # A value of another type counts as null instead of spoiling the whole image.
    lenient: bool = False

    @property
    def wire_type(self) -> T.DataType:
        return WIRE_TYPES[self.wire]


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[Field, ...]
    key: str
    partition_by: tuple[str, ...]
    ordering: str
    # Stored tables are split below their partition columns by ranges of this many (integer)
    # keys, so that a merge rewrites one range and not a whole partition. Aim at files of
    # a few hundred megabytes. None: no such level.
    keys_per_range: int | None = None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def identity(self) -> list[str]:
        """Columns that identify a stored row: partition columns plus the key."""
        return [*self.partition_by, self.key]

    def with_field(self, field: Field) -> TableSpec:
        """The spec after the source gained a column. Rows stored before read as null in it; their files stay."""
        return replace(self, fields=(*self.fields, field))

    def wire_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.wire_type) for f in self.fields])

    def logical_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.logical) for f in self.fields])

    def wire_ddl(self) -> str:
        return self.wire_schema().simpleString()


# The bus position report table: 12 columns, keyed by the generated record_id,
# partitioned by route, newest image chosen by event_time.
BUS_REPORTS = TableSpec(
    name="bus_status",
    fields=(
        Field("record_id", "int", T.LongType(), required=True),
        Field("id", "int", T.IntegerType(), required=True),
        Field("routeId", "int", T.IntegerType(), required=True),
        Field("directionId", "string", T.StringType(), max_length=40),
        Field("predictable", "flag", T.BooleanType()),
        Field("secsSinceReport", "int", T.IntegerType(), required=True),
        Field("kph", "int", T.IntegerType(), required=True),
        Field("heading", "int", T.IntegerType()),
        Field("lat", "double", T.DoubleType(), required=True),
        Field("lon", "double", T.DoubleType(), required=True),
        Field("leadingVehicleId", "int", T.IntegerType()),
        Field("event_time", "millis", T.TimestampNTZType()),
    ),
    key="record_id",
    partition_by=("routeId",),
    ordering="event_time",
    keys_per_range=50_000_000,
)
