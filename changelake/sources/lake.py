"""The lake table: Parquet partitioned by the spec's partition columns and, below them, by key range.

Writes replace whole folders (copy-on-write) through Spark's dynamic partition
overwrite; folders a write does not touch keep their files. The key ranges exist
in storage only: new reports get new keys and most updates concern recent ones, so a
batch rewrites the few ranges it falls into instead of every partition it names. Reads
use the declared schema, restore the declared column order and prune folders when a
filter on them is given.

Tables kept under the mirror policy also hold *marker rows* (``_deleted`` is
true): they record deletes and route moves, keep a partition that lost its
last live row from being left as it was, and stop an older event from
reviving a deleted key. Readers drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.sources.topic import path_exists
from changelake.spec import TableSpec

DELETED = "_deleted"
RANGE = "_range"


def stored_schema(spec: TableSpec, key_type: T.DataType | None = None, markers: bool = False) -> T.StructType:
    """The stored row: the spec's columns in wire types, then ``seq``; plus the marker flag if kept."""
    fields = []
    for f in spec.fields:
        t = key_type if (key_type is not None and f.name == spec.key) else f.wire_type
        fields.append(T.StructField(f.name, t))
    fields.append(T.StructField("seq", T.LongType()))
    if markers:
        fields.append(T.StructField(DELETED, T.BooleanType()))
    return T.StructType(fields)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    where: Column | None = None,
    keep_markers: bool = False,
) -> DataFrame:
    """Rows stored at ``path`` with the declared schema and column order.

    ``where`` should constrain partition columns or ``RANGE`` so that only matching
    folders are read. A missing table reads as empty.
    """
    if not path_exists(spark, path):
        df = empty_table(spark, schema)
    else:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField(RANGE, T.LongType())])).parquet(path)
        if where is not None:
            df = df.where(where)
    if DELETED in schema.fieldNames() and not keep_markers:
        df = df.where(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
        return df.select(*[n for n in schema.fieldNames() if n != DELETED])
    return df.select(*schema.fieldNames())


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], replace: str = "touched") -> None:
    """Write ``df`` under ``path`` split by ``partition_by``.

    ``replace="touched"`` replaces only the partitions present in ``df``;
    ``replace="all"`` replaces the whole table. The rebalance hint lets adaptive
    execution split a busy partition value over several tasks and pack small
    ones together, so one hot route does not become one huge task.
    """
    mode = {"touched": "dynamic", "all": "static"}[replace]
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def with_range(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the key range that each row is stored in, if the spec's tables have ranges."""
    if spec.keys_per_range is None:
        return rows
    return rows.withColumn(RANGE, F.floor(F.col(spec.key) / F.lit(spec.keys_per_range)).cast("bigint"))


def folder_columns(spec: TableSpec) -> list[str]:
    return [*spec.partition_by, *([RANGE] if spec.keys_per_range else [])]


def write_table(rows: DataFrame, path: str, spec: TableSpec, replace: str = "touched") -> None:
    """Write ``rows`` of a stored table in the spec's layout; see ``write_partitioned``."""
    write_partitioned(with_range(rows, spec), path, folder_columns(spec), replace)


def in_folders_of(rows: DataFrame, folder_columns: list[str] | tuple[str, ...]) -> Column:
    """Filter for the folders that ``rows`` fall into, for a stored table or any frame with the folder columns.

    One hash per folder goes through the driver into one SQL text, which stays quick for tens of
    thousands. Should two folders share a hash, one more passes.
    """
    folder = "xxhash64(" + ", ".join(f"cast(`{c}` as string), isnull(`{c}`)" for c in folder_columns) + ")"
    touched = [str(r[0]) for r in rows.select(F.expr(folder)).distinct().collect()]
    return F.expr(f"{folder} in ({', '.join(touched)})") if touched else F.lit(False)


def read_touched(spark: SparkSession, table: str, schema: T.StructType, rows: DataFrame, partition_by: list[str] | tuple[str, ...], keep_markers: bool = False) -> DataFrame:
    """Stored rows of exactly the folders that ``rows`` fall into, however many they are."""
    return read_table(spark, table, schema, where=in_folders_of(rows, partition_by), keep_markers=keep_markers)


def read_touched_table(spark: SparkSession, table: str, schema: T.StructType, rows: DataFrame, spec: TableSpec, keep_markers: bool = False) -> DataFrame:
    """``read_touched`` for a table in the spec's layout."""
    return read_touched(spark, table, schema, with_range(rows, spec), folder_columns(spec), keep_markers)
