"""Bring a stored table in line with a snapshot, touching only the key ranges that differ.

Each side is reduced to one row per folder: a count and two order-free checksums of its rows.
Only the rows of folders whose summaries differ are shuffled, compared and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.capture import diff_to_changes
from changelake.session import written
from changelake.sources.lake import DELETED, RANGE, folder_columns, in_folders_of, read_table, stored_schema, with_range, write_table
from changelake.spec import TableSpec


def range_digests(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Number of rows and two checksums per folder of the spec's layout; ``hash_a`` and ``hash_b`` ignore the rows' order."""
    # equal keys of different integer types hash alike; nulls are skipped by the hash, so their places go in too
    values = [v for c in spec.names for v in (F.col(c).cast("bigint") if c == spec.key else F.col(c), F.col(c).isNull())]
    sums = F.bit_xor(F.xxhash64(*values)), F.bit_xor(F.xxhash64(F.lit(1), *values))
    folders = with_range(rows, spec).groupBy(*folder_columns(spec))
    return folders.agg(F.count(F.lit(1)).alias("rows"), *(s.alias(f"hash_{n}") for n, s in zip("ab", sums, strict=True)))


def differing_ranges(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Folders whose rows are not the same on both sides, and ``gone``: whether `new` has none there."""
    folders, sums = folder_columns(spec), ["rows", "hash_a", "hash_b"]
    sides = [range_digests(df, spec).select(*folders, F.struct(*sums).alias(side), F.lit(None).cast("struct<rows:bigint,hash_a:bigint,hash_b:bigint>").alias(other))
             for df, side, other in ((old, "before", "after"), (new, "after", "before"))]
    both = sides[0].unionByName(sides[1]).groupBy(*folders).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(*folders, F.col("after").isNull().alias("gone"))


def diff_by_ranges(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """``diff_to_changes``, in which rows of ranges that are equal on both sides are never shuffled."""
    if spec.keys_per_range is None:
        return diff_to_changes(old, new, spec)
    # all partitions of a range are compared, as a row may have moved between them
    differs = in_folders_of(differing_ranges(old, new, spec), [RANGE])
    return diff_to_changes(with_range(old, spec).where(differs), with_range(new, spec).where(differs), spec)


def synced_schema(spec: TableSpec) -> T.StructType:
    """Stored columns of a resynced table: the report, the commit that wrote it, and the marker flag."""
    report = [f for f in stored_schema(spec, key_type=T.LongType()) if f.name != "seq"]
    return T.StructType(report).add("commit_id", T.LongType()).add(DELETED, T.BooleanType())


def resync(spark: SparkSession, table: str, snapshot: DataFrame, spec: TableSpec, commit_id: int) -> None:
    """Make the table at `table` equal to `snapshot` (wire types); unchanged rows keep their commit.

    New content is complete before it replaces any. A run that dies in between has brought some
    folders in line; the next one finds only the rest different.
    """
    schema, folders = synced_schema(spec), folder_columns(spec)
    snapshot = snapshot.withColumn(spec.key, F.col(spec.key).cast("bigint"))
    stored = read_table(spark, table, schema)
    changed = written(differing_ranges(stored, snapshot, spec), "differing-ranges")
    differs = in_folders_of(changed, folders)
    before = read_table(spark, table, schema, where=differs)
    same = F.lit(True)
    for c in spec.names:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    new = with_range(snapshot, spec).where(differs).alias("n").join(before.alias("o"), (F.col(f"n.{spec.key}") == F.col(f"o.{spec.key}")) & same, "left")
    content = new.select(*(F.col(f"n.{c}").alias(c) for c in spec.names), F.coalesce("o.commit_id", F.lit(commit_id)).cast("bigint").alias("commit_id"), F.lit(False).alias(DELETED))
    # a folder that lost its last row keeps a marker, or it would not be replaced
    emptied = with_range(before, spec).join(changed.where("gone"), folders, "left_semi").dropDuplicates(folders)
    content = content.unionByName(emptied.select(*spec.names, F.lit(commit_id).cast("bigint").alias("commit_id"), F.lit(True).alias(DELETED)))
    write_table(written(content.select(*schema.fieldNames()), "resynced-ranges"), table, spec)
