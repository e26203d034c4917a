"""Versioned lake history: time travel, incremental reads, intervals and retention.

The history holds one row per version written: the row's columns plus the
commit (``batch_id``) and the lake metadata columns. Identity is the
partition columns plus the key, as in the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.merge import current_rows
from changelake.spec import TableSpec


def as_of_commit(history: DataFrame, spec: TableSpec, commit: int) -> DataFrame:
    """The table as it stood after ``commit``: newest version per identity at or below it."""
    return current_rows(history.where(F.col("batch_id") <= commit), spec)


def changes_between(history: DataFrame, spec: TableSpec, begin: int, end: int) -> DataFrame:
    """Incremental read: per identity its newest version written by a commit in (begin, end]."""
    return current_rows(history.where((F.col("batch_id") > begin) & (F.col("batch_id") <= end)), spec)


def next_version(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Each version once, with ``next_batch_id`` and ``next_commit_time`` of the identity's following version, if any.

    Copies of a version are dropped in the same ordered pass. An identity has at most
    one version per commit, so its window stays small.
    """
    order = Window.partitionBy(*spec.identity).orderBy("batch_id")
    copy = F.coalesce(F.lag("batch_id").over(order) == F.col("batch_id"), F.lit(False))
    versions = history.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")
    return versions.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("batch_id", "commit_time")})


def version_intervals(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Validity interval of every version (type-2 history)."""
    v = next_version(history, spec)
    return v.select(
        spec.key,
        *spec.partition_by,
        "batch_id",
        F.col("commit_time").alias("valid_from"),
        "next_batch_id",
        F.col("next_commit_time").alias("valid_to"),
        F.col("next_batch_id").isNull().alias("is_current"),
    )


def change_feed(history: DataFrame, spec: TableSpec, deleted: str = "deleted") -> DataFrame:
    """What each commit of a mirrored table's history changed: ``batch_id``, the key, ``op``, ``before`` and ``after``.

    A key's image after a commit that wrote it is its newest version there that is no marker, or null. A move to
    another partition is one update; commits that leave the image as it was give no row. A key has
    one row per commit in its window, however many versions the commit wrote.
    """
    image, order = F.struct(*spec.names), F.struct("seq", *spec.partition_by)
    live = F.when(~F.coalesce(F.col(deleted), F.lit(False)), F.struct(order.alias("order"), image.alias("image")))
    states = history.groupBy("batch_id", F.col(spec.key)).agg(F.max(live).alias("_live")).withColumn("after", F.col("_live.image"))
    states = states.withColumn("before", F.lag("after").over(Window.partitionBy(spec.key).orderBy("batch_id")))
    op = F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d").otherwise("u")
    return states.where(~F.col("before").eqNullSafe(F.col("after"))).select("batch_id", spec.key, op.alias("op"), "before", "after")


def oldest_retained(history: DataFrame, commits: int) -> Column:
    """The ``commits``-th greatest commit id, or the smallest if there are fewer."""
    newest = history.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(commits)
    return F.lit(newest.agg(F.min("batch_id")).first()[0]).cast("bigint")


def retain_versions(history: DataFrame, spec: TableSpec, commits: int = 2) -> DataFrame:
    """Drop versions no retained commit can read; live versions are always kept.

    A version stays when it is live (no later version) or its next version was
    written after the oldest retained commit, so the table as of every
    retained commit is unchanged.
    """
    following, oldest = F.col("next_batch_id"), oldest_retained(history, commits)
    return next_version(history, spec).where(following.isNull() | (following > oldest)).select(*history.columns)


def compact_markers(history: DataFrame, spec: TableSpec, commits: int = 2, deleted: str = "deleted") -> DataFrame:
    """``retain_versions`` for a mirrored table: also drops the markers that no retained commit needs.

    A marker says that the key left the partition. Once it is as old as the oldest
    retained commit, the versions it hides are gone and so is its use.
    """
    marker = F.coalesce(F.col(deleted), F.lit(False)) & (F.col("batch_id") <= oldest_retained(history, commits))
    return retain_versions(history, spec, commits).where(~marker)


def stamp_versions(rows: DataFrame, spec: TableSpec, batch_id: int) -> DataFrame:
    """Lake metadata columns for the rows of one commit: batch id, record key and partition path."""
    part = spec.partition_by[0] if len(spec.partition_by) == 1 else None
    path = (
        F.col(part).cast("string")
        if part
        else F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in spec.partition_by])
    )
    return rows.withColumns(
        {"batch_id": F.lit(batch_id).cast("bigint"), "record_key": F.col(spec.key).cast("string"), "partition_path": path}
    )
