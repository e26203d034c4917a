"""Keep the newest image per key and merge batches into a keyed table.

Three merge policies:

``arrival`` (default)
    Identity is partition columns + key. Within a batch the image with the
    greatest (ordering, seq) wins; the batch row then replaces the stored row
    whatever its ordering value, whole row, nulls included. Nothing is deleted.
``event_time``
    Same identity; a stored row is replaced only by an image with a greater
    (ordering, seq). The result does not depend on batch boundaries.
``mirror``
    Identity is the key alone; the event with the greatest seq wins and a
    winning delete removes the row. Equals the source table.

All three are a single shuffle on the identity: ``row_number() = 1`` per key
plans a partial top-1 before the exchange, so a key with very many versions
is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.spec import TableSpec

POLICIES = ("arrival", "event_time", "mirror")


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order_by`` (put the winner first, e.g. ``desc``)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_images(images: DataFrame, spec: TableSpec, seq: str = "seq") -> DataFrame:
    """Precombine: per identity the image with the greatest (ordering, seq)."""
    return latest_per_key(images, spec.identity, [F.desc(spec.ordering), F.desc(seq)])


def current_rows(versions: DataFrame, spec: TableSpec, version: str = "batch_id") -> DataFrame:
    """The table as it stands: per identity the version with the greatest ``version``."""
    return latest_per_key(versions, spec.identity, [F.desc(version)])


def upsert(current: DataFrame, batch: DataFrame, spec: TableSpec, policy: str = "arrival", seq: str = "seq") -> DataFrame:
    """Merge usable images ``batch`` into ``current`` (both with the spec's columns and ``seq``)."""
    cols = [*spec.names, seq]
    current = current.select(*cols)
    batch = batch.select(*cols)
    if policy == "arrival":
        # Any batch image outranks the stored row; among batch images the
        # greatest (ordering, seq) wins. One window over the union: one shuffle.
        ranked = current.withColumn("_batch", F.lit(0)).unionByName(batch.withColumn("_batch", F.lit(1)))
        won = latest_per_key(ranked, spec.identity, [F.desc("_batch"), F.desc(spec.ordering), F.desc(seq)])
        return won.select(*cols)
    if policy == "event_time":
        return newest_images(current.unionByName(batch), spec, seq)
    raise ValueError(f"use mirror_merge for policy {policy!r}" if policy == "mirror" else f"unknown policy {policy!r}")


def mirror_merge(current: DataFrame, events: DataFrame, spec: TableSpec, seq: str = "seq") -> DataFrame:
    """Mirror policy: per key the newest event or stored row by ``seq`` (ties go to the batch event).

    ``current`` holds one row per key; ``events`` are batch images and
    deletes with the spec's columns, ``seq``, the topic ``partition`` and
    ``deleted``. A winning delete leaves no row; a winning image lands in the
    partition its own columns name.
    """
    cols = [*spec.names, seq]
    ev = events.select(*cols, "partition", F.col("deleted").alias("_del"), F.lit(1).alias("_src")).unionByName(
        current.select(*cols, F.lit(None).cast("int").alias("partition"), F.lit(False).alias("_del"), F.lit(0).alias("_src"))
    )
    won = latest_per_key(ev, [spec.key], [F.desc(seq), F.desc("_src"), F.desc("partition")])
    return won.where(~F.col("_del")).select(*cols)
