"""Per-micro-batch merge of change records into the partitioned lake table.

``LakeSink`` is the ``foreachBatch`` function of the upsert streams. For each
micro-batch it:

1. parses and classifies the records (one JSON parse per record);
2. writes rejected records with their reason to the rejects folder, replacing
   that batch's earlier output so a replay adds nothing;
3. computes the new content of every folder (partition and key range) the batch
   touches, which is the merge of the folder's stored rows with the batch, and writes it
   to a *stage* under the checkpoint, then notes the batch id beside it;
4. publishes the stage into the table with dynamic partition overwrite, so
   folders the batch does not touch keep their files.

If the query dies after step 3, Spark delivers the same batch id again on
restart; the sink finds the finished stage and publishes it again instead of
recomputing from a half-published table. Errors are never swallowed: a failed
write fails the batch, Spark does not commit its offsets, and it is replayed.
Two stage slots alternate (batch id modulo 2): a batch only starts after the
previous one committed, so the slot it overwrites always holds a stage that is
no longer needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.envelope import mirror_events, parse_changes, usable_images
from changelake.operators.history import stamp_versions
from changelake.operators.merge import latest_per_key, upsert
from changelake.sources.lake import DELETED, RANGE, read_table, read_touched_table, stored_schema, with_range, write_partitioned, write_table
from changelake.sources.topic import dedupe_copies, path_exists, spread
from changelake.spec import TableSpec


REJECTS = "topic string, partition int, offset bigint, timestamp timestamp, reason string, key binary, value_text string, batch_id bigint"


def write_rejects(parsed: DataFrame, path: str, batch_id: int) -> None:
    """Write the batch's records that cannot be merged, with their reason and key, in place of its earlier ones."""
    rejected = parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason", "key", "value_text")
    write_partitioned(dedupe_copies(rejected).withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"], replace="touched")


@dataclass
class LakeSink:
    """foreachBatch function merging one topic's records into one lake table."""

    table: str
    spec: TableSpec
    stage: str
    policy: str = "arrival"
    rejects: str | None = None
    on_published: Callable[[int], None] | None = None
    spread_small: bool = False

    @property
    def schema(self) -> T.StructType:
        return stored_schema(self.spec, markers=self.policy == "mirror")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self.is_staged(spark, batch_id):
            self._stage(spark, batch, batch_id)
        self.publish(spark, batch_id)

    def _slot(self, batch_id: int) -> str:
        return f"{self.stage}/slot={batch_id % 2}"

    def is_staged(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the batch's new content is complete in its stage."""
        note = f"{self._slot(batch_id)}/batch"
        if not path_exists(spark, note):
            return False
        rows = spark.read.schema("batch_id bigint").json(note).collect()
        return bool(rows) and rows[0]["batch_id"] == batch_id

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        """Put the batch's staged content into the table; doing so again changes nothing."""
        write_table(spark.read.schema(self.schema).parquet(f"{self._slot(batch_id)}/rows"), self.table, self.spec)
        if self.on_published is not None:
            self.on_published(batch_id)

    def _stage(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_changes(spread(batch) if self.spread_small else batch, self.spec)
        narrow = parsed.select(
            "topic", "partition", "offset", "timestamp", "reason", "before", "after",
            F.when(F.col("reason").isNotNull(), F.col("key")).alias("key"),
            F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value_text"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.rejects:
                write_rejects(narrow, self.rejects, batch_id)
            self.stage_rows(spark, mirror_events(narrow, self.spec) if self.policy == "mirror" else usable_images(narrow, self.spec), batch_id)
        finally:
            narrow.unpersist()

    def stage_rows(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Stage the merge of the batch's usable images (mirror policy: events) with the table."""
        self._write_content(spark, rows, f"{self._slot(batch_id)}/rows")
        self._note_batch(spark, batch_id, batch_id)

    def _note_batch(self, spark: SparkSession, slot: int, batch_id: int) -> None:
        spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("overwrite").json(f"{self._slot(slot)}/batch")

    def _write_content(self, spark: SparkSession, rows: DataFrame, path: str) -> None:
        """Write the new content of every folder that `rows` touch."""
        if self.policy != "mirror":
            # upsert precombines the batch itself under either policy.
            merged = upsert(read_touched_table(spark, self.table, self.schema, rows, self.spec), rows, self.spec, self.policy)
            merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
            return
        near = self._in_ranges_of(rows)
        changed = self._changed_keys(spark, rows, near).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._mirror_content(spark, changed, near).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        finally:
            changed.unpersist()

    def is_loaded(self, spark: SparkSession, tag: str) -> bool:
        return self._load_state(spark, f"{self.stage}/load-{tag}") == "published"

    def load(self, spark: SparkSession, images: DataFrame, tag: str) -> None:
        """Merge rows from outside the topic (e.g. an initial snapshot) under the sink's policy.

        ``images`` has the spec's wire columns, ``seq`` and ``partition``; under the mirror
        policy it may hold deletes, marked by ``deleted``. The
        merge is staged under ``tag`` and published like a micro-batch;
        loading the same rows again changes nothing. A load that died while it
        published is published again from its stage, never merged again from a
        half-replaced table.
        """
        stage = f"{self.stage}/load-{tag}"
        if self._load_state(spark, stage) != "staged":
            self._stage_load(spark, images, stage)
        # A micro-batch that is delivered again must be merged anew: its stage lacks these rows.
        for slot in (0, 1):
            self._note_batch(spark, slot, -1)
        write_table(spark.read.schema(self.schema).parquet(f"{stage}/rows"), self.table, self.spec)
        if self.on_published is not None:
            self.on_published(-1)
        self._note_load(spark, stage, "published")

    @staticmethod
    def _load_state(spark: SparkSession, stage: str) -> str | None:
        if not path_exists(spark, f"{stage}/state"):
            return None
        rows = spark.read.schema("state string").json(f"{stage}/state").collect()
        return rows[0]["state"] if rows else None

    @staticmethod
    def _note_load(spark: SparkSession, stage: str, state: str) -> None:
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").json(f"{stage}/state")

    def _stage_load(self, spark: SparkSession, images: DataFrame, stage: str) -> None:
        if self.policy == "mirror" and "deleted" not in images.columns:
            images = images.withColumn("deleted", F.lit(False))
        self._write_content(spark, images, f"{stage}/rows")
        self._note_load(spark, stage, "staged")

    def _in_ranges_of(self, rows: DataFrame) -> Column | None:
        """Filter for the stored key ranges that `rows` fall into, in any partition."""
        if self.spec.keys_per_range is None:
            return None
        ranges = with_range(rows.select(self.spec.key), self.spec).select(RANGE).distinct()
        return F.col(RANGE).isin([r[0] for r in ranges.collect()])

    def _stored_keys(self, spark: SparkSession, keys: DataFrame, near: Column | None) -> DataFrame:
        """Key, partition, seq and marker flag of the stored rows of `keys`."""
        stored = read_table(spark, self.table, self.schema, where=near, keep_markers=True)
        return stored.select(self.spec.key, *self.spec.partition_by, "seq", DELETED).join(keys.select(self.spec.key), self.spec.key, "left_semi")

    def _changed_keys(self, spark: SparkSession, events: DataFrame, near: Column | None) -> DataFrame:
        """Each key's newest event, where no stored row is newer."""
        key = self.spec.key
        events = events.select(*self.spec.names, "seq", "partition", F.col("deleted").alias(DELETED))
        won = latest_per_key(events, [key], [F.desc("seq"), F.desc("partition")]).drop("partition")
        stored_seq = self._stored_keys(spark, won, near).groupBy(key).agg(F.max("seq").alias("_stored_seq"))
        newer = F.col("_stored_seq").isNull() | (F.col("seq") >= F.col("_stored_seq"))
        return won.join(stored_seq, key, "left").where(newer).drop("_stored_seq")

    def _mirror_content(self, spark: SparkSession, changed: DataFrame, near: Column | None) -> DataFrame:
        spec, key = self.spec, self.spec.key
        parts = list(spec.partition_by)
        # Rows of changed keys left behind in other partitions become markers.
        same_partition = F.lit(True)
        for c in parts:
            same_partition = same_partition & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        moved = (
            # A marker of an earlier move needs no new one, or its partition would be rewritten for ever.
            self._stored_keys(spark, changed, near).where(~F.coalesce(F.col(DELETED), F.lit(False))).join(
                changed.select(key, *[F.col(c).alias(f"_new_{c}") for c in parts], F.col("seq").alias("_new_seq")), key
            )
            .where(~same_partition)
            .select(key, *parts, F.col("_new_seq").alias("seq"))
            .dropDuplicates([key, *parts])
        )
        markers = moved.select(
            *[F.col(f.name) if f.name in (key, *parts) else F.lit(None).cast(f.wire_type).alias(f.name) for f in spec.fields],
            "seq",
            F.lit(True).alias(DELETED),
        )
        new_rows = changed.select(
            *[
                F.col(f.name) if f.name in (key, *parts) else F.when(~F.col(DELETED), F.col(f.name)).alias(f.name)
                for f in spec.fields
            ],
            "seq",
            DELETED,
        ).unionByName(markers)
        kept = read_touched_table(spark, self.table, self.schema, new_rows, spec, keep_markers=True).join(
            changed.select(key), key, "left_anti"
        )
        return kept.unionByName(new_rows)


def stamp_batch(images: DataFrame, spec: TableSpec, batch_id: int) -> DataFrame:
    """History columns for the rows one commit writes: batch id, record key and partition path as text."""
    return stamp_versions(images, spec, batch_id)


@dataclass
class HistorySink:
    """foreachBatch function appending every usable image to a history table once.

    Each batch's rows go to their own ``batch_id`` partition, written with
    partition replacement, so replaying a batch rewrites it instead of adding
    a second copy. Copies of records that an earlier batch delivered are left
    out; to find them only the stored positions within the batch's offset range are read.
    """

    table: str
    spec: TableSpec
    spread_small: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch) if self.spread_small else batch
        images = usable_images(parse_changes(batch, self.spec), self.spec, keep=("topic", "partition", "offset"))
        images = dedupe_copies(images).drop("offset").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            low, high = images.agg(F.min("seq"), F.max("seq")).first()
            if low is not None:
                seen = self._positions(batch.sparkSession, batch_id).where(F.col("seq").between(low, high))
                new = images.join(seen, ["topic", "partition", "seq"], "left_anti").select(*images.columns)
                write_partitioned(stamp_batch(new, self.spec, batch_id), self.table, ["batch_id"], replace="touched")
        finally:
            images.unpersist()

    def _positions(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Topic positions that earlier batches stored."""
        schema = T.StructType.fromDDL("topic string, partition int, seq bigint, batch_id bigint")
        return read_table(spark, self.table, schema, where=F.col("batch_id") < batch_id).drop("batch_id")


@dataclass
class MultiTableSink:
    """foreachBatch function sending each topic's records to its own lake table."""

    sinks: dict[str, LakeSink]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for topic, sink in self.sinks.items():
                sink(batch.where(F.col("topic") == topic), batch_id)
        finally:
            batch.unpersist()
