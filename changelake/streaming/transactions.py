"""Apply each source transaction whole, over all tables that it changed.

A change record names its transaction and its place in it; a boundary topic tells when a transaction
ended and how many changes it had. Changes wait in a durable store under the checkpoint until all
of their transaction have arrived, which may take several micro-batches and restarts, and are then merged
into the mirrored tables at their own offsets. So a change that waited never replaces a newer one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.envelope import mirror_events, parse_changes
from changelake.sources.lake import read_table, write_partitioned
from changelake.sources.topic import spread
from changelake.spec import TableSpec
from changelake.streaming.lake_sink import LakeSink, write_rejects

PAYLOAD = {
    "tx": ("$.transaction", "string"),
    "tx_id": ("$.transaction.id", "string"),
    "tx_order": ("$.transaction.total_order", "bigint"),
    "status": ("$.status", "string"),
    "ended_id": ("$.id", "string"),
    "event_count": ("$.event_count", "bigint"),
}
ENDS = T.StructType().add("tx_id", "string").add("event_count", "long")
FINISHED = T.StructType().add("tx_id", "string").add("batch_id", "long")


@dataclass
class TransactionSink:
    """foreachBatch function over change topics and their transaction boundaries.

    `tables` maps each change topic to its mirrored table; `boundaries` is the topic of BEGIN and END
    records. The ids of finished transactions are remembered for `remember` micro-batches, so that a change
    which the producer sent again is applied when the copy arrives later.
    """

    tables: dict[str, LakeSink]
    boundaries: str
    spec: TableSpec
    store: str
    remember: int = 100
    rejects: str | None = None
    spread_small: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # nothing is published before all is staged, so a repeated batch starts from the same tables
        if not all(sink.is_staged(spark, batch_id) for sink in self.tables.values()):
            self._stage(spark, batch, batch_id)
        for sink in self.tables.values():
            sink.publish(spark, batch_id)

    def _events_schema(self) -> T.StructType:
        extra = T.StructType.fromDDL("seq bigint, deleted boolean, topic string, partition int, tx_id string, tx_order bigint")
        return T.StructType([*self.spec.wire_schema(), *extra])

    def _stage(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_changes(spread(batch) if self.spread_small else batch, self.spec, payload_fields=PAYLOAD).persist(StorageLevel.MEMORY_AND_DISK)
        before, after = (f"{self.store}/slot={n % 2}" for n in (batch_id - 1, batch_id))
        try:
            changes = parsed.where(F.col("topic").isin(*self.tables))
            if self.rejects:
                write_rejects(changes, self.rejects, batch_id)
            events = mirror_events(changes, self.spec, keep=("topic", "partition", "tx", "tx_id", "tx_order"))
            names = self._events_schema().fieldNames()
            waiting = events.where("tx is not null").select(*names)
            ends = parsed.where((F.col("topic") == self.boundaries) & (F.col("status") == "END")).select(F.col("ended_id").alias("tx_id"), "event_count")
            if batch_id > 0:
                waiting = waiting.unionByName(read_table(spark, f"{before}/events", self._events_schema()))
                ends = ends.unionByName(read_table(spark, f"{before}/ends", ENDS))
            waiting.write.mode("overwrite").parquet(f"{after}/waiting")
            waiting = spark.read.schema(self._events_schema()).parquet(f"{after}/waiting")

            arrived = waiting.groupBy("tx_id").agg(F.count_distinct("tx_order").alias("arrived"))
            ends = ends.where("tx_id is not null").groupBy("tx_id").agg(F.max("event_count").alias("event_count"))
            whole = F.coalesce("arrived", F.lit(0)) == F.col("event_count")
            ends = ends.join(arrived, "tx_id", "left").withColumn("whole", F.coalesce(whole, F.lit(False))).persist(StorageLevel.MEMORY_AND_DISK)
            finished = ends.where("whole").select("tx_id", F.lit(batch_id).cast("bigint").alias("batch_id"))
            write_partitioned(finished, f"{self.store}/finished", ["batch_id"])
            lately = F.col("batch_id").between(batch_id - self.remember, batch_id)
            done = read_table(spark, f"{self.store}/finished", FINISHED, where=lately).select("tx_id").distinct()

            waiting.join(done, "tx_id", "left_anti").select(*names).write.mode("overwrite").parquet(f"{after}/events")
            ends.join(done, "tx_id", "left_anti").select(*ENDS.fieldNames()).write.mode("overwrite").parquet(f"{after}/ends")
            ends.unpersist()
            released = waiting.join(done, "tx_id", "left_semi").select(*names).unionByName(events.where("tx is null").select(*names))
            for topic, sink in self.tables.items():
                sink.stage_rows(spark, released.where(F.col("topic") == topic), batch_id)
        finally:
            parsed.unpersist()
