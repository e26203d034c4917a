"""Load a source table into its mirror chunk by chunk while its change stream already runs.

A chunk is read at some position of the change stream and holds every change before it. Its rows enter
the table as if written just before that position: a change or delete from there on beats them,
whether it is merged before or after the chunk, and an older one does not. So the source is
never stopped or locked, and a report that was deleted meanwhile does not come back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.streaming.lake_sink import LakeSink

#: Notes the stream's position, then reads one chunk of the source: (the next offset, rows in wire types).
ChunkReader = Callable[[], tuple[int, DataFrame]]


@dataclass
class SnapshotSink:
    """foreachBatch function: loads the next chunk, if one is left, then merges the batch.

    `chunks` must split the source table by key, in the same order after a restart; those already loaded are not
    read again.
    """

    sink: LakeSink
    chunks: Sequence[ChunkReader]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._load_next(batch.sparkSession)
        self.sink(batch, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Load all chunks that are left. The stream must not be running."""
        while self._load_next(spark):
            pass

    def _load_next(self, spark: SparkSession) -> bool:
        for k, read in enumerate(self.chunks):
            if not self.sink.is_loaded(spark, f"chunk-{k}"):
                position, rows = read()
                stamps = {"seq": F.lit(position - 1).cast("bigint"), "partition": F.lit(-1)}
                self.sink.load(spark, rows.withColumns(stamps), f"chunk-{k}")
                return True
        return False
