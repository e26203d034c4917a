"""Start, resume and preview the change streams.

``stream_upsert`` is the production pipeline: topic → decode → parse →
classify → per-batch precombine and merge → route-partitioned Parquet, with
offsets committed to a durable checkpoint after each batch. Restarting with the
same checkpoint resumes after the last committed batch; saved offsets take
priority over the configured start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.envelope import plain_after_image
from changelake.sources.topic import TopicSource, read_change_stream
from changelake.spec import TableSpec
from changelake.streaming.lake_sink import HistorySink, LakeSink, MultiTableSink
from changelake.streaming.retention import RetainingSink
from changelake.streaming.snapshot import ChunkReader, SnapshotSink
from changelake.streaming.transactions import TransactionSink


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def _start(records: DataFrame, fn, checkpoint: str, name: str | None, trigger: dict | None) -> StreamingQuery:
    writer = records.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def stream_upsert(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    spec: TableSpec,
    checkpoint: str,
    name: str | None = "lake_upsert",
    trigger: dict | None = None,
    policy: str = "arrival",
    rejects: str | None = None,
    on_published: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Stream ``source`` into the lake table at ``table`` under ``policy``.

    ``trigger`` takes DataStreamWriter.trigger keywords, e.g.
    ``{"availableNow": True}`` for a scheduled catch-up run or
    ``{"processingTime": "1 minute"}``; None uses Spark's default trigger.
    """
    records = read_change_stream(spark, source, checkpoint)
    sink = LakeSink(table=table, spec=spec, stage=f"{checkpoint}/stage", policy=policy, rejects=rejects, on_published=on_published, spread_small=source.spread_small)
    return _start(records, sink, checkpoint, name, trigger)


def stream_history(
    spark: SparkSession, source: TopicSource, table: str, spec: TableSpec, checkpoint: str,
    name: str | None = "lake_history", trigger: dict | None = None,
) -> StreamingQuery:
    """Append every usable image to a history table, stamped with its micro-batch and keys."""
    records = read_change_stream(spark, source, checkpoint)
    return _start(records, HistorySink(table=table, spec=spec, spread_small=source.spread_small), checkpoint, name, trigger)


def stream_tables(
    spark: SparkSession, source: TopicSource, tables: dict[str, str], spec: TableSpec, checkpoint: str,
    name: str | None = "lake_tables", trigger: dict | None = None, policy: str = "arrival", rejects: str | None = None,
) -> StreamingQuery:
    """One stream over several topics of the same row shape, each merged into its own table.

    ``tables`` maps topic name to table folder; all share one checkpoint. With ``rejects``,
    each topic's rejected records go to a folder of its name below it.
    """
    sinks = {
        topic: LakeSink(table=path, spec=spec, stage=f"{checkpoint}/stage/{i}", policy=policy, rejects=f"{rejects}/{topic}" if rejects else None, spread_small=source.spread_small)
        for i, (topic, path) in enumerate(sorted(tables.items()))
    }
    records = read_change_stream(spark, source, checkpoint)
    return _start(records, MultiTableSink(sinks), checkpoint, name, trigger)


def stream_with_snapshot(
    spark: SparkSession, source: TopicSource, table: str, spec: TableSpec, checkpoint: str, chunks: Sequence[ChunkReader],
    name: str | None = "lake_snapshot", trigger: dict | None = None,
) -> tuple[StreamingQuery, SnapshotSink]:
    """Mirror ``source`` while `chunks` of a snapshot are loaded between its micro-batches.

    The sink's ``finish`` loads the chunks that are left when the query has ended.
    """
    sink = SnapshotSink(LakeSink(table, spec, f"{checkpoint}/stage", "mirror", spread_small=source.spread_small), chunks)
    return _start(read_change_stream(spark, source, checkpoint), sink, checkpoint, name, trigger), sink


def stream_retaining(
    spark: SparkSession, source: TopicSource, table: str, spec: TableSpec, checkpoint: str, commits: int = 2,
    name: str | None = "lake_retaining", trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch as one commit and keep the last `commits` readable (``retention.read_as_of``)."""
    sink = RetainingSink(table, spec, f"{checkpoint}/stage", commits, spread_small=source.spread_small)
    return _start(read_change_stream(spark, source, checkpoint), sink, checkpoint, name, trigger)


def stream_transactions(
    spark: SparkSession, source: TopicSource, tables: dict[str, str], boundaries: str, spec: TableSpec, checkpoint: str,
    name: str | None = "lake_transactions", trigger: dict | None = None, rejects: str | None = None,
    on_published: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Mirror several topics of the same row shape so that each source transaction takes effect whole.

    ``tables`` maps topic name to table folder; ``boundaries`` is the topic that tells where transactions end.
    ``source`` must deliver all of these topics.
    """
    sinks = {
        topic: LakeSink(path, spec, f"{checkpoint}/stage/{i}", "mirror", on_published=on_published)
        for i, (topic, path) in enumerate(sorted(tables.items()))
    }
    sink = TransactionSink(sinks, boundaries, spec, f"{checkpoint}/transactions", rejects=rejects, spread_small=source.spread_small)
    return _start(read_change_stream(spark, source, checkpoint), sink, checkpoint, name, trigger)


def preview_stream(
    spark: SparkSession, source: TopicSource, spec: TableSpec, sink: str = "console", trigger: dict | None = None,
    keep: str | None = None, **options,
) -> StreamingQuery:
    """Development run: print every record's after-image per micro-batch in append mode.

    No deduplication, no merge and no durable checkpoint: the output is the
    change history, not the table state. With ``keep``, the first rows of each
    micro-batch are printed and all of them are appended to that folder.
    """
    rows = plain_after_image(read_change_stream(spark, source), spec)
    if keep is None:
        return _trigger(rows.writeStream.format(sink).outputMode("append").options(**options), trigger).start()

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show()
        batch.write.mode("append").parquet(keep)

    return _trigger(rows.writeStream.outputMode("append").foreachBatch(show), trigger).start()


def run_until_done(query: StreamingQuery) -> None:
    """Block until a query started with an ``availableNow`` trigger finishes; re-raise its failure."""
    query.awaitTermination()
