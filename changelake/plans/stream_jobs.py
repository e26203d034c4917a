"""Streaming jobs: the flagship topic-to-lake upsert and its operating modes.

Each job runs its stream with an ``availableNow`` trigger in a fresh work
folder (table, rejects and checkpoint) under ``spark.checkpoint.dir``, waits
for it to finish and returns the stored table read back from Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.envelope import encode_envelope
from changelake.functions.wire import wire_column, wire_image
from changelake.operators.capture import publish_records, source_block
from changelake.operators.merge import current_rows
from changelake.operators.ordered import asof_join, value_runs
from changelake.operators.summary import HOUR_MS
from changelake.plans.capture_jobs import TOPIC_PARTITIONS, load_incoming_reports
from changelake.plans.common import BUS_TABLE, BUS_TOPIC, DATABASE, SPEC, TRAM_TOPIC, TRANSACTION_TOPIC, lake_versions, stored_columns, table, topic_source
from changelake.session import work_dir
from changelake.sources.lake import read_table, stored_schema, write_table
from changelake.sources.topic import TopicSource
from changelake.spec import TableSpec
from changelake.streaming.lake_sink import REJECTS, LakeSink
from changelake.streaming.runner import preview_stream as start_preview
from changelake.streaming.replay import replay_rejects as replay
from changelake.streaming.retention import read_versions
from changelake.streaming.runner import run_until_done, stream_history, stream_retaining, stream_tables, stream_with_snapshot
from changelake.streaming.runner import stream_transactions as start_transactions
from changelake.streaming.runner import stream_upsert as start_upsert
from changelake.streaming.snapshot import ChunkReader

ONCE = {"availableNow": True}
EARTH_RADIUS_M = 6_371_000


def run_upsert(
    spark: SparkSession,
    source: TopicSource,
    work: str,
    policy: str = "arrival",
    runs: int = 1,
    on_published=None,
    spec: TableSpec = SPEC,
) -> DataFrame:
    """Run the upsert stream ``runs`` times over the same checkpoint and return the stored table."""
    tbl, ckpt = f"{work}/table", f"{work}/checkpoint"
    for _ in range(runs):
        q = start_upsert(
            spark, source, tbl, spec, ckpt, name=None, trigger=ONCE, policy=policy, rejects=f"{work}/rejects",
            on_published=on_published,
        )
        run_until_done(q)
    return read_table(spark, tbl, stored_schema(spec, markers=policy == "mirror"))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: stream the bus topic into an empty route-partitioned lake table (arrival policy)."""
    return run_upsert(spark, topic_source(data_dir), work_dir(spark, "stream_upsert"))


def _seed_from_versions(spark: SparkSession, data_dir: str, work: str) -> None:
    current = current_rows(lake_versions(spark, data_dir), SPEC).select(*stored_columns("int"))
    write_table(current, f"{work}/table", SPEC, replace="all")


def stream_upsert_onto_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship stream continued onto the stored table: its later batch overrides stored rows."""
    work = work_dir(spark, "stream_onto_table")
    _seed_from_versions(spark, data_dir, work)
    out = run_upsert(spark, topic_source(data_dir), work)
    return out.select(*stored_columns("bigint"))


def stream_upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream onto the stored table under the event-time policy (independent of batch boundaries)."""
    work = work_dir(spark, "stream_event_time")
    _seed_from_versions(spark, data_dir, work)
    out = run_upsert(spark, topic_source(data_dir), work, policy="event_time")
    return out.select(*stored_columns("bigint"))


def stream_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table that mirrors the source: keyed by report alone, deletes and route moves applied."""
    return run_upsert(spark, topic_source(data_dir), work_dir(spark, "stream_mirror"), policy="mirror")


def snapshot_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the mirrored table from a source snapshot (seq -1), then follow the topic."""
    work = work_dir(spark, "snapshot_then_stream")
    snap = table(spark, data_dir, "bus_status_earlier").select(wire_image(SPEC).alias("r")).select(
        "r.*", F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("partition")
    )
    sink = LakeSink(table=f"{work}/table", spec=SPEC, stage=f"{work}/checkpoint/stage", policy="mirror")
    sink.load(spark, snap, "snapshot")
    out = run_upsert(spark, topic_source(data_dir), work, policy="mirror")
    return out.select(*stored_columns("bigint"))


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after the first committed batch and restart on the same checkpoint: nothing is redone or lost."""
    return run_upsert(spark, topic_source(data_dir), work_dir(spark, "resume"), runs=2)


def scheduled_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two scheduled runs over one checkpoint: each processes what is available, then stops."""
    return run_upsert(spark, topic_source(data_dir), work_dir(spark, "catch_up"), runs=2)


def start_from_offsets(spark: SparkSession, data_dir: str, at: datetime = datetime(2026, 3, 5)) -> DataFrame:
    """A new query starting per partition at the first offset written at or after 2026-03-05 00:00 UTC."""
    return run_upsert(spark, topic_source(data_dir, start=at), work_dir(spark, "start_offsets"))


def start_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new query starting at the latest offsets: records already in the topic are not read."""
    return run_upsert(spark, topic_source(data_dir, start="latest"), work_dir(spark, "start_latest"))


def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the development stream over the bus topic: it prints each micro-batch; all its rows are returned."""
    shown = f"{work_dir(spark, 'preview')}/shown"
    run_until_done(start_preview(spark, topic_source(data_dir), SPEC, trigger=ONCE, keep=shown))
    return read_table(spark, shown, SPEC.wire_schema())


def run_history(spark: SparkSession, source: TopicSource, work: str) -> DataFrame:
    """Run the history stream over what is available and return the stored history."""
    run_until_done(stream_history(spark, source, f"{work}/history", SPEC, f"{work}/checkpoint", name=None, trigger=ONCE))
    stamps = T.StructType.fromDDL("seq bigint, partition int, record_key string, partition_path string, batch_id bigint")
    return read_table(spark, f"{work}/history", T.StructType([*SPEC.wire_schema(), *stamps]))


def stream_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable image appended to a history table, stamped with its micro-batch and keys."""
    return run_history(spark, topic_source(data_dir), work_dir(spark, "history"))


def multi_table_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream over the bus and tram topics, each upserted into its own table."""
    work = work_dir(spark, "multi_table")
    topics = {t: f"{work}/{t.rsplit('.', 1)[-1]}" for t in (BUS_TOPIC, TRAM_TOPIC)}
    q = stream_tables(spark, topic_source(data_dir, topics=tuple(topics)), topics, SPEC, f"{work}/checkpoint", name=None, trigger=ONCE)
    run_until_done(q)
    return _named_tables(spark, topics, stored_schema(SPEC))


def _named_tables(spark: SparkSession, tables: dict[str, str], schema: T.StructType) -> DataFrame:
    """The rows of several tables of one shape, each with its ``table_name``: the last part of its topic."""
    parts = [read_table(spark, path, schema).select(F.lit(t.rsplit(".", 1)[-1]).alias("table_name"), "*") for t, path in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def run_transactions(spark: SparkSession, source: TopicSource, work: str, on_published=None) -> DataFrame:
    """Run the transaction stream over what is available and return both mirrored tables."""
    tables = {t: f"{work}/{t.rsplit('.', 1)[-1]}" for t in (BUS_TOPIC, TRAM_TOPIC)}
    run_until_done(start_transactions(
        spark, source, tables, TRANSACTION_TOPIC, SPEC, f"{work}/checkpoint", name=None, trigger=ONCE, rejects=f"{work}/rejects", on_published=on_published,
    ))
    return _named_tables(spark, tables, stored_schema(SPEC, markers=True))


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both captured tables mirrored so that each source transaction takes effect whole or not at all."""
    source = topic_source(data_dir, (BUS_TOPIC, TRAM_TOPIC, TRANSACTION_TOPIC), name="transaction_records")
    return run_transactions(spark, source, work_dir(spark, "transactions"))


def run_retaining(spark: SparkSession, source: TopicSource, work: str, commits: int = 2) -> DataFrame:
    """Upsert what is available, one commit per micro-batch, and return every version still stored."""
    run_until_done(stream_retaining(spark, source, f"{work}/table", SPEC, f"{work}/checkpoint", commits, name=None, trigger=ONCE))
    return read_versions(spark, f"{work}/table", SPEC)


def run_with_snapshot(spark: SparkSession, source: TopicSource, work: str, chunks: Sequence[ChunkReader]) -> DataFrame:
    """Follow what is available while the snapshot is loaded chunk by chunk, and return the mirrored table."""
    query, sink = stream_with_snapshot(spark, source, f"{work}/table", SPEC, f"{work}/checkpoint", chunks, name=None, trigger=ONCE)
    run_until_done(query)
    sink.finish(spark)
    return read_table(spark, f"{work}/table", stored_schema(SPEC, markers=True))


def vehicle_ahead_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report that names a vehicle ahead: that vehicle's last report by then, its age and distance."""
    reports = stream_mirror(spark, data_dir)
    named = reports.where("leadingVehicleId is not null").select("record_id", "routeId", "id", "leadingVehicleId", "event_time", "lat", "lon")
    named = named.withColumn("ahead_id", F.when(F.col("leadingVehicleId") != F.col("id"), F.col("leadingVehicleId")))
    ahead = reports.select(F.col("id").alias("ahead_id"), "event_time", "record_id", "lat", "lon")
    found = asof_join(named, ahead, "ahead_id", "event_time", "record_id", HOUR_MS, "ahead")
    lat, lon, to_lat, to_lon = (F.radians(c) for c in ("lat", "lon", "ahead.lat", "ahead.lon"))
    half = F.sin((to_lat - lat) / 2) ** 2 + F.cos(lat) * F.cos(to_lat) * F.sin((to_lon - lon) / 2) ** 2
    return found.select(
        "record_id", "routeId", "id", "leadingVehicleId", "event_time", F.col("ahead.record_id").alias("ahead_record_id"),
        (F.col("event_time") - F.col("ahead.event_time")).alias("age_ms"), (2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("distance_m"),
    )


def vehicle_route_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches in which each vehicle served one route without a break, and the route it went to next."""
    reports = stream_mirror(spark, data_dir).where("id is not null")
    runs = value_runs(reports, "id", "event_time", "record_id", "routeId", 24 * HOUR_MS)
    return runs.select(
        "id", F.col("first.record_id").alias("first_record_id"), "routeId", F.col("first.event_time").alias("start_time"),
        F.col("last.event_time").alias("end_time"), F.col("rows").alias("reports"), F.col("next_value").alias("next_routeId"),
    )


def source_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole path: incoming reports join the source table, which is captured as change records and streamed into the lake."""
    work = work_dir(spark, "source_to_lake")
    stored = table(spark, data_dir, "bus_status").select(*SPEC.names, F.lit("r").alias("op"))
    source = stored.unionByName(load_incoming_reports(spark, data_dir).select(*SPEC.names, F.lit("c").alias("op")))
    # the key keeps its full range in the envelope: the lake side decides what it can hold
    image = F.struct(*[wire_column(SPEC, n, F.col(n)).alias(n) for n in SPEC.names])
    changes = source.select(SPEC.key, encode_envelope(image, None, F.col("op"), source_block(DATABASE, BUS_TABLE)).alias("value"))
    publish_records(changes, SPEC.key, BUS_TOPIC, f"{work}/topic", TOPIC_PARTITIONS)
    lake = run_upsert(spark, TopicSource(path=f"{work}/topic", topics=(BUS_TOPIC,)), work)
    return lake.select(*[F.col(n).cast("bigint").alias(n) if n == SPEC.key else F.col(n) for n in SPEC.names])


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirrored table after its rejected records were repaired, where possible, and merged at their own offsets."""
    work = work_dir(spark, "replay_rejects")
    run_upsert(spark, topic_source(data_dir), work, policy="mirror")
    sink = LakeSink(table=f"{work}/table", spec=SPEC, stage=f"{work}/checkpoint/stage", policy="mirror")
    replay(spark, spark.read.schema(REJECTS).parquet(f"{work}/rejects"), sink, f"{work}/still_rejected", "replay")
    return read_table(spark, f"{work}/table", sink.schema)


def partition_move_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports stored under more than one route after the flagship stream."""
    t = stream_upsert(spark, data_dir)
    g = t.groupBy(SPEC.key).agg(F.sort_array(F.collect_set("routeId")).alias("routes"))
    return g.select(SPEC.key, F.size("routes").cast("int").alias("route_count"), "routes").where(F.col("route_count") >= 2)


def table_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, vehicles, event-time span and share of the table per route partition."""
    t = stream_upsert(spark, data_dir)
    g = t.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("vehicles"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )
    # One row per route: the total is a sum over a small summary.
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def lake_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data files and bytes per route of the table that the flagship stream leaves."""
    stored = stream_upsert(spark, data_dir).select("routeId", "_metadata.file_path", "_metadata.file_size")
    files = stored.groupBy("routeId", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("routeId").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def read_routes(spark: SparkSession, data_dir: str, low: int = 100, high: int = 199) -> DataFrame:
    """Stored rows of routes 100 to 199, reading only those route partitions."""
    work = work_dir(spark, "read_routes")
    run_upsert(spark, topic_source(data_dir), work)
    return read_table(spark, f"{work}/table", stored_schema(SPEC), where=F.col("routeId").between(low, high))
