"""Jobs over parsed change envelopes: validation, rejects, precombine and change analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.envelope import (
    after_image_columns,
    envelope_columns,
    mirror_events,
    parse_changes,
    usable_images,
)
from changelake.operators.capture import net_changes as net
from changelake.operators.capture import route_changes as select_routes
from changelake.operators.merge import latest_per_key as top_per_key, mirror_merge, newest_images
from changelake.operators.ordered import running_aggregates
from changelake.plans.common import (
    DATABASE, REPORT_COLUMNS, SERVER, SPEC, BUS_TOPIC, TRAM_TOPIC, lake_versions, parsed, records,
)
from changelake.session import work_dir, written
from changelake.sources.lake import empty_table, stored_schema
from changelake.sources.topic import POSITION, utc_instant
from changelake.streaming.lake_sink import stamp_batch


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus changes parsed against the fixed envelope schema, with corrupt text flagged."""
    p = parse_changes(records(spark, data_dir), SPEC, before="all")
    return envelope_columns(p).dropDuplicates(POSITION)


def extract_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 after-image fields at top level, one row per bus record (all null without an image)."""
    return after_image_columns(parsed(spark, data_dir), SPEC).dropDuplicates(POSITION)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(spark, data_dir)
    return p.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value_text", "timestamp")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bus record the merge cannot apply, with its first reason, written to a rejects folder."""
    out = rejects(spark, data_dir).dropDuplicates(POSITION).drop("timestamp")
    path = f"{work_dir(spark, 'rejects')}/rejects"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected and skipped records per reason with the time span they cover."""
    r = rejects(spark, data_dir).select(*POSITION, "reason", "timestamp").dropDuplicates(POSITION)
    return r.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def corrupt_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-image fields whose values break the declared types: records affected and the first offset."""
    p = parsed(spark, data_dir).where(F.col("after").isNotNull())
    bad = p.select(*POSITION, F.explode("after_broken").alias("field")).dropDuplicates([*POSITION, "field"])
    return bad.groupBy("field").agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("example_offset"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-image fields the fixed schema does not declare (case-sensitive), with when they were seen."""
    p = parse_changes(records(spark, data_dir), SPEC, field_names=True).where(F.col("after").isNotNull())
    extra = p.select(*POSITION, "timestamp", F.explode("after_fields").alias("field")).where(
        ~F.col("field").isin(*REPORT_COLUMNS)
    )
    extra = extra.dropDuplicates([*POSITION, "field"])
    return extra.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the transit database labelled server.database.table, keeping the bus and tram tables."""
    p = parsed(spark, data_dir, ())
    picked = select_routes(p, SERVER, [DATABASE], [BUS_TOPIC, TRAM_TOPIC])
    return picked.select(*POSITION, "label", "op").dropDuplicates(POSITION)


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images of the bus topic (copies included), seq = offset."""
    return usable_images(parsed(spark, data_dir), SPEC)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precombine: per (routeId, record_id) the image with the greatest (event_time, seq)."""
    return newest_images(images(spark, data_dir), SPEC).select(*REPORT_COLUMNS, "seq")


def latest_position_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's newest image by event time (ties: greater offset, then partition)."""
    img = images(spark, data_dir).where(F.col("id").isNotNull())
    best = top_per_key(img, ["id"], [F.desc("event_time"), F.desc("offset"), F.desc("partition")])
    return best.select("id", "record_id", "routeId", "lat", "lon", "kph", "heading", "event_time")


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, images older than an image already seen for the same report, and the worst lateness."""
    narrow = images(spark, data_dir).select("partition", "offset", "record_id", "routeId", "event_time")
    img = written(narrow.dropDuplicates(["partition", "offset"]), "late_changes")  # parsed once, read twice
    seen = running_aggregates(
        img, "offset", {"_seen": ("max", F.col("event_time"))}, groups=["partition", "record_id"], inclusive=False
    )
    late = seen.where(F.col("_seen") > F.col("event_time"))
    return late.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("late_images"), F.max(F.col("_seen") - F.col("event_time")).alias("max_lateness_ms")
    )


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate p50/p95/p99 of the lag between a source change and its topic record."""
    p = parsed(spark, data_dir)
    usable = p.where(F.col("reason").isNull() & F.col("op").isin("c", "u") & F.col("source_ts_ms").isNotNull())
    lag = usable.select(*POSITION, "timestamp", "source_ts_ms").dropDuplicates(POSITION).select(
        F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / 86400000).cast("int")).alias("day"),
        (F.unix_millis("timestamp") - F.col("source_ts_ms")).alias("lag_ms"),
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10000)
    agg = lag.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return agg.select(
        "day", "records", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))]
    )


def approx_distinct_keys_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: usable images (exact) and an estimate of distinct reports.

    The estimate is a DataSketches HLL sketch (lgConfigK 14, about 0.8% standard
    error): exact while a route has few reports, a fixed-size mergeable sketch
    per route beyond that, so the aggregation shuffles sketches, not keys.
    """
    img = images(spark, data_dir).select(*POSITION, "routeId", "record_id").dropDuplicates(POSITION)
    agg = img.groupBy("routeId").agg(F.count(F.lit(1)).alias("images"), F.hll_sketch_agg("record_id", 14).alias("_sketch"))
    return agg.select("routeId", "images", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_reports"))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net change (created, updated or deleted) per report across the whole window."""
    ev = mirror_events(parsed(spark, data_dir), SPEC, keep=(*POSITION, "op"))
    ev = ev.where(F.col("deleted") | F.col("op").isin("r", "c", "u")).select(
        *POSITION, F.when(F.col("deleted"), F.lit("d")).otherwise(F.col("op")).alias("op"), "record_id", "routeId"
    )
    return net(ev.dropDuplicates(POSITION), "record_id", "routeId")


def state_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirrored table as it stood at 2026-03-05 12:00 UTC, replayed from the topic."""
    recs = records(spark, data_dir).where(F.col("timestamp") <= utc_instant("2026-03-05 12:00:00"))
    current = empty_table(spark, stored_schema(SPEC))
    return mirror_merge(current, mirror_events(parse_changes(recs, SPEC), SPEC), SPEC)


def stamp_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precombined batch as the next commit of the lake history, with its metadata columns."""
    last = lake_versions(spark, data_dir).agg(F.max("batch_id")).first()[0]
    batch_id = (last or 0) + 1
    return stamp_batch(latest_per_key(spark, data_dir), SPEC, batch_id)
