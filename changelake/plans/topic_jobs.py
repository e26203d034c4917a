"""Jobs over the raw change topic: reading, slicing, cleaning and monitoring records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.envelope import decode_value as decode
from changelake.functions.envelope import parse_changes
from changelake.operators.merge import latest_per_key
from changelake.operators.ordered import previous_row
from changelake.plans.common import SPEC, records
from changelake.sources.topic import POSITION, dedupe_copies, offset_range, offsets_at


def read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus topic from earliest to latest offset as raw records, each topic position once."""
    return dedupe_copies(records(spark, data_dir))


def read_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay slice: per partition, the records from the first offset at or after 2026-03-04
    00:00 UTC up to (not including) the first at or after 2026-03-06 00:00 UTC."""
    raw = records(spark, data_dir)
    start = offsets_at(raw, "2026-03-04 00:00:00")
    end = offsets_at(raw, "2026-03-06 00:00:00")
    return dedupe_copies(offset_range(raw, start, end))


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value as text with its topic position; other transport columns dropped."""
    return decode(records(spark, data_dir, ()), keep=tuple(POSITION)).dropDuplicates(POSITION)


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topics, each (topic, partition, offset) once."""
    return dedupe_copies(records(spark, data_dir, ()))


def collapse_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records equal in key and value bytes to the record just before them in their topic partition."""
    recs = records(spark, data_dir, ()).select(*POSITION, "key", "value")
    prev = previous_row(recs, "offset", ["key", "value"], groups=["topic", "partition"], distinct_on=POSITION)
    retry = F.col("prev_offset").isNotNull() & F.col("key").eqNullSafe(F.col("prev_key")) & F.col("value").eqNullSafe(
        F.col("prev_value")
    )
    return prev.where(retry).select(*POSITION, F.col("prev_offset").alias("original_offset"))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log compaction of the bus topic: the latest record per message key, keys ending in a tombstone dropped."""
    recs = records(spark, data_dir).select("key", "partition", "offset", "value")
    latest = latest_per_key(recs, ["key"], [F.desc("offset"), F.desc("partition")])
    return latest.where(F.col("value").isNotNull()).select(
        F.col("key").cast("string").alias("key_text"), "partition", "offset", F.col("value").cast("string").alias("value_text")
    )


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets, their range, missing offsets and the time span."""
    recs = records(spark, data_dir, ()).select(*POSITION, "timestamp").dropDuplicates(POSITION)
    agg = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return agg.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"), "first_time", "last_time",
    )


def utc_hour(ts) -> F.Column:
    """A timestamp truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def change_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic, UTC hour and kind (the change op, schema_change, tombstone or invalid)."""
    p = parse_changes(records(spark, data_dir, ()), SPEC)
    kind = (
        F.when(F.col("is_envelope") & F.col("op_is_string"), F.col("op"))
        .when(F.col("is_envelope") & F.col("has_ddl") & F.col("op").isNull(), F.lit("schema_change"))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .otherwise(F.lit("invalid"))
    )
    narrow = p.select(*POSITION, utc_hour(F.col("timestamp")).alias("hour"), kind.alias("kind")).dropDuplicates(POSITION)
    return narrow.groupBy("topic", "hour", "kind").agg(F.count(F.lit(1)).alias("records"))


__all__ = [
    "read_change_stream", "read_offset_range", "decode_value", "dedupe_redelivered", "collapse_producer_retries",
    "compact_change_log", "offset_ranges", "change_volume_by_hour",
]
