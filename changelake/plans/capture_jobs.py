"""Capture-side jobs: snapshots and diffs as change events, wire types, and the insert path."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.envelope import encode_envelope, parse_changes
from changelake.functions.wire import to_logical_types, to_wire_types, wire_image
from changelake.operators.capture import diff_to_changes as diff, publish_records, record_key, source_block
from changelake.operators.constraints import check_constraints as check, fill_generated_columns as fill
from changelake.plans.common import BUS_TABLE, BUS_TOPIC, DATABASE, REPORT_COLUMNS, SPEC, table
from changelake.session import work_dir, written
from changelake.sources.topic import TopicSource, read_topic

TOPIC_PARTITIONS = 6
NOW = datetime(2026, 3, 10)
IMAGE_STRUCT = SPEC.wire_ddl()


def _snapshot(df: DataFrame, last_key: int | None = None) -> DataFrame:
    """Snapshot envelopes of ``df``; with ``last_key`` the source block marks the snapshot and its last row."""
    snap = None
    if last_key is not None:
        snap = F.when(F.col(SPEC.key) == F.lit(last_key), F.lit("last")).otherwise(F.lit("true"))
    rows = df.select(F.col(SPEC.key).alias("_key"), wire_image(SPEC).alias("after"), *([snap.alias("_snap")] if snap is not None else []))
    src = source_block(DATABASE, BUS_TABLE, F.col("_snap") if snap is not None else None)
    return rows.select(
        F.col("_key").alias(SPEC.key), F.lit("r").alias("op"), "after",
        encode_envelope(F.col("after"), None, F.lit("r"), src).alias("value"),
    )


def snapshot_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row as a snapshot change: op 'r', the wire-typed after-image and the envelope text."""
    return _snapshot(table(spark, data_dir, "bus_status"))


def _read_published(spark: SparkSession, path: str) -> DataFrame:
    recs = read_topic(spark, TopicSource(path=path))
    p = parse_changes(recs, SPEC, before="all")
    return p.select("topic", record_key(p, SPEC.key).alias(SPEC.key), "op", "before", "after")


def initial_snapshot_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source table's initial snapshot as bus topic records, then read them back parsed."""
    src = table(spark, data_dir, "bus_status")
    last = src.agg(F.max(SPEC.key)).first()[0]
    path = f"{work_dir(spark, 'initial_snapshot')}/topic"
    publish_records(_snapshot(src, last), SPEC.key, BUS_TOPIC, path, TOPIC_PARTITIONS)
    return _read_published(spark, path).select("topic", SPEC.key, "op", "after")


def diff_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net insert, update and delete events between the earlier and the current source snapshot."""
    return diff(table(spark, data_dir, "bus_status_earlier"), table(spark, data_dir, "bus_status"), SPEC)


def capture_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot diff as bus topic records (deletes carry the before image), then read back."""
    d = diff_to_changes(spark, data_dir)
    changes = d.select(
        SPEC.key, encode_envelope(F.col("after"), F.col("before"), F.col("op"), source_block(DATABASE, BUS_TABLE)).alias("value")
    )
    path = f"{work_dir(spark, 'table_diff')}/topic"
    publish_records(changes, SPEC.key, BUS_TOPIC, path, TOPIC_PARTITIONS)
    return _read_published(spark, path).select(SPEC.key, "op", "before", "after")


def envelope_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose snapshot envelope does not parse back to the same row (expected: none)."""
    src = table(spark, data_dir, "bus_status")
    snap = _snapshot(src).select(F.encode("value", "UTF-8").alias("value"))
    p = parse_changes(snap, SPEC)
    back = to_logical_types(p.select(*[F.col("after").getField(n).alias(n) for n in REPORT_COLUMNS]), SPEC)
    back = back.withColumn(SPEC.key, F.col(SPEC.key).cast("bigint"))
    key = SPEC.key
    others = [c for c in REPORT_COLUMNS if c != key]
    j = src.select(key, F.struct(*others).alias("s")).join(back.select(key, F.struct(*others).alias("b")), key, "full")
    same = F.lit(True)
    for c in others:
        same = same & F.col("s").getField(c).eqNullSafe(F.col("b").getField(c))
    return j.where(F.col("s").isNull() | F.col("b").isNull() | ~same).select(key)


def convert_to_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with booleans as 0/1 and datetimes as epoch milliseconds."""
    return to_wire_types(table(spark, data_dir, "bus_status"), SPEC).select(*REPORT_COLUMNS)


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    last = table(spark, data_dir, "bus_status").agg(F.max(SPEC.key)).first()[0] or 0
    return fill(table(spark, data_dir, "incoming_reports"), SPEC, "row_seq", int(last), NOW)


def fill_generated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows with auto-increment keys filled and the default event time stamped."""
    return _filled(spark, data_dir).select("row_seq", *REPORT_COLUMNS)


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows with their violations; the filled rows are stored once, as the check reads them twice."""
    filled = written(_filled(spark, data_dir), "filled_reports")
    return check(filled, SPEC, "row_seq", table(spark, data_dir, "bus_status"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows that break a source-table rule, with every violation code."""
    c = _checked(spark, data_dir)
    return c.where(F.size("violations") > 0).select("row_seq", SPEC.key, "violations")


def load_incoming_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert path: accepted rows are returned; rejected rows and their codes are written apart."""
    c = written(_checked(spark, data_dir), "checked_reports")
    path = work_dir(spark, "incoming")
    c.where(F.size("violations") > 0).select("row_seq", SPEC.key, "violations").write.parquet(f"{path}/violations")
    return c.where(F.size("violations") == 0).select("row_seq", *REPORT_COLUMNS)


def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows per violation code."""
    c = check_constraints(spark, data_dir)
    return c.select(F.explode("violations").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
