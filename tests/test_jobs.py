"""Jobs over the test tables, checked against independent SQL and against laws they must keep."""

import dataclasses
import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from changelake.functions.envelope import plain_after_image
from changelake.functions.wire import to_wire_types
from changelake.operators.capture import diff_to_changes
from changelake.operators.merge import mirror_merge
from changelake.operators.resync import diff_by_ranges, differing_ranges
from changelake.plans import capture_jobs, envelope_jobs, lake_jobs, stream_jobs, topic_jobs
from changelake.plans.oracles import ORACLES
from changelake.sources.lake import empty_table, stored_schema
from changelake.spec import BUS_REPORTS

JOBS = {
    "quarantine_rejects": envelope_jobs.quarantine_rejects,
    "latest_per_key": envelope_jobs.latest_per_key,
    "stream_upsert": stream_jobs.stream_upsert,
    "read_current_table": lake_jobs.read_current_table,
    "read_as_of_commit": lake_jobs.read_as_of_commit,
    "changes_between_commits": lake_jobs.changes_between_commits,
    "version_intervals": lake_jobs.version_intervals,
    "retain_versions": lake_jobs.retain_versions,
    "compact_lake_markers": lake_jobs.compact_lake_markers,
    "offset_ranges": topic_jobs.offset_ranges,
    "upsert": lake_jobs.upsert,
    "stream_upsert_onto_table": stream_jobs.stream_upsert_onto_table,
    "upsert_event_time": lake_jobs.upsert_event_time,
    "stream_upsert_event_time": stream_jobs.stream_upsert_event_time,
    "stream_mirror": stream_jobs.stream_mirror,
    "resync_from_snapshot": lake_jobs.resync_from_snapshot,
    "stream_transactions": stream_jobs.stream_transactions,
    "refresh_route_summary": lake_jobs.refresh_route_summary,
    "reject_summary": envelope_jobs.reject_summary,
    "net_changes": envelope_jobs.net_changes,
    "state_as_of_timestamp": envelope_jobs.state_as_of_timestamp,
    "latest_position_per_vehicle": envelope_jobs.latest_position_per_vehicle,
    "fill_generated_columns": capture_jobs.fill_generated_columns,
    "check_constraints": capture_jobs.check_constraints,
    "read_change_stream": topic_jobs.read_change_stream,
    "dedupe_redelivered": topic_jobs.dedupe_redelivered,
    "decode_value": topic_jobs.decode_value,
    "read_offset_range": topic_jobs.read_offset_range,
    "collapse_producer_retries": topic_jobs.collapse_producer_retries,
    "compact_change_log": topic_jobs.compact_change_log,
    "change_volume_by_hour": topic_jobs.change_volume_by_hour,
    "route_changes": envelope_jobs.route_changes,
    "late_change_report": envelope_jobs.late_change_report,
    "corrupt_field_report": envelope_jobs.corrupt_field_report,
    "schema_drift_report": envelope_jobs.schema_drift_report,
    "diff_to_changes": capture_jobs.diff_to_changes,
    "capture_table_diff": capture_jobs.capture_table_diff,
    "convert_to_wire_types": capture_jobs.convert_to_wire_types,
    "convert_from_wire_types": lake_jobs.convert_from_wire_types,
    "reconcile_lake_with_source": lake_jobs.reconcile_lake_with_source,
    "upsert_mirror": lake_jobs.upsert_mirror,
    "policy_disagreements": lake_jobs.policy_disagreements,
    "hourly_batch_upsert": lake_jobs.hourly_batch_upsert,
    "stamp_versions": envelope_jobs.stamp_versions,
    "start_from_offsets": stream_jobs.start_from_offsets,
    "snapshot_then_stream": stream_jobs.snapshot_then_stream,
    "table_partition_summary": stream_jobs.table_partition_summary,
    "partition_move_audit": stream_jobs.partition_move_audit,
    "read_routes": stream_jobs.read_routes,
    "multi_table_stream_upsert": stream_jobs.multi_table_stream_upsert,
    "extract_after_image": envelope_jobs.extract_after_image,
    "load_incoming_reports": capture_jobs.load_incoming_reports,
    "constraint_violation_summary": capture_jobs.constraint_violation_summary,
    "write_partitioned": lake_jobs.write_partitioned,
    "resume_from_checkpoint": stream_jobs.resume_from_checkpoint,
    "scheduled_catch_up": stream_jobs.scheduled_catch_up,
    "lake_change_feed": lake_jobs.lake_change_feed,
    "vehicle_route_runs": stream_jobs.vehicle_route_runs,
    "source_to_lake": stream_jobs.source_to_lake,
    "parse_envelope": envelope_jobs.parse_envelope,
    "initial_snapshot_capture": capture_jobs.initial_snapshot_capture,
}
SCALES = ["sf0.001", "odd"]


def _value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_value(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(utc, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    got = canon(tuple(r) for r in JOBS[name](utc, data_dir).collect())
    want = canon(duck(data_dir).execute(ORACLES[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_vehicles_ahead_match_expected_sql(utc, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = sorted(map(tuple, stream_jobs.vehicle_ahead_gaps(utc, data_dir).collect()))
    want = sorted(duck(data_dir).execute(ORACLES["vehicle_ahead_gaps"]).fetchall())
    assert [r[:-1] for r in rows] == [r[:-1] for r in want]
    assert all((a[-1] is None) == (b[-1] is None) and abs((a[-1] or 0) - (b[-1] or 0)) < 0.01 for a, b in zip(rows, want, strict=True))


@pytest.mark.parametrize("scale", SCALES)
def test_diff_by_ranges_gives_the_same_changes(spark, data_root, scale):
    old, new = (spark.read.parquet(f"{data_root}/{scale}/{n}.parquet") for n in ("bus_status_earlier", "bus_status"))
    spec = dataclasses.replace(BUS_REPORTS, keys_per_range=20)
    assert canon(map(tuple, diff_by_ranges(old, new, spec).collect())) == canon(map(tuple, diff_to_changes(old, new, spec).collect()))
    near = new.where("record_id != 1").unionByName(new.where("record_id = 1").withColumn("kph", F.lit(-1)))
    assert diff_by_ranges(new, near, spec).count() == new.where("record_id = 1").count()
    assert differing_ranges(new, new.repartition(5), spec).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_envelope_round_trip_is_identity(spark, data_root, scale):
    assert capture_jobs.envelope_round_trip(spark, f"{data_root}/{scale}").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_mirror_of_diff_gives_new_snapshot(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    old = spark.read.parquet(f"{d}/bus_status_earlier.parquet")
    new = spark.read.parquet(f"{d}/bus_status.parquet")
    changes = diff_to_changes(old, new, BUS_REPORTS).withColumn("seq", F.lit(1).cast("bigint")).withColumn("partition", F.lit(0))
    current = to_wire_types(old, BUS_REPORTS).select(*BUS_REPORTS.names, F.lit(0).cast("bigint").alias("seq"))
    imgs = changes.where(F.col("op") != "d").select("after.*", "seq", "partition", F.lit(False).alias("deleted"))
    dels = changes.where(F.col("op") == "d").select("before.*", "seq", "partition", F.lit(True).alias("deleted"))
    out = mirror_merge(current, imgs.unionByName(dels), BUS_REPORTS).drop("seq").withColumn("record_id", F.col("record_id").cast("bigint"))
    want = to_wire_types(new, BUS_REPORTS).select(*BUS_REPORTS.names)
    assert canon(map(tuple, out.collect())) == canon(map(tuple, want.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_retention_keeps_retained_commits_readable(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    all_rows = spark.read.parquet(f"{d}/lake_versions.parquet")
    kept = lake_jobs.retain_versions(spark, d)
    commits = sorted(r[0] for r in all_rows.select("batch_id").distinct().collect())
    from changelake.operators.history import as_of_commit

    for c in commits[-2:]:
        a = as_of_commit(all_rows, BUS_REPORTS, c).select("batch_id", "routeId", "record_id")
        b = as_of_commit(kept, BUS_REPORTS, c).select("batch_id", "routeId", "record_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_event_time_policy_ignores_batch_split(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    from changelake.operators.merge import upsert

    imgs = envelope_jobs.images(spark, d).select(*BUS_REPORTS.names, "seq", "offset")
    empty = empty_table(spark, stored_schema(BUS_REPORTS))
    whole = upsert(empty, imgs.drop("offset"), BUS_REPORTS, "event_time")
    late = imgs.where(F.col("offset") % 2 == 0).drop("offset")
    early = imgs.where(F.col("offset") % 2 == 1).drop("offset")
    split = upsert(upsert(empty, late, BUS_REPORTS, "event_time"), early, BUS_REPORTS, "event_time")
    assert canon(map(tuple, whole.collect())) == canon(map(tuple, split.collect()))


def _usable_sql(select: str) -> str:
    from changelake.plans.oracles import _classified_sql

    return f"WITH {_classified_sql()} {select}"


def test_preview_job_returns_every_record_copies_included(spark, data_root):
    d = f"{data_root}/odd"
    want = plain_after_image(topic_jobs.records(spark, d), BUS_REPORTS).collect()
    assert canon(map(tuple, stream_jobs.preview_stream(spark, d).collect())) == canon(map(tuple, want))


def test_file_sizes_add_up_to_the_table(spark, data_root):
    sizes = stream_jobs.lake_file_sizes(spark, f"{data_root}/odd").collect()
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in sizes)
    assert sum(r["rows"] for r in sizes) == stream_jobs.stream_upsert(spark, f"{data_root}/odd").count()
