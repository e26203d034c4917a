"""Jobs over the stored lake table and its version history, and batch merges into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.wire import to_logical_types
from changelake.functions.wire import to_wire_types
from changelake.operators import history
from changelake.operators.merge import current_rows, latest_per_key, mirror_merge, upsert as merge
from changelake.plans.common import REPORT_COLUMNS, SPEC, lake_versions, stored_columns, table
from changelake.plans.common import parsed
from changelake.functions.envelope import mirror_events
from changelake.plans.envelope_jobs import images
from changelake.session import work_dir, written
from changelake.operators.resync import resync, synced_schema
from changelake.operators.summary import HourlySummary
from changelake.sources.lake import read_table, read_touched_table, stored_schema, write_partitioned as write_folders, write_table

IDENTITY = ["batch_id", *SPEC.identity]


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_versions(spark, data_dir)


def _with_batch(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_COLUMNS, "seq", "batch_id")


def read_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake table now: per (routeId, record_id) its newest version."""
    return _with_batch(current_rows(versions(spark, data_dir), SPEC))


def read_as_of_commit(spark: SparkSession, data_dir: str, commit: int = 1230) -> DataFrame:
    """Time travel: the lake table as it stood after commit 1230."""
    return _with_batch(history.as_of_commit(versions(spark, data_dir), SPEC, commit))


def changes_between_commits(spark: SparkSession, data_dir: str, begin: int = 1236, end: int = 1247) -> DataFrame:
    """Incremental read: rows changed by commits in (1236, 1247], newest version each."""
    return _with_batch(history.changes_between(versions(spark, data_dir), SPEC, begin, end))


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval (commit time to the next version's commit time) of every stored version."""
    return history.version_intervals(versions(spark, data_dir), SPEC)


def retain_versions(spark: SparkSession, data_dir: str, commits: int = 2) -> DataFrame:
    """The history after a cleaner that keeps the last two commits readable."""
    return history.retain_versions(versions(spark, data_dir), SPEC, commits)


def compact_lake_markers(spark: SparkSession, data_dir: str, commits: int = 2) -> DataFrame:
    """A mirrored table's history, rewritten without the markers and versions that the last two commits don't need."""
    stored = f"{work_dir(spark, 'compact_markers')}/history"
    versions = table(spark, data_dir, "mirror_versions")
    write_table(versions, stored, SPEC, replace="all")
    before = spark.read.schema(versions.schema).parquet(stored)
    # Staged first: a table can't be overwritten while it is read.
    write_table(written(history.compact_markers(before, SPEC, commits), "compacted"), stored, SPEC, replace="all")
    return spark.read.schema(versions.schema).parquet(stored).select(*versions.columns)


def lake_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each commit changed in the mirrored table, stored by commit so that followers read only new ones."""
    path = f"{work_dir(spark, 'change_feed')}/feed"
    feed = history.change_feed(table(spark, data_dir, "mirror_versions"), SPEC)
    write_folders(feed, path, ["batch_id"], replace="all")
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def convert_from_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions with 0/1 back to booleans and epoch milliseconds back to zoneless datetimes."""
    v = versions(spark, data_dir).dropDuplicates(IDENTITY)
    return to_logical_types(v, SPEC).select("batch_id", *REPORT_COLUMNS)


def lake_latest_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record_id the stored version with the greatest (batch_id, seq), wherever its route."""
    return latest_per_key(versions(spark, data_dir), [SPEC.key], [F.desc("batch_id"), F.desc("seq")])


def reconcile_lake_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports missing from the lake, extra in it, or different from the source snapshot (with the columns)."""
    lake = to_logical_types(lake_latest_per_report(spark, data_dir), SPEC).select(*REPORT_COLUMNS)
    source = table(spark, data_dir, "bus_status").select(*REPORT_COLUMNS)
    key = SPEC.key
    others = [c for c in REPORT_COLUMNS if c != key]
    j = lake.select(F.col(key), F.struct(*others).alias("l")).join(
        source.select(F.col(key), F.struct(*others).alias("s")), key, "full"
    )
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("l").getField(c).eqNullSafe(F.col("s").getField(c)), F.lit(c)) for c in others])
    )
    status = (
        F.when(F.col("l").isNull(), F.lit("missing"))
        .when(F.col("s").isNull(), F.lit("extra"))
        .when(F.size(diffs) > 0, F.lit("differs"))
    )
    empty = F.array().cast("array<string>")
    out = j.select(
        key, status.alias("status"), F.when(F.col("l").isNull() | F.col("s").isNull(), empty).otherwise(diffs).alias("diff_columns")
    )
    return out.where(F.col("status").isNotNull())


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table at the last commit: 12 report columns and seq."""
    return current_rows(versions(spark, data_dir), SPEC).select(*stored_columns("bigint"))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival policy: the precombined batch replaces stored rows of the same (routeId, record_id)."""
    batch = images(spark, data_dir).select(*stored_columns("bigint"))
    return merge(current_table(spark, data_dir), batch, SPEC, "arrival")


def upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time policy: a stored row is replaced only by an image with a greater (event_time, seq)."""
    batch = images(spark, data_dir).select(*stored_columns("bigint"))
    return merge(current_table(spark, data_dir), batch, SPEC, "event_time")


def upsert_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror policy: identity record_id alone, newest seq wins, deletes applied."""
    current = lake_latest_per_report(spark, data_dir).select(*stored_columns("bigint"))
    out = mirror_merge(current, mirror_events(parsed(spark, data_dir), SPEC), SPEC)
    return out.select(*stored_columns("bigint"))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table by route, then replace only the routes the batch touches with the merge result."""
    work = work_dir(spark, "write_partitioned")
    base, stage = f"{work}/table", f"{work}/stage"
    schema = stored_schema(SPEC, key_type=T.LongType())
    write_table(current_table(spark, data_dir), base, SPEC, replace="all")
    batch = images(spark, data_dir).select(*stored_columns("bigint"))
    touched = read_touched_table(spark, base, schema, batch, SPEC)
    merge(touched, batch, SPEC, "arrival").write.mode("errorifexists").parquet(stage)
    write_table(spark.read.schema(schema).parquet(stage), base, SPEC)
    return read_table(spark, base, schema)


def policy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows on which the arrival and event-time policies pick different images."""
    current = current_table(spark, data_dir)
    img = written(images(spark, data_dir).select(*stored_columns("bigint")), "images")  # parsed once, merged twice
    arrival = merge(current, img, SPEC, "arrival")
    event = merge(current, img, SPEC, "event_time")
    a = arrival.select(*SPEC.identity, F.col("seq").alias("arrival_seq"), F.col("event_time").alias("arrival_event_time"))
    e = event.select(*SPEC.identity, F.col("seq").alias("event_time_seq"), F.col("event_time").alias("event_time_event_time"))
    j = a.join(e, SPEC.identity, "full").where(~F.col("arrival_seq").eqNullSafe(F.col("event_time_seq")))
    return j.select("routeId", "record_id", "arrival_seq", "event_time_seq", "arrival_event_time", "event_time_event_time")


def hourly_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic applied in hourly micro-batches, in hour order, under the arrival policy.

    Applying batches in order under the arrival policy keeps, per identity, the
    image of the latest batch that holds one, and within that batch the image
    with the greatest (event_time, offset). That is one ordering per identity
    (hour, event_time, offset), so all hours are merged in a single shuffle
    instead of one table rewrite per hour; the result is written by route.
    """
    img = _images_with_hour(spark, data_dir)
    won = latest_per_key(img, SPEC.identity, [F.desc("_hour"), F.desc("event_time"), F.desc("seq")])
    path = f"{work_dir(spark, 'hourly_batch_upsert')}/table"
    write_table(won.select(*stored_columns("int")), path, SPEC, replace="all")
    return read_table(spark, path, stored_schema(SPEC))


def _images_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(spark, data_dir)
    return p.where(F.col("reason").isNull()).select(
        *[F.col("after").getField(n).alias(n) for n in REPORT_COLUMNS],
        F.col("offset").alias("seq"),
        F.floor(F.unix_seconds("timestamp") / 3600).alias("_hour"),
    )


def refresh_route_summary(spark: SparkSession, data_dir: str, start: int = 1236) -> DataFrame:
    """Reports and mean speed per route and hour: stored as of commit 1236, then brought up to date from later commits."""
    summary = HourlySummary(spark, work_dir(spark, "route_summary"), SPEC, "kph")
    history_rows = versions(spark, data_dir)
    summary.start(history_rows, start)
    summary.refresh(history_rows)
    return summary.read()


def resync_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table of the earlier snapshot, brought in line with the current one; only key ranges that differ are rewritten."""
    path = f"{work_dir(spark, 'resync')}/table"
    for commit, name in enumerate(("bus_status_earlier", "bus_status"), 1):
        resync(spark, path, to_wire_types(table(spark, data_dir, name), SPEC), SPEC, commit)
    return read_table(spark, path, synced_schema(SPEC)).withColumn("commit_id", F.col("commit_id").cast("int"))
