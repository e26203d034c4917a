"""Generated keys and table rules against a row-by-row walk."""

import datetime

import pytest
from pyspark.sql import functions as F

from changelake.operators import constraints
from changelake.operators.constraints import check_constraints, fill_generated_columns
from changelake.spec import BUS_REPORTS

SCHEMA = "row_seq bigint, record_id bigint, id int, routeId int, directionId string, predictable boolean, " \
         "secsSinceReport int, kph int, heading int, lat double, lon double, leadingVehicleId int"


def incoming(spark):
    keys = [None, 105, None, None, 50, None, 200, None, None, 105, None]
    rows = []
    for i, k in enumerate(keys):
        rows.append((i + 1, k, None if i == 3 else 1, 7, "x" * 41 if i == 5 else "é" * 40, True, 1, 10, None, 1.0, 2.0, None))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket", [2, 3, 1_000_000])
def test_generated_keys_follow_counter(spark, monkeypatch, bucket):
    monkeypatch.setattr(constraints, "ROWS_PER_BUCKET", bucket)
    now = datetime.datetime(2026, 3, 10)
    df = incoming(spark)
    out = fill_generated_columns(df, BUS_REPORTS, "row_seq", 100, now)
    got = {r["row_seq"]: r["record_id"] for r in out.collect()}
    counter, want = 100, {}
    for r in sorted(df.collect(), key=lambda r: r["row_seq"]):
        if r["record_id"] is None:
            counter += 1
            want[r["row_seq"]] = counter
        else:
            counter = max(counter, r["record_id"])
            want[r["row_seq"]] = r["record_id"]
    assert got == want
    assert {r["event_time"] for r in out.collect()} == {now}


def test_violations(spark):
    now = datetime.datetime(2026, 3, 10)
    filled = fill_generated_columns(incoming(spark), BUS_REPORTS, "row_seq", 100, now)
    existing = spark.createDataFrame([(201,)], "record_id bigint")
    got = {r["row_seq"]: r["violations"] for r in check_constraints(filled, BUS_REPORTS, "row_seq", existing).collect()}
    assert got[4] == ["null_id"]
    assert got[6] == ["directionId_too_long"]
    assert got[1] == []  # 40 accented characters are within the limit
    # keys: 101, 105, 106, 107, 50, 108, 200, 201 (stored), 202, 105 (repeat), 203
    assert got[8] == ["duplicate_key"] and got[10] == ["duplicate_key"]
    assert sum(1 for v in got.values() if "duplicate_key" in v) == 2


def test_given_times_stay(spark):
    given = incoming(spark).selectExpr("*", "if(row_seq % 2 = 0, null, timestamp_ntz'2020-01-01 00:00:00') event_time")
    out = fill_generated_columns(given, BUS_REPORTS, "row_seq", 100, datetime.datetime(2026, 3, 10))
    assert out.columns == given.columns
    assert {r["row_seq"] % 2: r["event_time"] for r in out.collect()} == {0: None, 1: datetime.datetime(2020, 1, 1)}


def test_a_key_sent_again_and_again_spreads_over_all_tasks(spark):
    rows = spark.range(8000).selectExpr("id row_seq", "if(id % 2 = 0, 7, id) record_id").withColumns(
        {f.name: F.lit(1).cast(f.logical) for f in BUS_REPORTS.fields if f.name not in ("record_id", "event_time")}
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = check_constraints(rows, BUS_REPORTS, "row_seq", spark.createDataFrame([(9,)], "record_id bigint"))
        tasks = found.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count_if(F.array_contains("violations", "duplicate_key"))).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 8 and max(t[1] for t in tasks) < 1.3 * 1000
    assert sum(t[2] for t in tasks) == 4000 + 1  # key 7 has 4001 rows, all but the first repeat it; key 9 is stored
