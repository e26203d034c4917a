"""Merge policies on a hand-sized example that separates all three."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.merge import mirror_merge, newest_images, upsert
from changelake.sources.lake import empty_table, stored_schema
from changelake.spec import BUS_REPORTS
from tests.helpers import FIELDS, report

# (batch, seq, op, record_id, routeId, kph, event_time)
EVENTS = [
    (0, 1, "c", 1, 7, 10, 1000), (0, 2, "u", 1, 7, 11, 1000), (0, 3, "c", 2, 7, 20, 5000),
    (0, 4, "u", 2, 7, 21, 4000), (0, 5, "c", 3, 7, 30, 5000), (0, 6, "c", 4, 7, 40, 5000),
    (0, 7, "c", 5, 9, 50, 5000), (1, 8, "u", 3, 7, 31, 2000), (1, 9, "u", 4, 8, 41, 6000),
    (1, 10, "d", 5, 9, 50, 5000),
]


def frame(spark, events):
    rows = []
    for batch, seq, op, rid, route, kph, et in events:
        r = report(rid, route, kph, et)
        rows.append(tuple(r[n] for n in FIELDS) + (seq, 0, op))
    schema = stored_schema(BUS_REPORTS).add("partition", T.IntegerType()).add("op", T.StringType())
    return spark.createDataFrame(rows, schema)


def result(df):
    return sorted((r["record_id"], r["routeId"], r["kph"]) for r in df.collect())


def apply_batches(spark, policy):
    table = empty_table(spark, stored_schema(BUS_REPORTS))
    for b in (0, 1):
        batch = frame(spark, [e for e in EVENTS if e[0] == b])
        images = batch.where(F.col("op") != "d")
        if policy == "mirror":
            table = mirror_merge(table, batch.withColumn("deleted", F.col("op") == "d"), BUS_REPORTS)
        else:
            table = upsert(table, images, BUS_REPORTS, policy)
        table = spark.createDataFrame(table.collect(), stored_schema(BUS_REPORTS))
    return result(table)


def test_arrival(spark):
    assert apply_batches(spark, "arrival") == [(1, 7, 11), (2, 7, 20), (3, 7, 31), (4, 7, 40), (4, 8, 41), (5, 9, 50)]


def test_event_time(spark):
    assert apply_batches(spark, "event_time") == [(1, 7, 11), (2, 7, 20), (3, 7, 30), (4, 7, 40), (4, 8, 41), (5, 9, 50)]


def test_mirror(spark):
    assert apply_batches(spark, "mirror") == [(1, 7, 11), (2, 7, 21), (3, 7, 31), (4, 8, 41)]


def test_batch_applied_twice_equals_once(spark):
    batch = frame(spark, EVENTS).where(F.col("op") != "d")
    once = upsert(empty_table(spark, stored_schema(BUS_REPORTS)), batch, BUS_REPORTS)
    twice = upsert(spark.createDataFrame(once.collect(), stored_schema(BUS_REPORTS)), batch, BUS_REPORTS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_null_overwrites_stored_value(spark):
    stored = frame(spark, [(0, 1, "c", 1, 7, 10, 1000)]).drop("partition", "op")
    update = frame(spark, [(1, 2, "u", 1, 7, 11, 900)]).withColumn("heading", F.lit(None).cast("int"))
    stored = stored.withColumn("heading", F.lit(90))
    out = upsert(stored, update.drop("partition", "op"), BUS_REPORTS).collect()
    assert len(out) == 1 and out[0]["heading"] is None and out[0]["kph"] == 11


def test_empty_batch_keeps_table(spark):
    # A stored table holds one row per (routeId, record_id).
    stored = frame(spark, [EVENTS[1], EVENTS[2], EVENTS[4]]).drop("partition", "op")
    empty = stored.where(F.lit(False))
    assert result(upsert(stored, empty, BUS_REPORTS)) == result(stored)


def test_precombine_plans_partial_top1(spark, capsys):
    newest_images(frame(spark, EVENTS), BUS_REPORTS).explain()
    plan = capsys.readouterr().out
    assert plan.count("WindowGroupLimit") == 2
