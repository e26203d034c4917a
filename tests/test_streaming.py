"""The upsert stream end to end on small made-up topics: replay, recovery, mirror and pruning."""

import dataclasses
import pathlib

import pytest
from pyspark.sql import functions as F

from changelake.functions.envelope import parse_changes, usable_images
from changelake.plans.stream_jobs import lake_file_sizes, run_history
from changelake.sources.lake import read_table, read_touched, stored_schema
from changelake.sources.topic import TopicSource, kafka_start
from changelake.spec import BUS_REPORTS
from changelake.streaming.lake_sink import LakeSink
from changelake.streaming.runner import run_until_done, stream_upsert
from tests.helpers import envelope, records, report

ONCE = {"availableNow": True}


def land(spark, path, rows):
    records(spark, rows).write.mode("append").parquet(path)


def run(spark, work, policy="arrival", on_published=None, spec=BUS_REPORTS, **source):
    src = TopicSource(path=f"{work}/topic", topics=("fleetcdc.transit.bus_status",), **source)
    q = stream_upsert(spark, src, f"{work}/table", spec, f"{work}/ckpt", name=None, trigger=ONCE,
                      policy=policy, rejects=f"{work}/rejects", on_published=on_published)
    run_until_done(q)
    return read_table(spark, f"{work}/table", stored_schema(BUS_REPORTS, markers=policy == "mirror"))


def table_rows(df):
    return sorted((r["record_id"], r["routeId"], r["kph"], r["seq"]) for r in df.collect())


def test_stream_upsert_and_rejects(spark, workdir):
    land(spark, f"{workdir}/topic", [
        (0, 10, envelope("c", report(1, 7, 10, 1000))),
        (0, 11, envelope("u", report(1, 7, 11, 1000))),
        (0, 11, envelope("u", report(1, 7, 11, 1000))),  # landed twice
        (1, 10, envelope("c", report(2, 8, 20, 1000))),
        (1, 11, envelope("d", None, before=report(2, 8, 20, 1000))),
        (1, 12, None),
        (1, 13, '{"payload": '),
    ])
    out = run(spark, workdir)
    assert table_rows(out) == [(1, 7, 11, 11), (2, 8, 20, 10)]
    rejects = spark.read.parquet(f"{workdir}/rejects")
    assert sorted(r["reason"] for r in rejects.collect()) == ["delete", "malformed", "tombstone"]


def test_restart_reads_only_new_records(spark, workdir):
    land(spark, f"{workdir}/topic", [(0, 10, envelope("c", report(1, 7, 10, 1000)))])
    run(spark, workdir)
    again = run(spark, workdir)
    assert table_rows(again) == [(1, 7, 10, 10)]
    land(spark, f"{workdir}/topic", [(0, 11, envelope("u", report(1, 7, 12, 500)))])
    # arrival policy: the later batch wins although its event time is older
    assert table_rows(run(spark, workdir)) == [(1, 7, 12, 11)]


def test_crash_after_publish_replays_same_result(spark, workdir):
    land(spark, f"{workdir}/topic", [(0, 10, envelope("c", report(1, 7, 10, 1000))),
                                      (0, 11, envelope("c", report(2, 9, 20, 1000)))])

    def crash(batch_id):
        raise RuntimeError("simulated crash")

    with pytest.raises(Exception):
        run(spark, workdir, on_published=crash)
    assert table_rows(run(spark, workdir)) == [(1, 7, 10, 10), (2, 9, 20, 11)]


def test_untouched_routes_keep_their_files(spark, workdir):
    land(spark, f"{workdir}/topic", [(0, 10, envelope("c", report(1, 7, 10, 1000))),
                                      (0, 11, envelope("c", report(2, 9, 20, 1000)))])
    run(spark, workdir)
    before = sorted(r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{workdir}/table/routeId=9").select("path").collect())
    land(spark, f"{workdir}/topic", [(0, 12, envelope("u", report(1, 7, 11, 1000)))])
    run(spark, workdir)
    after = sorted(r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{workdir}/table/routeId=9").select("path").collect())
    assert before == after


def test_mirror_moves_and_deletes(spark, workdir):
    land(spark, f"{workdir}/topic", [
        (0, 10, envelope("c", report(1, 7, 10, 1000))),
        (0, 11, envelope("c", report(2, 5, 20, 1000))),
        (0, 12, envelope("c", report(3, 7, 30, 1000))),
    ])
    run(spark, workdir, policy="mirror")
    land(spark, f"{workdir}/topic", [
        (0, 13, envelope("u", report(1, 8, 11, 1000), before=report(1, 7, 10, 1000))),
        (0, 14, envelope("d", None, before=report(2, 5, 20, 1000))),
    ])
    out = run(spark, workdir, policy="mirror")
    assert table_rows(out) == [(1, 8, 11, 13), (3, 7, 30, 12)]
    # route 5 lost its only row: its partition holds nothing live any more
    assert read_table(spark, f"{workdir}/table", stored_schema(BUS_REPORTS, markers=True), where=F.col("routeId") == 5).count() == 0


def test_start_offsets_and_latest(spark, workdir):
    topic = f"{workdir}/topic"
    land(spark, topic, [(0, 10, envelope("c", report(1, 7, 10, 1000))),
                        (0, 11, envelope("c", report(2, 7, 20, 1000)))])
    src = dict(path=topic)

    def start(name, start):
        work = f"{workdir}/{name}"
        q = stream_upsert(spark, TopicSource(topics=("fleetcdc.transit.bus_status",), start=start, **src),
                          f"{work}/table", BUS_REPORTS, f"{work}/ckpt", name=None, trigger=ONCE)
        run_until_done(q)
        return table_rows(read_table(spark, f"{work}/table", stored_schema(BUS_REPORTS)))

    assert start("explicit", {0: 11}) == [(2, 7, 20, 11)]
    assert start("latest", "latest") == []


def test_read_routes_prunes_partitions(spark, workdir, capsys):
    land(spark, f"{workdir}/topic", [(0, 10, envelope("c", report(1, 150, 10, 1000))),
                                      (0, 11, envelope("c", report(2, 250, 20, 1000)))])
    run(spark, workdir)
    df = read_table(spark, f"{workdir}/table", stored_schema(BUS_REPORTS), where=F.col("routeId").between(100, 199))
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(routeId" in plan and "routeId#" in plan
    assert table_rows(df) == [(1, 150, 10, 10)]


def test_preview_prints_every_record(spark, workdir):
    land(spark, f"{workdir}/topic", [
        (0, 10, envelope("c", report(1, 7, 10, 1000))),
        (0, 10, envelope("c", report(1, 7, 10, 1000))),  # landed twice: shown twice
        (0, 11, None),
    ])
    from changelake.streaming.runner import preview_stream

    src = TopicSource(path=f"{workdir}/topic", topics=("fleetcdc.transit.bus_status",))
    q = preview_stream(spark, src, BUS_REPORTS, sink="memory", queryName="preview_rows")
    q.processAllAvailable()
    q.stop()
    rows = spark.table("preview_rows").collect()
    assert len(rows) == 3
    assert sorted((r["record_id"], r["kph"]) for r in rows if r["record_id"] is not None) == [(1, 10), (1, 10)]


def test_history_keeps_a_record_once_when_a_later_batch_delivers_it_again(spark, workdir):
    topic = f"{workdir}/topic"
    source = TopicSource(path=topic, topics=("fleetcdc.transit.bus_status",))
    first = (0, 10, envelope("c", report(1, 7, 10, 1000)))
    land(spark, topic, [first])
    before = run_history(spark, source, workdir).collect()
    land(spark, topic, [first])
    assert run_history(spark, source, workdir).collect() == before
    land(spark, topic, [first, (0, 11, first[2]), (1, 10, first[2])])  # equal content elsewhere is no copy
    after = run_history(spark, source, workdir)
    assert sorted((r["partition"], r["seq"]) for r in after.collect()) == [(0, 10), (0, 11), (1, 10)]
    assert after.where("partition = 0 and seq = 10").collect() == before


def test_new_partitions_are_read_after_a_start_at_latest(spark, workdir):
    topic = f"{workdir}/topic"
    land(spark, topic, [(0, 10, envelope("c", report(1, 7, 10, 1000)))])
    assert table_rows(run(spark, workdir, start="latest")) == []
    land(spark, topic, [(0, 11, envelope("c", report(2, 7, 20, 1000))), (3, 0, envelope("c", report(3, 7, 30, 1000)))])
    assert table_rows(run(spark, workdir, start="latest")) == [(2, 7, 20, 11), (3, 7, 30, 0)]


def test_an_empty_topic_is_read_after_a_start_at_latest(spark, workdir):
    land(spark, f"{workdir}/topic", [])
    assert table_rows(run(spark, workdir, start="latest")) == []
    land(spark, f"{workdir}/topic", [(0, 0, envelope("c", report(1, 7, 10, 1000)))])
    assert table_rows(run(spark, workdir, start="latest")) == [(1, 7, 10, 0)]


def test_a_start_by_instant_skips_older_records_of_quiet_partitions(spark, workdir):
    land(spark, f"{workdir}/topic", [(0, 10, envelope("c", report(1, 7, 10, 1000))), (1, 90, envelope("c", report(2, 7, 20, 1000)))])
    start = "2026-03-02T00:01:00"  # after offset 10's time, before offset 90's
    assert table_rows(run(spark, workdir, start=start)) == [(2, 7, 20, 90)]
    land(spark, f"{workdir}/topic", [(0, 100, envelope("c", report(3, 7, 30, 1000)))])
    assert table_rows(run(spark, workdir, start=start)) == [(2, 7, 20, 90), (3, 7, 30, 100)]


def test_kafka_start_options():
    start = lambda s: kafka_start(TopicSource(format="kafka", topics=("t",), start=s))
    assert start("latest") == {"startingOffsets": "latest"}
    assert start({0: 11}) == {"startingOffsets": '{"t": {"0": 11}}'}
    assert start("2026-03-02T00:00:01")["startingTimestamp"] == "1772409601000"


def test_mirror_leaves_the_route_of_an_earlier_move_alone(spark, workdir):
    def files():
        return {p.name for p in pathlib.Path(workdir, "table", "routeId=7").rglob("*.parquet")}

    for offset, route in ((10, 7), (11, 8)):
        land(spark, f"{workdir}/topic", [(0, offset, envelope("u", report(1, route, offset, 1000)))])
        run(spark, workdir, policy="mirror")
    before = files()
    land(spark, f"{workdir}/topic", [(0, 12, envelope("u", report(1, 8, 12, 1000)))])
    assert table_rows(run(spark, workdir, policy="mirror")) == [(1, 8, 12, 12)]
    assert files() == before


def test_a_load_that_dies_while_publishing_is_published_again(spark, workdir):
    rows = parse_changes(records(spark, [(0, 1, envelope("c", report(1, 7, 10, 1000)))]), BUS_REPORTS)
    images = usable_images(rows, BUS_REPORTS)

    def die(_):
        raise RuntimeError("stopped")

    sink = LakeSink(f"{workdir}/table", BUS_REPORTS, f"{workdir}/stage", on_published=die)
    with pytest.raises(RuntimeError):
        sink.load(spark, images, "first")
    sink.on_published = None
    sink.load(spark, images.limit(0), "first")  # the stage counts, not what a retry would compute
    assert table_rows(read_table(spark, f"{workdir}/table", stored_schema(BUS_REPORTS))) == [(1, 7, 10, 1)]


def test_touched_partitions_are_exact_at_any_number(spark, workdir):
    schema = "a int, b int, v int"
    rows = spark.range(25_000).selectExpr("cast(id % 50 as int) a", "cast(id / 50 as int) b", "1 v")
    table = f"{workdir}/pairs"
    rows.where("a < 4 and b < 4").write.partitionBy("a", "b").parquet(table)
    touched = rows.where("a != b")
    got = read_touched(spark, table, spark.createDataFrame([], schema).schema, touched, ["a", "b"])
    assert sorted((r.a, r.b) for r in got.collect()) == [(a, b) for a in range(4) for b in range(4) if a != b]


def stored_files(workdir):
    """Data files of the table by folder (relative to it)."""
    table = pathlib.Path(workdir, "table")
    found = {}
    for p in table.rglob("*.parquet"):
        found.setdefault(str(p.parent.relative_to(table)), set()).add(p.name)
    return found


@pytest.mark.parametrize("policy", ["arrival", "event_time", "mirror"])
def test_updating_one_report_rewrites_only_its_key_range(spark, workdir, policy):
    spec = dataclasses.replace(BUS_REPORTS, keys_per_range=100)
    keys = [5, 99, 100, 250, 299]
    land(spark, f"{workdir}/topic", [(0, 10 + i, envelope("c", report(k, route, 10, 1000))) for i, (k, route) in enumerate((k, r) for k in keys for r in (7, 8) if policy != "mirror" or r == 7)])
    before_rows = table_rows(run(spark, workdir, policy, spec=spec))
    before = stored_files(workdir)
    assert {f for f in before if f.startswith("routeId=7")} == {f"routeId=7/_range={k}" for k in (0, 1, 2)}
    land(spark, f"{workdir}/topic", [(0, 90, envelope("u", report(250, 7, 99, 2000)))])
    after_rows = table_rows(run(spark, workdir, policy, spec=spec))
    after = stored_files(workdir)
    assert {f for f in after if after[f] != before[f]} == {"routeId=7/_range=2"}
    assert after_rows == sorted([r for r in before_rows if r[:2] != (250, 7)] + [(250, 7, 99, 90)])


def test_a_mirrored_table_is_searched_for_keys_in_their_ranges_only(spark, workdir):
    spec = dataclasses.replace(BUS_REPORTS, keys_per_range=100)
    land(spark, f"{workdir}/topic", [(0, k, envelope("c", report(k, 7, 10, 1000))) for k in (1, 150, 250)])
    run(spark, workdir, "mirror", spec=spec)
    sink = LakeSink(f"{workdir}/table", spec, f"{workdir}/stage", "mirror")
    moved = spark.createDataFrame([(150,)], "record_id int")
    found = sink._stored_keys(spark, moved, sink._in_ranges_of(moved))
    assert [r["record_id"] for r in found.collect()] == [150]
    assert len(found.inputFiles()) == 3  # the table's files; the scan's partition filter leaves one
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_range" in plan or "PartitionFilters: [isnotnull(_range" in plan
    # a report that moves to another route leaves none behind, and the other ranges keep their files
    before = stored_files(workdir)
    land(spark, f"{workdir}/topic", [(0, 900, envelope("u", report(150, 8, 11, 2000)))])
    assert table_rows(run(spark, workdir, "mirror", spec=spec)) == [(1, 7, 10, 1), (150, 8, 11, 900), (250, 7, 10, 250)]
    after = stored_files(workdir)
    assert {f for f in after if after[f] != before.get(f)} == {"routeId=7/_range=1", "routeId=8/_range=1"}


def test_topic_table_in_several_files(spark, workdir):
    for offset, route in ((10, 7), (11, 7), (12, 8)):
        land(spark, f"{workdir}/change_records.parquet", [(0, offset, envelope("c", report(offset, route, 10, 1000)))])
    land(spark, f"{workdir}/older_change_records.parquet", [(0, 1, envelope("c", report(1, 9, 10, 1000)))])  # another table
    found = lake_file_sizes(spark, workdir).collect()
    assert sorted((r["routeId"], r["rows"]) for r in found) == [(7, 2), (8, 1)]
    assert all(r["files"] > 0 and r["bytes"] > 0 for r in found)
