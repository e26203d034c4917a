"""Source transactions take effect whole, whatever batches, restarts and crashes split them."""

import json

import pytest

from changelake.plans.common import BUS_TOPIC, TRAM_TOPIC, TRANSACTION_TOPIC
from changelake.plans.stream_jobs import run_transactions
from changelake.sources.topic import TopicSource
from tests.helpers import envelope, records, report


def change(key, kph, tx=None, order=None, route=7, op="u"):
    text = json.loads(envelope(op, report(key, route, kph, 1000) if op != "d" else None, before=report(key, route, 0, 1000)))
    text["payload"]["transaction"] = tx and {"id": tx, "total_order": order, "data_collection_order": order}
    return json.dumps(text)


def end(tx, count):
    return json.dumps({"payload": {"status": "END", "id": tx, "event_count": count}})


def deliver(spark, work, on_published=None, **topics):
    for topic, rows in topics.items():
        name = {"bus": BUS_TOPIC, "tram": TRAM_TOPIC, "tx": TRANSACTION_TOPIC}[topic]
        records(spark, rows, topic=name).write.mode("append").parquet(f"{work}/topic")
    source = TopicSource(path=f"{work}/topic", topics=(BUS_TOPIC, TRAM_TOPIC, TRANSACTION_TOPIC))
    return sorted((r["table_name"][:-7], r["record_id"], r["kph"], r["seq"]) for r in run_transactions(spark, source, work, on_published).collect())


def test_a_transaction_waits_for_all_its_changes_in_both_tables(spark, workdir):
    first = deliver(spark, workdir, bus=[(0, 10, change(1, 10)), (0, 11, change(1, 11, "a", 1)), (0, 12, change(2, 12, "b", 1))], tx=[(0, 1, end("a", 2))])
    assert first == [("bus", 1, 10, 10)]
    # a newer change outside any transaction is applied at once; b has ended but lacks nothing, a still lacks its tram change
    second = deliver(spark, workdir, bus=[(0, 13, change(1, 13))], tx=[(0, 2, end("b", 1))])
    assert second == [("bus", 1, 13, 13), ("bus", 2, 12, 12)]

    def crash(batch_id):
        raise RuntimeError("simulated crash")

    rest = {"tram": [(0, 50, change(1, 50, "a", 2))]}
    with pytest.raises(Exception, match="simulated crash"):
        deliver(spark, workdir, crash, **rest)
    # the released change of report 1 is older than the one applied meanwhile
    third = deliver(spark, workdir)
    assert third == [("bus", 1, 13, 13), ("bus", 2, 12, 12), ("tram", 1, 50, 50)]
    # a copy that the producer sent again belongs to the finished transaction
    fourth = deliver(spark, workdir, tram=[(0, 51, change(1, 50, "a", 2))])
    assert fourth == [("bus", 1, 13, 13), ("bus", 2, 12, 12), ("tram", 1, 50, 51)]


def test_spoiled_and_repeated_changes_do_not_complete_a_transaction(spark, workdir):
    spoiled = change(2, "12", "a", 2)
    rows = deliver(spark, workdir, bus=[(0, 1, change(1, 1, "a", 1)), (0, 2, change(1, 1, "a", 1)), (0, 3, spoiled)], tx=[(0, 1, end("a", 2))])
    assert rows == []
    rows = deliver(spark, workdir, bus=[(0, 4, change(2, 12, "a", 2, op="d"))])
    assert rows == [("bus", 1, 1, 2)]
