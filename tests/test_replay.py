"""Repaired records, against a plain Python reading of the same topic."""

import json

import pytest

from changelake.functions.envelope import parse_changes
from changelake.plans import stream_jobs
from changelake.plans.common import BUS_TOPIC, SPEC
from changelake.streaming.lake_sink import LakeSink
from changelake.streaming.replay import repair_records, replay_rejects
from tests.helpers import FIELDS, envelope, records, report

INTEGERS = [f.name for f in SPEC.fields if f.wire in ("int", "millis")]


def typed(field, v):
    """(value in its stored type, whether it fits)."""
    whole = isinstance(v, int) and not isinstance(v, bool)
    if v is None:
        return None, True
    if field.wire == "string":
        return v, isinstance(v, str)
    if field.wire == "double":
        return v, whole or isinstance(v, float)
    if field.wire == "flag":
        return int(v) if v in (0, 1) else None, v in (0, 1) and not isinstance(v, float)
    return v, whole and (field.wire == "millis" or -(2**31) <= v < 2**31)


def event(value, key, repair):
    """The record's image, ``(record_id, None)`` for a delete, or None."""
    try:
        top = json.loads(value or b"")
    except ValueError:
        return None
    p = top.get("payload") if isinstance(top, dict) else None
    if repair and isinstance(top, dict) and not isinstance(p, dict) and "op" in top:
        p = top
    if not isinstance(p, dict):
        return None
    if p.get("op") == "d":
        found = p.get("before") or {}
        return (found["record_id"], None) if isinstance(found.get("record_id"), int) else None
    after = p.get("after")
    if not isinstance(after, dict):
        return None
    if repair:
        for name in FIELDS:
            if name not in after and (other := [k for k in after if k.lower() == name.lower()]):
                after[name] = after[other[0]]
            if name in INTEGERS and isinstance(after.get(name), str) and after[name].isascii() and after[name].isdigit():
                after[name] = int(after[name])
        if after.get("record_id") is None:
            after["record_id"] = json.loads(key)["payload"]["record_id"]
    values = [typed(f, after.get(f.name)) for f in SPEC.fields]
    row = {f.name: v for f, (v, _) in zip(SPEC.fields, values, strict=True)}
    if not all(ok for _, ok in values) or None in (row["record_id"], row["routeId"], row["event_time"]):
        return None
    return row["record_id"], row


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_table_matches_a_plain_reading(spark, data_root, scale):
    newest, repaired = {}, 0
    for r in spark.read.parquet(f"{data_root}/{scale}/change_records.parquet").where(f"topic = '{BUS_TOPIC}'").collect():
        plain = event(r["value"], r["key"], repair=False)
        found = plain or event(r["value"], r["key"], repair=True)
        repaired += found is not None and plain is None
        if found:
            at = (r["offset"], r["partition"])
            newest[found[0]] = max(newest.get(found[0], ((-1, 0), None)), (at, found[1]), key=lambda e: e[0])
    want = sorted((*image.values(), at[0]) for at, image in newest.values() if image)
    got = sorted(tuple(r) for r in stream_jobs.replay_rejects(spark, f"{data_root}/{scale}").collect())
    assert repaired > 0 and repr(got) == repr(want)


def test_each_repair_and_nothing_else(spark):
    good = report(5, 7, 10, 1000)
    other_case = {("RouteId" if k == "routeId" else k): v for k, v in good.items()}
    bare = json.dumps(json.loads(envelope("c", good))["payload"])
    cases = [  # text, and the reason that is left
        (bare, None), (envelope("c", other_case), None), (envelope("c", good | {"kph": "0042"}), None),
        (envelope("c", {k: v for k, v in good.items() if k != "record_id"}), None), (envelope("c", good | {"record_id": None}), None),
        (envelope("c", good | {"kph": "4 2"}), "bad_type"), (envelope("c", good | {"kph": "9" * 12}), "bad_type"), (envelope("c", good | {"predictable": "1"}), "bad_type"),
        (envelope("c", other_case | {"routeId": None}), "null_partition"), ('{"payload": {"op"', "malformed"), ("", "empty"), (None, "tombstone"),
        ('{"x": 1}', "no_payload"), (envelope("c", good | {"directionId": 'quoted "\\ text'}).replace('"kph": 10', '"kph": "10"'), None),
    ]
    raw = parse_changes(records(spark, [(0, k, text) for k, (text, _) in enumerate(cases)]), SPEC).drop("value")
    raw = raw.selectExpr("topic", "partition", "offset", "timestamp", "reason", """cast('{"payload": {"record_id": 5}}' as binary) key""", "value_text")
    found = {r["offset"]: r for r in parse_changes(repair_records(raw, SPEC).drop("reason", "value_text"), SPEC).collect()}
    assert [found[k]["reason"] for k in range(len(cases))] == [reason for _, reason in cases]
    images = [found[k]["after"].asDict() for k, (_, reason) in enumerate(cases) if reason is None]
    assert images == [good, good, good | {"kph": 42}, good, good, good | {"directionId": 'quoted "\\ text'}]


def test_a_repaired_image_never_beats_a_later_delete(spark, workdir):
    sink = LakeSink(f"{workdir}/table", SPEC, f"{workdir}/stage", "mirror", rejects=f"{workdir}/rejects")
    spoiled = [(0, 10 * k, envelope("u", report(k, 7, "33", 1000))) for k in (1, 2)]
    gone = [(0, 15, envelope("d", None, before=report(1, 7, 10, 1000))), (0, 16, envelope("c", report(2, 7, 1, 1000))), (0, 17, "{")]
    sink(records(spark, spoiled + gone), 0)
    rows = lambda: sorted((r["record_id"], r["kph"], r["seq"]) for r in spark.read.parquet(sink.table).where("not _deleted").collect())
    for tag in ("once", "twice"):
        replay_rejects(spark, spark.read.parquet(sink.rejects), sink, f"{workdir}/left", tag)
        assert rows() == [(2, 33, 20)]
        assert [r["reason"] for r in spark.read.parquet(f"{workdir}/left").collect()] == ["malformed"]
