"""Parsing and classifying change envelopes, including deliberately broken values."""

import json


from changelake.functions.envelope import parse_changes, plain_after_image, usable_images
from changelake.spec import BUS_REPORTS
from tests.helpers import envelope, records, report


def classify(spark, values):
    recs = records(spark, [(0, i, v) for i, v in enumerate(values)])
    return {r["offset"]: r for r in parse_changes(recs, BUS_REPORTS, before="all", field_names=True).collect()}


def test_reasons_in_order(spark):
    good = report(1, 7, 10, 1000)
    # Made-up broken values, one per reason.
    values = [
        None,
        "",
        '{"payload": {"after": ',
        json.dumps({"before": None, "after": good}),
        envelope("d", None, before=good),
        envelope("u", dict(good, kph="12")),
        envelope("c", {k: v for k, v in good.items() if k != "record_id"}),
        envelope("c", {("RouteId" if k == "routeId" else k): v for k, v in good.items()}),
        envelope("c", dict(good, event_time=None)),
        envelope("c", good),
        "[1, 2]",
    ]
    got = classify(spark, values)
    reasons = [got[i]["reason"] for i in range(len(values))]
    assert reasons == ["tombstone", "empty", "malformed", "no_payload", "delete", "bad_type",
                       "null_key", "null_partition", "null_ordering", None, "malformed"]


def test_field_typing(spark):
    base = report(1, 7, 10, 1000)
    cases = {
        "quoted int": (dict(base, kph="10"), "kph"),
        "int overflow": (dict(base, kph=3000000000), "kph"),
        "boolean in int": (dict(base, heading=True), "heading"),
        "fraction in int": (dict(base, heading=1.5), "heading"),
        "number in text": (dict(base, directionId=5), "directionId"),
        "text in double": (dict(base, lat="47.1"), "lat"),
        "flag out of range": (dict(base, predictable=2), "predictable"),
    }
    values = [envelope("c", img) for img, _ in cases.values()]
    got = classify(spark, values)
    for i, (name, (_, field)) in enumerate(cases.items()):
        assert got[i]["reason"] == "bad_type", name
        assert got[i]["after_broken"] == [field], name
        assert got[i]["after"][field] is None, name


def test_lenient_flags_and_numbers(spark):
    img = dict(report(1, 7, 10, 1000), predictable=True, lat=47, lon=7.123456789012345, occupancy=3)
    got = classify(spark, [envelope("u", img), envelope("u", dict(img, predictable=False))])
    assert got[0]["reason"] is None and got[0]["after"]["predictable"] == 1
    assert got[1]["after"]["predictable"] == 0
    assert got[0]["after"]["lat"] == 47.0 and got[0]["after"]["lon"] == 7.123456789012345
    assert "occupancy" in got[0]["after_fields"]


def test_unicode_text_kept_exactly(spark):
    # Made-up direction text with accents, non-Latin letters and edge spaces.
    text = "  Zürich → 東京 "
    got = classify(spark, [envelope("c", dict(report(1, 7, 10, 1000), directionId=text))])
    assert got[0]["after"]["directionId"] == text


def test_plain_schema_nulls_mistyped_fields(spark):
    img = dict(report(1, 7, 10, 1000), predictable=True, kph="12")
    recs = records(spark, [(0, 0, envelope("c", img)), (0, 1, None)])
    rows = plain_after_image(recs, BUS_REPORTS).collect()
    first = [r for r in rows if r["record_id"] == 1][0]
    assert first["predictable"] is None and first["kph"] is None and first["routeId"] == 7
    assert any(all(v is None for v in r) for r in rows)


def test_filter_does_not_repeat_parse(spark, capsys):
    recs = records(spark, [(0, 0, envelope("c", report(1, 7, 10, 1000)))])
    usable_images(parse_changes(recs, BUS_REPORTS), BUS_REPORTS).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("VariantExpressionEvalUtils.parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_text_after_the_json_object_is_malformed(spark):
    good = envelope("c", report(1, 7, 10, 1000))
    # made-up broken messages: a second value, stray text, one brace too many, and the parser's own end marker
    texts = [good, good + " ", good + " xyz", good + good, good + "}", good + ',"~end~"', "1", '"x"']
    rows = parse_changes(records(spark, [(0, k, t) for k, t in enumerate(texts)]), BUS_REPORTS)
    assert [r["reason"] for r in rows.orderBy("offset").collect()] == [None, None, *["malformed"] * 6]
