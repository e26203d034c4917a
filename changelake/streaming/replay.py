"""Repair rejected change records and merge them where they belong in the change order.

A repaired record is written as an envelope again and read by the same parser as any other, so it is
accepted by the same rules. It is merged at its own offset: a later change or delete of
the report still wins, and replaying it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.envelope import mirror_events, parse_changes
from changelake.session import written
from changelake.sources.topic import dedupe_copies
from changelake.spec import Field, TableSpec
from changelake.streaming.lake_sink import LakeSink


def _json(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _field_text(image: Column, names: Column, field: Field) -> Column:
    """A field's JSON text; it may stand under a name in another case, and digits may stand in quotes."""
    # only a field that is missing altogether is looked for under another name
    other = F.array_min(F.filter(names, lambda n: (F.lower(n) == field.name.lower()) & (n != field.name)))
    value = F.try_element_at(image, F.when(F.array_contains(names, field.name), F.lit(field.name)).otherwise(other))
    if field.wire not in ("int", "bigint", "millis"):
        return _json(value)
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    digits = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(digits, _json(value))


def repair_records(rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """`rejects` with ``value``: the envelope after repairs, or the old text where it can't be read.

    Repairs: an envelope without its wrapper; after-image fields under a name in another case; quoted digits in
    integer fields; a key missing from the image but present in the record's key.
    """
    # generators keep each parse from being copied into every use of it
    read = rejects.select("*", F.explode(F.array(F.when(F.col("reason") != "malformed", F.try_parse_json("value_text")))).alias("_v"))
    bare = (F.col("reason") == "no_payload") & F.try_variant_get("_v", "$.op", "string").isNotNull()
    read = read.select("*", F.explode(F.array(F.when(bare, F.col("_v")).otherwise(F.try_variant_get("_v", "$.payload", "variant")))).alias("_p"))
    read = read.withColumn("_after", F.try_variant_get("_p", "$.after", "map<string,variant>"))
    read = read.withColumn("_names", F.map_keys("_after"))
    key = F.try_variant_get(F.try_parse_json(F.col("key").cast("string")), f"$.payload.{spec.key}", "variant")
    texts = {f.name: _field_text(F.col("_after"), F.col("_names"), f) for f in spec.fields}
    texts[spec.key] = F.when(texts[spec.key] == "null", _json(key)).otherwise(texts[spec.key])
    image = F.concat(F.lit("{"), F.concat_ws(",", *(F.concat(F.lit(f'"{n}":'), t) for n, t in texts.items())), F.lit("}"))
    before, op = (_json(F.try_variant_get("_p", f"$.{name}", "variant")) for name in ("before", "op"))
    value = F.concat(F.lit('{"payload":{"op":'), op, F.lit(',"before":'), before, F.lit(',"after":'), F.coalesce(image, F.lit("null")), F.lit("}}"))
    return read.withColumn("value", F.when(F.col("_p").isNotNull(), value).otherwise(F.col("value_text")).cast("binary")).select(*rejects.columns, "value")


def replay_rejects(spark: SparkSession, rejects: DataFrame, sink: LakeSink, still_rejected: str, tag: str) -> None:
    """Merge what can be repaired into the sink's mirrored table; write the rest, with its reason, to `still_rejected`.

    `tag` names this replay: one that died is taken up again under its tag.
    """
    repaired = repair_records(dedupe_copies(rejects), sink.spec).withColumnRenamed("value_text", "old_text").drop("reason")
    parsed = parse_changes(repaired, sink.spec)
    parsed = written(parsed.select("topic", "partition", "offset", "timestamp", "key", "old_text", "reason", "before", "after"), "repaired-records")
    sink.load(spark, mirror_events(parsed, sink.spec), tag)
    applied = (F.col("reason") == "delete") & F.col("before").getField(sink.spec.key).isNotNull()
    left = parsed.where(F.col("reason").isNotNull() & ~applied)
    left.select("topic", "partition", "offset", "timestamp", "reason", "key", F.col("old_text").alias("value_text")).write.mode("overwrite").parquet(still_rejected)
