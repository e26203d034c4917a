"""Decode, parse and classify JSON change envelopes.

A change record's value is UTF-8 JSON shaped like
``{"schema": ..., "payload": {"before": ROW, "after": ROW, "op": ..., "source": {...}}}``.
Each value is parsed once into a VARIANT, which keeps the JSON type of every
field, so the typing rules can be checked exactly: a quoted number, an integer
beyond the column's range or a boolean in an integer column breaks its type,
while ``true``/``false`` are accepted for boolean (flag) columns.

``parse_changes`` returns one row per record with the parsed envelope and the
first reason, if any, that stops the record from being merged. Records with no
reason are *usable images*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.spec import TableSpec

# Reasons a record cannot be merged, in the order they are tested.
REASONS = (
    "tombstone",
    "empty",
    "malformed",
    "no_payload",
    "delete",
    "bad_type",
    "null_key",
    "null_partition",
    "null_ordering",
)

_END = "~end~"

TRANSPORT = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def decode_value(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Message bytes as UTF-8 text, byte for byte; transport columns other than ``keep`` are dropped."""
    return records.select(*keep, F.col("value").cast("string").alias("value_text"))


def _path(name: str) -> str:
    return f"$['{name}']"


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _field(x: Column, t: Column, wire: str) -> tuple[Column, Column]:
    """Typed value (null unless present and well typed) and a broken-type flag for one JSON field."""
    present = x.isNotNull() & (t != "VOID")
    if wire == "int":
        val = F.try_variant_get(x, "$", "int")
        ok = (t == "BIGINT") & val.isNotNull()
    elif wire in ("bigint", "millis"):
        val = F.try_variant_get(x, "$", "bigint")
        ok = t == "BIGINT"
    elif wire == "double":
        val = F.try_variant_get(x, "$", "double")
        ok = t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")
    elif wire == "string":
        val = F.try_variant_get(x, "$", "string")
        ok = t == "STRING"
    elif wire == "flag":
        val = F.try_variant_get(x, "$", "int")
        ok = ((t == "BIGINT") & val.isin(0, 1)) | (t == "BOOLEAN")
    else:
        raise ValueError(f"unknown wire kind {wire!r}")
    return F.when(present & ok, val), F.coalesce(present & ~ok, F.lit(False))


def parse_changes(
    records: DataFrame, spec: TableSpec, before: str = "deletes", field_names: bool = False, payload_fields: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Parse every record's value against ``spec`` and classify it.

    ``before="deletes"`` types the before-image only for deletes (the merge
    needs it nowhere else); ``before="all"`` types it for every record.
    ``field_names=True`` also lists the after-image's field names.
    ``payload_fields`` reads further values of the payload: column name to (path, type).

    Adds to the input columns: ``value_text``, ``is_json_object``, ``is_envelope``
    (object with an object payload), ``op``, ``op_is_string``, ``source_db``,
    ``source_table``, ``source_ts_ms``, ``has_ddl``, ``after`` and ``before``
    (structs in wire types, null when absent or not an object),
    ``after_broken``/``before_broken`` (names of present fields that break their
    type), ``after_fields`` (the image's field names) and ``reason``.
    Works on batch and streaming frames alike; nothing here shuffles.
    """
    base = records.columns
    # The parse runs inside a generator, so filters on parsed columns are not
    # pushed below it, which would repeat the parse once per filter.
    parsed = records.withColumn("value_text", F.col("value").cast("string")).select(
        "*", F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), "value_text", F.lit(f',"{_END}"]'))))).alias("_env")
    )
    # The parser ignores text after a complete value, so the value is read as the
    # first of two array entries; anything between it and the marker shows.
    env = F.col("_env")
    alone = F.coalesce((F.try_variant_get(env, "$[1]", "string") == _END) & _get(env, "$[2]").isNull(), F.lit(False))
    payload = F.when(alone, _get(env, "$[0].payload"))
    top_obj = F.when(~alone, F.lit(False)).when(payload.isNotNull(), F.lit(True)).otherwise(_is_object(_get(env, "$[0]")))
    s1 = parsed.select(*base, "value_text", top_obj.alias("is_json_object"), payload.alias("_p"))

    p = F.col("_p")
    payload_obj = (
        F.when(p.isNull(), F.lit(False))
        .when(_get(p, "$.op").isNotNull() | _get(p, "$.after").isNotNull(), F.lit(True))
        .otherwise(_is_object(p))
    )
    s2 = s1.select(*base, "value_text", "is_json_object", (F.col("is_json_object") & payload_obj).alias("is_envelope"), "_p")

    is_env = F.col("is_envelope")
    op_v = _get(p, "$.op")
    after_v = _get(p, "$.after")
    before_v = _get(p, "$.before")
    ts_v = _get(p, "$.source.ts_ms")
    s3 = s2.select(
        *base,
        "value_text",
        "is_json_object",
        "is_envelope",
        F.when(is_env, F.try_variant_get(op_v, "$", "string")).alias("op"),
        F.coalesce(is_env & (F.schema_of_variant(op_v) == "STRING"), F.lit(False)).alias("op_is_string"),
        F.when(is_env, F.try_variant_get(p, "$.source.db", "string")).alias("source_db"),
        F.when(is_env, F.try_variant_get(p, "$.source.table", "string")).alias("source_table"),
        F.when(is_env & (F.schema_of_variant(ts_v) == "BIGINT"), F.try_variant_get(ts_v, "$", "bigint")).alias(
            "source_ts_ms"
        ),
        F.coalesce(is_env & _get(p, "$.ddl").isNotNull(), F.lit(False)).alias("has_ddl"),
        *[F.when(is_env, F.try_variant_get(p, path, kind)).alias(name) for name, (path, kind) in (payload_fields or {}).items()],
        F.when(is_env & _is_object(after_v), after_v).alias("_after"),
        F.when(is_env & _is_object(before_v), before_v).alias("_before"),
    )

    keep3 = [c for c in s3.columns if c not in ("_after", "_before")]
    if before == "deletes":
        s3 = s3.withColumn("_before", F.when(F.col("op") == "d", F.col("_before")))
    elif before != "all":
        raise ValueError(f"before must be 'all' or 'deletes', not {before!r}")
    if field_names:
        after_keys = F.map_keys(F.try_variant_get(F.col("_after"), "$", "map<string,variant>"))
    else:
        after_keys = F.lit(None).cast("array<string>")
    # One projection types both images. Each field's variant and its JSON type
    # appear several times below; subexpression elimination computes them once,
    # and keeping them out of separate columns keeps the node narrow enough for
    # whole-stage code generation.
    out = {}
    for img in ("after", "before"):
        values, broken = [], []
        for f in spec.fields:
            x = _get(F.col(f"_{img}"), _path(f.name))
            val, bad = _field(x, F.schema_of_variant(x), f.wire)
            values.append(val.cast(f.wire_type).alias(f.name))
            broken.append(F.lit(None).cast("string") if f.lenient else F.when(bad, F.lit(f.name)))
        out[img] = F.when(F.col(f"_{img}").isNotNull(), F.struct(*values))
        # array_except drops the nulls (in order) and, unlike array_compact, is code-generated.
        out[f"{img}_broken"] = F.array_except(F.array(*broken), F.array(F.lit(None).cast("string")))
    s5 = s3.select(*keep3, after_keys.alias("after_fields"), *[v.alias(k) for k, v in out.items()])

    after = F.col("after")
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.octet_length("value") == 0, F.lit("empty"))
        .when(~F.col("is_json_object"), F.lit("malformed"))
        .when(~F.col("is_envelope"), F.lit("no_payload"))
        .when(F.coalesce(F.col("op") == "d", F.lit(False)), F.lit("delete"))
        .when(F.size("after_broken") > 0, F.lit("bad_type"))
        .when(after.getField(spec.key).isNull(), F.lit("null_key"))
    )
    null_part = F.lit(False)
    for c in spec.partition_by:
        null_part = null_part | after.getField(c).isNull()
    reason = reason.when(null_part, F.lit("null_partition")).when(
        after.getField(spec.ordering).isNull(), F.lit("null_ordering")
    )
    out = s5.withColumn("reason", reason)
    # A second generator fences the classification: filters on ``reason`` and
    # the image columns would otherwise be pushed below these projections and
    # copy every field check into the filter, multiplying the generated code.
    return out.select(F.explode(F.array(F.struct(*out.columns))).alias("_r")).select("_r.*")


def usable_images(parsed: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Usable images flattened to the spec's wire columns, with ``seq`` = the record offset."""
    return parsed.where(F.col("reason").isNull()).select(
        *keep, *[F.col("after").getField(n).alias(n) for n in spec.names], F.col("offset").alias("seq")
    )


def delete_events(parsed: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Deletes whose before-image carries a well-typed key, flattened from the before-image."""
    return parsed.where(
        (F.col("reason") == "delete") & F.col("before").getField(spec.key).isNotNull()
    ).select(*keep, *[F.col("before").getField(n).alias(n) for n in spec.names], F.col("offset").alias("seq"))


def mirror_events(parsed: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Usable images and applicable deletes in one pass over the parsed records.

    Each row carries the image flattened to the spec's columns (the
    before-image for deletes), ``seq`` = the record offset and ``deleted``.
    """
    is_del = F.coalesce(F.col("reason") == "delete", F.lit(False))
    applicable = F.col("reason").isNull() | (is_del & F.col("before").getField(spec.key).isNotNull())
    img = F.when(is_del, F.col("before")).otherwise(F.col("after"))
    return parsed.where(applicable).select(
        *keep, *[img.getField(n).alias(n) for n in spec.names], F.col("offset").alias("seq"), is_del.alias("deleted")
    )


def corrupt_text(parsed: DataFrame) -> Column:
    """The value text when it is non-empty and not a JSON object, or an image field breaks its type."""
    bad_text = (F.octet_length("value") > 0) & ~F.col("is_json_object")
    bad_field = (F.size("after_broken") > 0) | (F.size("before_broken") > 0)
    return F.when(bad_text | bad_field, F.col("value_text"))


def envelope_columns(parsed: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """The parsed envelope in its published shape: op, source, before, after and the corrupt text."""
    return parsed.select(
        *keep,
        "op",
        F.col("source_db"),
        F.col("source_table"),
        "before",
        "after",
        corrupt_text(parsed).alias("corrupt"),
    )


def after_image_columns(parsed: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per record with the after-image's fields at top level (all null when there is no image)."""
    return parsed.select(*keep, *[F.col("after").getField(n).alias(n) for n in spec.names])


def plain_after_image(records: DataFrame, spec: TableSpec) -> DataFrame:
    """After-image columns parsed with a plain fixed schema, as a simple consumer would.

    Unlike ``parse_changes`` this uses ``from_json`` with the wire schema and no
    type leniency: a quoted number, an out-of-range integer or ``true`` in the
    integer flag column becomes null, and deletes, tombstones and unparsable
    values give all-null rows. Intended for previews, not for merging.
    """
    envelope = T.StructType([T.StructField("payload", T.StructType([T.StructField("after", spec.wire_schema())]))])
    parsed = records.select(F.from_json(F.col("value").cast("string"), envelope).alias("_j"))
    return parsed.select(*[F.col("_j.payload.after").getField(n).alias(n) for n in spec.names])


def encode_envelope(
    image: Column | None,
    before: Column | None,
    op: Column,
    source: Column,
) -> Column:
    """JSON text of a change envelope ``{"payload": {"before", "after", "op", "source"}}``; nulls are written."""
    null_img = F.lit(None)
    payload = F.struct(
        (before if before is not None else null_img).alias("before"),
        (image if image is not None else null_img).alias("after"),
        op.alias("op"),
        source.alias("source"),
    )
    return F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
