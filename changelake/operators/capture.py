"""Change capture without a database log: snapshots, diffs and publishing records.

``snapshot_to_changes`` turns table rows into snapshot (``op='r'``) envelopes,
``diff_rows`` derives net insert/update/delete events by comparing two
snapshots, and ``publish_records`` writes envelopes as change-topic records
(key, value, partition, offset) into a landed topic folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.envelope import encode_envelope
from changelake.functions.wire import wire_image
from changelake.operators.ordered import running_aggregates
from changelake.sources.topic import RECORD_SCHEMA
from changelake.spec import TableSpec


def source_block(db: str, table: str, snapshot: Column | None = None) -> Column:
    fields = [F.lit(db).alias("db"), F.lit(table).alias("table")]
    if snapshot is not None:
        fields.append(snapshot.alias("snapshot"))
    return F.struct(*fields)


def snapshot_to_changes(table: DataFrame, spec: TableSpec, db: str, table_name: str) -> DataFrame:
    """One snapshot change per row: key, ``op='r'``, the wire-typed after-image and the envelope text."""
    img = wire_image(spec)
    rows = table.select(F.col(spec.key).alias("_key"), img.alias("after"))
    return rows.select(
        F.col("_key").alias(spec.key),
        F.lit("r").alias("op"),
        "after",
        encode_envelope(F.col("after"), None, F.lit("r"), source_block(db, table_name)).alias("value"),
    )


def diff_rows(old: DataFrame, new: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Net changes from ``old`` to ``new`` matched by ``key``.

    One row per key whose rows differ: ``op`` is 'c' (only in new), 'd' (only
    in old) or 'u' (some ``compare`` column differs; null equals null), with
    the two rows as ``before`` and ``after`` structs (null where absent).
    One shuffle: a full outer join on the key.
    """
    o = old.select(F.col(key).alias("_k"), F.struct(*old.columns).alias("before"), F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_k"), F.struct(*new.columns).alias("after"), F.lit(True).alias("_in_new"))
    j = o.join(n, "_k", "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col("before").getField(c).eqNullSafe(F.col("after").getField(c))
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    return j.select(F.col("_k").alias(key), op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def diff_to_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Net changes between two snapshots of a spec table, with images in wire types."""
    others = [n for n in spec.names if n != spec.key]
    d = diff_rows(old.select(*spec.names), new.select(*spec.names), spec.key, others)
    wire_before = F.when(F.col("before").isNotNull(), wire_image(spec, "before."))
    wire_after = F.when(F.col("after").isNotNull(), wire_image(spec, "after."))
    return d.select(spec.key, "op", wire_before.alias("before"), wire_after.alias("after"))


def key_json(key: str, value: Column) -> Column:
    """Message key text ``{"schema": ..., "payload": {key: N}}``."""
    schema = F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), F.struct(value.alias(key)).alias("payload")))


def publish_records(
    changes: DataFrame,
    key: str,
    topic: str,
    path: str,
    partitions: int,
    key_col: str | None = None,
    value_col: str = "value",
    timestamp: Column | None = None,
) -> None:
    """Write envelopes as change-topic records into a landed topic folder.

    The record key is ``{"payload": {key: N}}``; the topic partition is a hash
    of the key, so a key always lands in the same partition; offsets rise
    with the key within each partition and are assigned with bucketed running
    counts, never one window over a whole partition.
    """
    key_col = key_col or key
    rows = changes.withColumn("_part", F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int"))
    rows = running_aggregates(rows, key_col, {"_pos": ("sum", F.lit(1))}, groups=["_part"])
    ts = timestamp if timestamp is not None else F.current_timestamp()
    out = rows.select(
        F.encode(key_json(key, F.col(key_col)), "UTF-8").alias("key"),
        F.encode(F.col(value_col), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("_part").alias("partition"),
        (F.col("_pos") - 1).cast("bigint").alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.select(*RECORD_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(path)


def record_key(records: DataFrame, key: str) -> Column:
    """The key value of a record key text, with or without the schema/payload wrapper."""
    k = F.try_parse_json(F.col("key").cast("string"))
    return F.coalesce(F.try_variant_get(k, f"$.payload.{key}", "bigint"), F.try_variant_get(k, f"$.{key}", "bigint"))


def route_changes(parsed: DataFrame, server: str, databases: list[str], tables: list[str] | None = None) -> DataFrame:
    """Changes of the included databases, labelled ``server.database.table`` and selected by label.

    A change is a record whose payload holds a string ``op``; schema-change
    events, tombstones and unparsable values are left out.
    """
    label = F.concat_ws(".", F.lit(server), F.col("source_db"), F.col("source_table"))
    label = F.when(F.col("source_db").isNotNull() & F.col("source_table").isNotNull(), label)
    out = parsed.where(F.col("op_is_string") & F.col("source_db").isin(*databases)).withColumn("label", label)
    if tables is not None:
        out = out.where(F.col("label").isin(*tables))
    return out


def net_changes(events: DataFrame, key: str, route: str) -> DataFrame:
    """One net change per key over ordered events (``op``, ``offset``, ``route``, copies removed).

    ``net_op`` is 'c' (created), 'u' (changed) or 'd' (deleted) across the whole
    window; keys only snapshotted, or created and deleted inside it, give no row.
    A grouped aggregation with map-side partial results, so a key with very
    many events is reduced before the shuffle.
    """
    agg = events.groupBy(key).agg(
        F.min_by("op", "offset").alias("_first"),
        F.max_by(F.struct("op", route), "offset").alias("_last"),
        F.count_if(F.col("op").isin("c", "u", "d")).alias("changes"),
        F.max("offset").alias("last_offset"),
    )
    first, last = F.col("_first"), F.col("_last.op")
    net = (
        F.when((first == "c") & (last == "d"), F.lit(None))
        .when(first == "c", F.lit("c"))
        .when(last == "d", F.lit("d"))
        .otherwise(F.lit("u"))
    )
    return (
        agg.where(F.col("changes") > 0)
        .select(key, net.alias("net_op"), F.col(f"_last.{route}").alias(route), "changes", "last_offset")
        .where(F.col("net_op").isNotNull())
    )
