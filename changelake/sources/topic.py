"""The change topic as a source.

Records carry the columns of Spark's Kafka source. A topic is read either from
Kafka (when the connector is on the classpath) or from a landed copy: a folder
of Parquet files with the same seven columns. The record schema is always
declared, never inferred.

Landing can deliver a record twice; copies share (topic, partition, offset)
and are equal in every column. ``dedupe_copies`` keeps one of each.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TopicSource:
    """Where change records come from and where a new query starts.

    ``path``/``glob``: a folder of landed record files, or a pattern for files and folders,
    and an optional file-name filter. ``format="kafka"`` reads brokers instead; ``options`` pass through
    (e.g. ``kafka.bootstrap.servers``). ``topics`` restricts the records read.
    ``start`` is ``"earliest"``, ``"latest"``, a ``datetime`` (first offset at
    or after that instant, per partition) or ``{partition: offset}``. A partition
    that had no records when the query began is read from its first record,
    except with explicit offsets, where only the listed partitions are read.
    ``spread_small`` deals records that arrive in fewer splits than cores to all
    cores before they are parsed; it helps topics landed in a few large files.
    """

    path: str | None = None
    glob: str | None = None
    topics: tuple[str, ...] = ()
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    start: object = "earliest"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    spread_small: bool = False


def _file_options(source: TopicSource) -> dict:
    opts = dict(source.options)
    if source.glob:
        opts["pathGlobFilter"] = source.glob
    return opts


def _kafka_options(source: TopicSource) -> dict:
    opts = {"subscribe": ",".join(source.topics)}
    opts.update(source.options)
    return opts


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All records of the source's topics as a batch DataFrame (copies included)."""
    if source.format == "kafka":
        df = spark.read.format("kafka").options(**_kafka_options(source)).load()
    else:
        df = spark.read.schema(RECORD_SCHEMA).format(source.format).options(**_file_options(source)).load(source.path)
    if source.topics:
        df = df.where(F.col("topic").isin(*source.topics))
    return spread(df) if source.spread_small else df


def spread(records: DataFrame) -> DataFrame:
    """Spread a batch of records over all cores when it arrives in fewer splits than that.

    Parsing envelopes costs far more CPU per byte than reading them, so a
    topic landed in a few large files would otherwise be parsed by a few
    tasks. Large inputs already have more splits than cores and are left
    as they are: the check reads only the split count, and no shuffle is added.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores * 2)
    return records


def dedupe_copies(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return records.dropDuplicates(POSITION)


def utc_instant(instant: datetime | str) -> Column:
    """A timestamp literal for ``instant``; naive values and zone-less text are read as UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return F.lit(instant)


def offsets_at(records: DataFrame, instant: datetime | str) -> DataFrame:
    """Per (topic, partition), the smallest offset whose timestamp is at or after ``instant``.

    The comparison is between instants, so the session time zone does not matter.
    """
    return (
        records.where(F.col("timestamp") >= utc_instant(instant))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("offset"))
    )


def offset_range(records: DataFrame, start: DataFrame, end: DataFrame | None) -> DataFrame:
    """Records with start <= offset < end per (topic, partition).

    ``start``/``end`` hold (topic, partition, offset). A partition without a
    start contributes nothing; one without an end is read to its last offset.
    Both bound frames hold one row per topic partition, so they are broadcast.
    """
    s = F.broadcast(start.withColumnRenamed("offset", "_start"))
    out = records.join(s, ["topic", "partition"], "inner").where(F.col("offset") >= F.col("_start"))
    if end is not None:
        e = F.broadcast(end.withColumnRenamed("offset", "_end"))
        out = out.join(e, ["topic", "partition"], "left").where(F.col("_end").isNull() | (F.col("offset") < F.col("_end")))
        out = out.drop("_end")
    return out.drop("_start").select(*records.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the data source API (works on any file system)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def resolve_start(spark: SparkSession, source: TopicSource, checkpoint: str | None) -> dict[tuple[str, int], int] | None:
    """Starting offsets as {(topic, partition): first offset to read}, or None for earliest.

    Resolved once: the result is stored under the checkpoint and reused on
    every restart, so a restarted query never re-decides where it began.
    """
    if source.start == "earliest":
        return None
    saved = f"{checkpoint}/start_offsets" if checkpoint else None
    if saved and path_exists(spark, saved):
        rows = spark.read.schema("topic string, partition int, offset bigint").json(saved).collect()
        return {(r["topic"], int(r["partition"])): int(r["offset"]) for r in rows}
    records = read_topic(spark, source)
    if source.start == "latest":
        bounds = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    elif isinstance(source.start, (datetime, str)):
        first = F.min(F.when(F.col("timestamp") >= utc_instant(source.start), F.col("offset")))
        bounds = records.groupBy("topic", "partition").agg(F.coalesce(first, F.max("offset") + 1).alias("offset"))
    elif isinstance(source.start, dict):
        bounds = None
        resolved = {}
        for k, v in source.start.items():
            if isinstance(k, tuple):
                resolved[k] = int(v)
            else:
                for t in source.topics:
                    resolved[(t, int(k))] = int(v)
    else:
        raise ValueError(f"unsupported start {source.start!r}")
    if bounds is not None:
        # One row per topic partition: a bounded, small result.
        resolved = {(r["topic"], int(r["partition"])): int(r["offset"]) for r in bounds.collect()}
    if saved:
        payload = [json.dumps({"topic": t, "partition": p, "offset": o}) for (t, p), o in resolved.items()]
        spark.createDataFrame([(x,) for x in payload], "value string").coalesce(1).write.mode("overwrite").text(saved)
    return resolved


def start_filter(resolved: dict[tuple[str, int], int] | None, others: bool = False) -> Column:
    """Predicate keeping records at or after their partition's start; `others`: also all of partitions without one."""
    if resolved is None:
        return F.lit(True)
    if not resolved:
        return F.lit(others)
    pairs = []
    for (t, p), o in resolved.items():
        pairs += [F.lit(f"{t}\u0000{p}"), F.lit(o)]
    start = F.element_at(F.create_map(*pairs), F.concat_ws("\u0000", "topic", F.col("partition").cast("string")))
    return F.coalesce(F.col("offset") >= start, F.lit(others))


def kafka_start(source: TopicSource) -> dict[str, str]:
    """Kafka reader options for the source's start; explicit offsets must name every partition."""
    if source.start in ("earliest", "latest"):
        return {"startingOffsets": source.start}
    if isinstance(source.start, dict):
        offsets: dict[str, dict[str, int]] = {}
        for k, v in source.start.items():
            for topic, partition in [k] if isinstance(k, tuple) else [(t, k) for t in source.topics]:
                offsets.setdefault(topic, {})[str(partition)] = int(v)
        return {"startingOffsets": json.dumps(offsets)}
    instant = datetime.fromisoformat(source.start) if isinstance(source.start, str) else source.start
    instant = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return {"startingTimestamp": str(round(instant.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}


def read_change_stream(spark: SparkSession, source: TopicSource, checkpoint: str | None = None) -> DataFrame:
    """The source's topics as a streaming DataFrame of raw records, from the resolved start."""
    if source.format == "kafka":
        opts = kafka_start(source) | _kafka_options(source)
        if source.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    opts = _file_options(source)
    if source.max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(source.max_files_per_trigger)
    df = spark.readStream.schema(RECORD_SCHEMA).format(source.format).options(**opts).load(source.path)
    if source.topics:
        df = df.where(F.col("topic").isin(*source.topics))
    resolved = resolve_start(spark, source, checkpoint)
    if resolved is not None:
        df = df.where(start_filter(resolved, others=not isinstance(source.start, dict)))
    return df
