"""Names and readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.envelope import parse_changes
from changelake.sources.topic import TopicSource, read_topic
from changelake.spec import BUS_REPORTS

# Capture naming: the connector's server name, the captured database and its topics.
SERVER = "fleetcdc"
DATABASE = "transit"
BUS_TABLE = "bus_status"
BUS_TOPIC = "fleetcdc.transit.bus_status"
TRAM_TOPIC = "fleetcdc.transit.tram_status"
TRANSACTION_TOPIC = "fleetcdc.transaction"

SPEC = BUS_REPORTS
REPORT_COLUMNS = SPEC.names


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def topic_source(data_dir: str, topics: tuple[str, ...] = (BUS_TOPIC,), name: str = "change_records", **kw) -> TopicSource:
    """The landed change topic inside ``data_dir``: a Parquet file, or a folder of them, of that name.

    A stream cannot start at a single file, but it can at a pattern, and this one matches that name alone.
    """
    return TopicSource(path=f"{data_dir}/{{{name}.parquet}}", topics=topics, spread_small=True, **kw)


def records(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (BUS_TOPIC,)) -> DataFrame:
    """Raw change records of ``topics`` (all topics when empty), copies included."""
    return read_topic(spark, topic_source(data_dir, topics))


def parsed(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (BUS_TOPIC,)) -> DataFrame:
    return parse_changes(records(spark, data_dir, topics), SPEC)


def lake_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lake_versions")


def stored_columns(record_id_type: str = "int") -> list:
    """The stored lake row: the 12 report columns in wire types and seq."""
    return [F.col(c).cast(record_id_type).alias(c) if c == SPEC.key else F.col(c) for c in REPORT_COLUMNS] + [
        F.col("seq").cast("bigint").alias("seq")
    ]
