"""A streamed table whose last commits stay readable, and nothing older.

Current rows are stored like any upserted table, each with the commit that wrote it. The rows that a commit
replaces move to that commit's slot in a ring with one slot fewer than there are readable commits, where they
take the place of the rows that no readable commit needs any more. So cleaning is part of the
commit, costs as much as the commit changed, and never scans the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.envelope import parse_changes, usable_images
from changelake.operators.merge import newest_images
from changelake.sources.lake import read_table, read_touched_table, stored_schema, write_table
from changelake.sources.topic import path_exists, spread
from changelake.spec import TableSpec

COMMITS = "commit_id bigint, commit_time timestamp, batch_id bigint"


@dataclass
class RetainingSink:
    """foreachBatch function: each micro-batch with usable images is one commit under the arrival policy.

    A commit's time is the greatest record timestamp of its batch. Batches without a usable image change nothing.
    """

    table: str
    spec: TableSpec
    stage: str
    commits: int = 2
    spread_small: bool = False

    def __post_init__(self) -> None:
        if self.commits < 2:
            raise ValueError("at least the last two commits stay readable")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, slot = batch.sparkSession, f"{self.stage}/slot={batch_id % 2}"
        noted = read_commits(spark, f"{slot}/commits")
        if not noted or noted[-1]["batch_id"] != batch_id:
            noted = self._stage(spark, batch, batch_id, slot)
        if noted:
            self._publish(spark, noted, slot)

    def _stage(self, spark: SparkSession, batch: DataFrame, batch_id: int, slot: str) -> list:
        """Write what the commit makes of the touched folders and which rows it replaces; then note the commit."""
        parsed = parse_changes(spread(batch) if self.spread_small else batch, self.spec)
        images = usable_images(parsed, self.spec, keep=("timestamp",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            latest = images.agg(F.max("timestamp")).first()[0]
            if latest is None:
                return []
            earlier = read_commits(spark, f"{self.table}/commits")
            commit = (earlier[-1]["commit_id"] if earlier else 0) + 1
            stamps = {"commit_id": F.lit(commit).cast("bigint"), "commit_time": F.lit(latest)}
            columns = version_schema(self.spec).fieldNames()
            new = newest_images(images, self.spec).withColumns(stamps).select(*columns)
            stored = read_touched_table(spark, f"{self.table}/current", version_schema(self.spec), images, self.spec)
            identity = new.select(*self.spec.identity)
            stored.join(identity, self.spec.identity, "left_anti").select(*columns).unionByName(new).write.mode("overwrite").parquet(f"{slot}/rows")
            replaced = stored.join(identity, self.spec.identity, "left_semi").select(*columns, F.lit(commit).cast("bigint").alias("replaced_by"))
            replaced.write.mode("overwrite").parquet(f"{slot}/replaced")
            noted = [*map(tuple, earlier), (commit, latest, batch_id)][-self.commits :]
            spark.createDataFrame(noted, COMMITS).coalesce(1).write.mode("overwrite").parquet(f"{slot}/commits")
            return read_commits(spark, f"{slot}/commits")
        finally:
            images.unpersist()

    def _publish(self, spark: SparkSession, noted: list, slot: str) -> None:
        """Put the staged commit into the table; doing so again changes nothing."""
        place = noted[-1]["commit_id"] % (self.commits - 1)
        replaced = spark.read.schema(replaced_schema(self.spec)).parquet(f"{slot}/replaced")
        replaced.write.mode("overwrite").parquet(f"{self.table}/replaced/place={place}")
        write_table(spark.read.schema(version_schema(self.spec)).parquet(f"{slot}/rows"), f"{self.table}/current", self.spec)
        spark.createDataFrame(noted, COMMITS).coalesce(1).write.mode("overwrite").parquet(f"{self.table}/commits")


def version_schema(spec: TableSpec) -> T.StructType:
    return stored_schema(spec).add("commit_id", T.LongType()).add("commit_time", T.TimestampType())


def replaced_schema(spec: TableSpec) -> T.StructType:
    return version_schema(spec).add("replaced_by", T.LongType())


def read_commits(spark: SparkSession, path: str) -> list:
    """The readable commits, oldest first."""
    if not path_exists(spark, path):
        return []
    return sorted(spark.read.schema(COMMITS).parquet(path).collect())


def read_versions(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """Every version still stored; ``replaced_by`` is null for current rows."""
    current = read_table(spark, f"{table}/current", version_schema(spec)).withColumn("replaced_by", F.lit(None).cast("bigint"))
    return current.unionByName(read_table(spark, f"{table}/replaced", replaced_schema(spec)))


def read_as_of(spark: SparkSession, table: str, spec: TableSpec, commit_id: int) -> DataFrame:
    """The table as it stood after `commit_id`, which must still be readable."""
    readable = [c["commit_id"] for c in read_commits(spark, f"{table}/commits")]
    if commit_id not in readable:
        raise ValueError(f"commit {commit_id} is not readable; these are: {readable}")
    then = (F.col("commit_id") <= commit_id) & (F.col("replaced_by").isNull() | (F.col("replaced_by") > commit_id))
    return read_versions(spark, table, spec).where(then).select(*stored_schema(spec).fieldNames())
