"""Where jobs keep their tables, stages and stream checkpoints.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.
Only when that setting is missing and Spark runs in local mode (a laptop)
does the library use a folder in the session's warehouse instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/changelake-work"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job (never reused, never cleared)."""
    return f"{checkpoint_root(spark)}/changelake/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in a fresh work folder and read back, for results that several steps read."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
