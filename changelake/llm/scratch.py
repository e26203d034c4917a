"""Intermediate tables in the shared checkpoint folder.

Writing a step's result and reading it back cuts lineage: a lost executor
costs a re-read of files, not a recomputation of every earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changelake.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a fresh Parquet folder under ``spark.checkpoint.dir``."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
