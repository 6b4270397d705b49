"""Scratch storage that is shared by all executors and survives executor loss.

Each driver process writes to its own subdirectory of ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.functions.columns import alias_columns
from martwright.session import is_local
from martwright.sources.layout import sql_string

_RUN_NAME = f"martwright_{uuid4().hex[:12]}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="martwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_shared_dir(spark)}/{_RUN_NAME}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, so executor loss causes only a re-read. Unlike ``checkpoint()``, it
    also gives downstream joins accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(**aggregates)), prefix),
        observation.get,
    )


def _get_scratch_database(spark: SparkSession) -> str:
    location = sql_string(f"{_get_shared_dir(spark)}/{_RUN_NAME}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_RUN_NAME} LOCATION {location}")
    return _RUN_NAME


def table_name(spark: SparkSession, database: str | None, name: str) -> str:
    """Return ``database.name``, or a unique scratch table name if no database is given."""
    if database:
        return f"{database}.{name}"
    return f"{_get_scratch_database(spark)}.{name}_{uuid4().hex[:8]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Drop this process's scratch database and directory. Call only after results are consumed."""
    spark.sql(f"DROP DATABASE {_get_scratch_database(spark)} CASCADE")
