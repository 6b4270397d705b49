"""Batch readers for the input tables and landing zone files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    regexp_extract,
    shiftrightunsigned,
    xxhash64,
)

from martwright.sources.layout import to_ddl
from martwright.sources.schemas import INPUT_SCHEMAS

_SMALL_TABLE_SPLITS = 32
_TASKS_PER_SPLIT = 32


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def compute_input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hash = xxhash64(*(f"_metadata.{field}" for field in metadata_fields)).alias(
        "file"
    )
    hashes_df = read_input(spark, data_dir, name).select(file_hash).distinct()
    return str(hashes_df.agg(bit_xor("file")).first()[0])


def read_input_parallelized(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough parallelism for expensive per-row work such as text parsing.

    Spark splits scans by size, so a few highly compressed files would leave most cores idle.
    Small tables are therefore repartitioned, while large ones are read without a shuffle.
    """
    df = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    num_splits = df.rdd.getNumPartitions()
    is_small = 0 < num_splits <= min(num_cores, _SMALL_TABLE_SPLITS)
    return (
        df.repartition(min(num_cores, num_splits * _TASKS_PER_SPLIT))
        if is_small
        else df
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def require_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Like ``read_inputs``, but raise an error listing all tables that are missing or have no files."""
    tables, missing = [], []
    for name in names:
        try:
            tables.append(read_input(spark, data_dir, name))
            if not tables[-1].inputFiles():
                missing.append(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"inputs not ready in {data_dir}: {', '.join(missing)}")
    return tables


def read_landed_downloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory of ``.json`` files, one resume each, into the downloads table schema.

    A numeric file name such as ``1234.json`` provides the download id; any other file gets a
    negative id hashed from its path. The file's modification time is used as the download time.
    Spark skips empty files.
    """
    files_df = spark.read.text(
        landing_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    parsed_id = regexp_extract("_metadata.file_name", r"\A([0-9]{1,18})\.json\z", 1)
    fallback_id = -shiftrightunsigned(xxhash64("_metadata.file_path"), 1) - 1
    return files_df.select(
        coalesce(parsed_id.try_cast("bigint"), fallback_id).alias("download_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_dttm"),
        col("value").alias("payload"),
    )
