"""Structured Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.inputs import input_path, read_input
from martwright.sources.layout import to_ddl
from martwright.sources.schemas import INPUT_SCHEMAS
from martwright.sources.scratch import new_scratch_path

# Target number of micro-batches for the file backlog at startup. A large backlog takes more,
# because batch size is capped to limit the work lost when a batch fails.
BATCHES = 3
_MAX_FILES_PER_CORE = 16

_COPIED_FILES_PER_BATCH = 4


def _read_stream(spark: SparkSession, path: str, name: str, batches: int) -> DataFrame:
    schema = to_ddl(INPUT_SCHEMAS[name])
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    max_files = _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_trigger = min(math.ceil(num_files / batches), max_files) or max_files
    # Use a glob so that the path can be either a directory or a single file.
    parent_dir, _, basename = path.rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def follow(
    spark: SparkSession, data_dir: str, name: str, batches: int = BATCHES
) -> DataFrame:
    """Stream an input table in place, including files that arrive later."""
    return _read_stream(spark, input_path(data_dir, name), name, batches)


def replay(
    spark: SparkSession, data_dir: str, name: str, batches: int = BATCHES
) -> DataFrame:
    """Replay a stored table in several micro-batches to backfill a streaming job's output.

    Micro-batches consist of whole files, so a table with too few is first copied to scratch
    storage as smaller files.
    """
    df = read_input(spark, data_dir, name)
    if len(df.inputFiles()) >= batches:
        return follow(spark, data_dir, name, batches)
    scratch_path = new_scratch_path(spark, f"feed-{name}")
    rows_per_file = math.ceil(df.count() / (batches * _COPIED_FILES_PER_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(scratch_path)
    return _read_stream(spark, scratch_path, name, batches)
