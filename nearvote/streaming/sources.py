"""Streaming readers for input tables and text files, with bounded micro-batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearvote.settings import Limits
from nearvote.sources import files
from nearvote.sources.catalog import SCHEMAS, load, table_path
from nearvote.sources.lines import extract_text_lines
from nearvote.sources.tables import Output, Table

# A backfill reads at most this fraction of its table per batch, so an interruption never loses all progress.
MAX_REPLAY_BATCH_FRACTION = 2 / 3


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the schema of the named input table."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", batch_bytes or Limits.of(spark).batch_bytes
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the text files arriving in `path` and its subdirectories, as input for `TextIngest`."""
    reader = spark.readStream.option("maxBytesPerTrigger", Limits.of(spark).batch_bytes)
    return extract_text_lines(reader.text(path, recursiveFileLookup=True), path)


def replay_as_stream(data_dir: str, table_name: str, output: Output) -> DataFrame:
    """Replay a stored input table as several micro-batches to backfill a streaming job.

    Spark streams whole files, so a single-file table is first rewritten as multiple files.
    """
    spark = output.spark
    path = table_path(data_dir, table_name)
    df = load(spark, data_dir, table_name)
    batch_bytes = Limits.of(spark).batch_bytes
    if len(df.inputFiles()) < 2:
        n_files = (
            files.size(spark, path) // batch_bytes + 2
        ) * spark.sparkContext.defaultParallelism
        landing_table = Table(
            spark,
            f"{output.path}/landing/{table_name}",
            maxRecordsPerFile=df.count() // n_files + 1,
        )
        landing_table.resume("all", lambda: df)
        path = landing_table.current()[0].folder
    return read_parquet_stream(
        spark,
        path,
        table_name,
        min(batch_bytes, int(MAX_REPLAY_BATCH_FRACTION * files.size(spark, path)) + 1),
    )
