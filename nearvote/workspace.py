"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearvote.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="nearvote-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/table-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_out(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet. Use this instead of `materialize` for state that is self-joined in a loop.

    A checkpoint inherits its plan's size estimate. Each self-join squares that estimate until query planning stalls.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession))


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class LoopCheckpointer:
    """A `write_out` for state that is rewritten on every iteration. Each call deletes the previous call's output."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def __call__(self, frame: DataFrame) -> DataFrame:
        previous_path, self._folder = self._folder, new_scratch_path(frame.sparkSession)
        stored_df = _write_and_reload(frame, self._folder)
        if previous_path:
            fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return stored_df


def materialize_with_metrics(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and compute global aggregates in the same pass."""
    observation = Observation()
    frame = materialize_fn(
        frame.observe(
            observation, *[agg.alias(name) for name, agg in aggregates.items()]
        )
    )
    return frame, observation.get


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Rebalance a scan that has too few files to use all cores. Call this before expensive per-row work."""
    has_too_few_files = (
        len(scan_df.inputFiles()) < scan_df.sparkSession.sparkContext.defaultParallelism
    )
    return scan_df.hint("rebalance") if has_too_few_files else scan_df


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently, so each can use the cores that the others leave idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow instead of a list avoids starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)
