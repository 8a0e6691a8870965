"""Aggregation of large tables into small matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum `batch_fn` over all batches. Spark aggregates the partial sums, so only one matrix is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape))
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    totals = np.zeros(shape)
    partial_sums = rows.mapInArrow(sum_partition, "place long, value double")
    for flat_index, value in (
        partial_sums.groupBy("place").agg(F.sum("value")).collect()
    ):
        totals.flat[flat_index] = value
    return totals
