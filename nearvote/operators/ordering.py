"""Row numbers, running totals and lead values over groups too large for one task.

A plain window function sends a whole group to one task. Here the rows are split into consecutive ranges, each
range is processed independently, and only one summary row per range is exchanged between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.columns import quoted
from nearvote.settings import Limits
from nearvote.workspace import materialize

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return with_ids.withColumn(
        name, partition_offset + F.col(name).bitwiseAND((1 << ROW_BITS) - 1)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], **totals: str
) -> DataFrame:
    """For each `name=column`, add the column's cumulative sum within the group, including the current row."""
    partitioned = df.repartitionByRange(*by, *order_by)
    tagged = materialize(
        partitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_group": F.struct(F.lit(0), *by)}
        )
    )

    # Only groups that span a partition boundary need an offset, so there are fewer offset rows than partitions.
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        tagged.groupBy("_group", "_slice")
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .select(
            "_group",
            "_slice",
            F.count("*").over(preceding_window).alias("_earlier"),
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carry"),
        )
        .filter("_earlier > 0")
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (
            F.sum(column).over(running_window)
            + F.coalesce(F.col("_carry")[name], F.lit(0))
        ).alias(name)
        for name, column in totals.items()
    ]
    return tagged.join(F.broadcast(offsets), ["_group", "_slice"], "left").select(
        *df.columns, *running_sums
    )


def with_next_position(df: DataFrame, key: str, position: str, name: str) -> DataFrame:
    """Add the next higher `position` for the same key, or null. Positions must be distinct integers within a key."""
    bucket_width = Limits.of(df.sparkSession).shard_rows
    bucketed = df.withColumn("_slice", F.expr(f"{quoted(position)} div {bucket_width}"))
    next_bucket_starts = (
        bucketed.groupBy(key, "_slice")
        .agg(F.min(position).alias("_first"))
        .select(
            key,
            "_slice",
            F.lead("_first")
            .over(Window.partitionBy(key).orderBy("_slice"))
            .alias("_following"),
        )
        .filter(F.col("_following").isNotNull())
    )
    next_position = F.coalesce(
        F.lead(position).over(Window.partitionBy(key, "_slice").orderBy(position)),
        "_following",
    )
    return bucketed.join(next_bucket_starts, [key, "_slice"], "left").select(
        *df.columns, next_position.alias(name)
    )


def first_rows(
    df: DataFrame,
    by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows per group. Spark also applies the limit before the shuffle, so hot groups stay small."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")
