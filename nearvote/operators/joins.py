"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StructType

from nearvote.operators.ordering import with_row_index
from nearvote.settings import Limits
from nearvote.workspace import materialize, materialize_with_metrics

SHARD_COLUMN = "_shard"
# Each key's first shard id is taken modulo this prime, so that all shard ids fit in an int.
SHARD_MODULUS = 1_000_000_007
# Below this many rows, a shard's startup overhead exceeds its processing time.
SMALLEST_SHARD = 2000
# Estimated bytes per key in the broadcast table of shard counts.
LOAD_BYTES = 32


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with size statistics and a bounded number of rows per key."""

    frame: DataFrame
    stats: dict[str, Any]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        materializer: Callable[[DataFrame], DataFrame] = materialize,
        /,
        **aggregates: Column,
    ) -> LookupTable:
        size_bytes = F.coalesce(
            F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)
        )
        return cls(
            *materialize_with_metrics(
                df, materializer, rows=F.count("*"), bytes=size_bytes, **aggregates
            )
        )

    @property
    def is_small(self) -> bool:
        return self.stats["bytes"] <= Limits.of(self.frame.sparkSession).broadcast_bytes

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the table to `rows`, using a broadcast join if it is small enough and a salted join otherwise."""
        if self.is_small:
            return rows.join(F.broadcast(self.frame), list(keys), how)
        rows, lookup_df, _ = shard_hot_keys(
            rows, self.frame, keys, _get_hashable_columns(rows)
        )
        return rows.join(lookup_df.hint("merge"), [*keys, SHARD_COLUMN], how).drop(
            SHARD_COLUMN
        )


def shard_hot_keys(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    match_partners: bool = False,
) -> tuple[DataFrame, DataFrame, int]:
    """Salt each key's `rows` into shards of bounded size, and replicate its `partners` to every shard.

    Returns both sides with `SHARD_COLUMN` added, and the row count of `rows`. Shards are assigned by hashing the
    `salt` columns, so the assignment is deterministic across task retries. `rows` is scanned twice, first to count.

    With `match_partners`, `partners` is counted too, and a shard may hold as many rows as its key has in `partners`.
    The replicated row count then grows with the sum of both sides, rather than their product as with fixed-size shards.
    """
    limits = Limits.of(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows, partners = (
        side.withColumn("_key", F.xxhash64(*keys)) for side in (rows, partners)
    )
    tagged_keys = rows.select("_key", F.lit(True).alias("is_row"))
    if match_partners:
        tagged_keys = tagged_keys.union(partners.select("_key", F.lit(False)))
    capacity = F.greatest(F.count_if(~F.col("is_row")), F.lit(limits.shard_rows))
    key_counts = (
        tagged_keys.groupBy("_key")
        .agg(F.count_if("is_row").alias("count"), capacity.alias("room"))
        .where("count > 0")
    )
    key_counts = key_counts.withColumn("number", F.monotonically_increasing_id())
    key_counts, stats = materialize_with_metrics(
        key_counts, keys=F.count("*"), rows=F.sum("count"), room=F.avg("room")
    )
    total_rows = stats["rows"] or 0

    def get_shard_count(row_count: Column, capacity: Column) -> Column:
        """Return the shard count required by `capacity`, or one shard per core's share of rows if that is higher."""
        return F.greatest(
            F.ceil(row_count / capacity),
            F.floor(row_count / max(SMALLEST_SHARD, total_rows // cores)),
        )

    # Fewer than n keys can each hold over 1/n of the rows, which bounds the broadcast size.
    max_broadcast_keys = max(1, limits.broadcast_bytes // LOAD_BYTES)
    all_keys_fit = stats["keys"] <= max_broadcast_keys
    broadcast_keys = (
        key_counts
        if all_keys_fit
        else key_counts.where(F.col("count") > total_rows / max_broadcast_keys)
    )
    # Each key's shard ids start roughly where the previous key's end, so shards are distributed evenly across tasks.
    avg_shards = get_shard_count(
        F.lit(total_rows / max(stats["keys"], 1)),
        F.lit(stats["room"] or limits.shard_rows),
    )
    offset = F.col("number") % SHARD_MODULUS * avg_shards
    required_shards = get_shard_count(F.col("count"), F.col("room"))
    shard_plan = F.broadcast(
        broadcast_keys.select(
            "_key", offset.alias("_start"), required_shards.alias("_shards")
        )
    )

    first_shard = F.pmod(F.coalesce("_start", "_key"), F.lit(SHARD_MODULUS)).cast("int")
    shard_count = F.coalesce("_shards", F.lit(1)).cast("int")
    rows, partners = rows.join(shard_plan, "_key", "left"), partners.join(
        shard_plan, "_key", "inner" if all_keys_fit else "left"
    )
    if not all_keys_fit and total_rows / max_broadcast_keys > limits.shard_rows:
        # The remaining keys are too small to cause skew, so a shuffle join can look up which of them exceed one shard.
        oversized_keys = key_counts.where(
            F.col("count").between(limits.shard_rows, total_rows / max_broadcast_keys)
        )
        oversized_keys = oversized_keys.select(
            F.col("_key").alias("_unlisted"), required_shards.alias("_more")
        )
        rows, partners = _fill_shard_counts(
            rows, oversized_keys, salt
        ), _fill_shard_counts(partners, oversized_keys, _get_hashable_columns(partners))
    rows = rows.withColumn(
        SHARD_COLUMN, first_shard + F.pmod(F.xxhash64(*salt), shard_count).cast("int")
    )
    partners = partners.withColumn(
        SHARD_COLUMN, F.explode(F.sequence(first_shard, first_shard + shard_count - 1))
    )
    return (
        rows.drop(*shard_plan.columns),
        partners.drop(*shard_plan.columns),
        total_rows,
    )


def _fill_shard_counts(
    df: DataFrame, oversized_keys: DataFrame, salt: Sequence[str]
) -> DataFrame:
    """Fill null `_shards` from `oversized_keys`. Rows that already have a value are salted to avoid shuffle skew."""
    join_key = F.when(F.col("_shards").isNull(), F.col("_key")).otherwise(
        F.xxhash64(*salt)
    )
    joined = df.withColumn("_unlisted", join_key).join(
        oversized_keys, "_unlisted", "left"
    )
    return joined.withColumn("_shards", F.coalesce("_shards", "_more")).drop(
        *oversized_keys.columns
    )


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]


def apply_to_tiles(
    rows: DataFrame,
    partners: DataFrame,
    n_partners: int,
    keys: Sequence[str],
    salt: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    match_partners: bool = False,
) -> DataFrame:
    """Apply `function` to each tile: one shard of a key's `rows`, cogrouped with all of that key's `partners`.

    The caller must bound the size of `partners` per key. With `match_partners`, a shard may grow to that size.
    """
    partners_exceed_shard = n_partners > Limits.of(rows.sparkSession).shard_rows
    rows, partners, n_rows = shard_hot_keys(
        rows, partners, keys, salt, match_partners and partners_exceed_shard
    )
    n_tasks = _get_task_count(rows.sparkSession, n_rows + n_partners)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    sides = [side.toDF(*side.columns) for side in (rows, partners)]
    left, right = (
        side.repartitionById(n_tasks, SHARD_COLUMN).groupBy(SHARD_COLUMN, *keys)
        for side in sides
    )
    # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
    arrow_schema = to_arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda shard, partner_rows: function(shard, partner_rows).cast(arrow_schema),
        schema,
    )


def _get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count from the row count. AQE sizes tasks by bytes, which badly underestimates a tile's cost."""
    cores = spark.sparkContext.defaultParallelism
    tasks_for_cores = min(n_rows // SMALLEST_SHARD + 1, 3 * cores)
    tasks_for_tiles = math.ceil(n_rows / Limits.of(spark).shard_rows)
    max_tasks = max(16 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(max(tasks_for_cores, tasks_for_tiles), max_tasks)


def cross_join_variants(rows: DataFrame, variants: DataFrame) -> DataFrame:
    """Cross join `rows` with `variants`, for results that are defined per row and variant.

    The output size is the product of both sides, so use this only where one of them does not grow with the data.
    Variants are indexed and joined on that index, so the plan shows an equi-join and they need not fit in memory.
    """
    variant_lookup = LookupTable.of(
        with_row_index(variants, variants.columns, "_variant")
    )
    variant_ids = F.sequence(
        F.lit(0).cast("long"), F.lit(max(variant_lookup.stats["rows"] - 1, 0))
    )
    return variant_lookup.join(
        rows.withColumn("_variant", F.explode(variant_ids)), ["_variant"]
    ).drop("_variant")
