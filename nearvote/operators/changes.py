"""Change data capture (CDC) merges and time-range joins between events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.operators.joins import SHARD_COLUMN, shard_hot_keys
from nearvote.operators.ordering import first_rows


def apply_changes(
    records: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_delete: str,
) -> DataFrame:
    """Apply each key's latest change by `order_by` to `records`, as a full-row upsert or a delete."""
    latest_changes = first_rows(changes, [key], [F.desc(name) for name in order_by])
    unchanged = records.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~F.col(is_delete)).select(*records.columns)
    )


def join_subsequent_events(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    earlier_time: str,
    later_time: str,
    within: timedelta,
) -> DataFrame:
    """Join events on `key` where the later event occurs strictly after the earlier one, by at most `within`.

    A time bucket is part of the join key, so a hot key's events are compared only with the same and the next bucket.
    If one key and bucket still has many earlier events, they are salted across several tasks.
    """
    window_micros = within // timedelta(microseconds=1)
    start = F.unix_micros(earlier_time)
    end = F.unix_micros(later_time)

    def time_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(window_micros))

    later_bucketed = later.withColumn(
        "_period",
        F.explode(F.array(time_bucket(end), time_bucket(end) - window_micros)),
    )
    join_keys = [key, "_period"]
    left, right, _ = shard_hot_keys(
        earlier.withColumn("_period", time_bucket(start)),
        later_bucketed,
        join_keys,
        earlier.columns,
    )
    return (
        left.join(right, [*join_keys, SHARD_COLUMN])
        .filter((end - start).between(1, window_micros))
        .drop("_period", SHARD_COLUMN)
    )
