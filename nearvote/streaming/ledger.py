"""Deduplication for exactly-once processing of events delivered at least once, in any order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.sources import files
from nearvote.sources.tables import Table

# Events are partitioned by event-time period, so a late row only requires reading its own period.
PERIOD = timedelta(days=7)
# A period spread over this many directories is compacted by the next batch that touches it.
MAX_FOLDERS = 4


class DeduplicatedBatch(NamedTuple):
    """A batch's `new` events, the `periods` it touches, and each period's `folders` from previous batches."""

    new: DataFrame
    periods: set[int]
    folders: dict[int, list[str]]

    def earlier_in(self, periods: Iterable[int]) -> DataFrame:
        paths = [path for period in periods for path in self.folders.get(period, [])]
        return (
            self.new.sparkSession.read.schema(self.new.schema).parquet(*paths)
            if paths
            else self.new.limit(0)
        )

    def earlier_near(
        self,
        other: DeduplicatedBatch,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> DataFrame:
        """Return previous batches' events, covering at least `[t - before, t + after]` for each time `t` in `other`."""
        offsets = range(-math.ceil(before / PERIOD), math.ceil(after / PERIOD) + 1)
        return self.earlier_in(
            {period + offset for period in other.periods for offset in offsets}
        )


class DeduplicationStore:
    """Stores every distinct event seen. Rows with equal `keys` must be exact duplicates, with the same event time."""

    def __init__(self, table: Table, keys: Sequence[str], event_time_col: str):
        self._table, self._keys = table, list(keys)
        self._period = F.floor(F.unix_seconds(event_time_col) / PERIOD.total_seconds())
        self._list = cache(
            lambda commit_dir: files.glob(
                table.spark, f"{commit_dir}/period=*/is_whole=*"
            )
        )

    def admit(self, batch_df: DataFrame, tag: str) -> DeduplicatedBatch:
        """Deduplicate the batch against previous batches and store its new events. A retry returns the same result."""
        periods = {
            period for (period,) in batch_df.select(self._period).distinct().collect()
        }
        batch = DeduplicatedBatch(batch_df, periods, self._folders(before=tag))
        new_df = batch_df.dropDuplicates(self._keys).join(
            batch.earlier_in(periods), self._keys, "left_anti"
        )
        periods_to_compact = [
            period
            for period in periods
            if len(batch.folders.get(period, [])) >= MAX_FOLDERS
        ]
        output_df = (
            new_df.withColumn("is_new", F.lit(True))
            .unionByName(
                batch.earlier_in(periods_to_compact).withColumn("is_new", F.lit(False))
            )
            .withColumns(
                {
                    "period": self._period,
                    "is_whole": self._period.isin(periods_to_compact),
                }
            )
        )
        stored_df = self._table.append(
            output_df.hint("rebalance", "period"),
            tag,
            partition_by=["period", "is_whole"],
        )
        return batch._replace(new=stored_df.filter("is_new").select(*batch_df.columns))

    def _folders(self, before: str) -> dict[int, list[str]]:
        paths_by_period: dict[int, list[str]] = {}
        for path in (
            path
            for commit in self._table.current(before)
            for path in self._list(commit.folder)
        ):
            period, is_compacted = re.search(
                r"period=(-?\d+)/is_whole=(\w+)$", path
            ).groups()
            paths_by_period[int(period)] = (
                [path]
                if is_compacted == "true"
                else [*paths_by_period.get(int(period), []), path]
            )
        return paths_by_period
