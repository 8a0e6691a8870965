"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of numbered Parquet directories, one per commit. A commit becomes visible once Spark
writes its `_SUCCESS` marker, and is never modified or deleted afterwards. The table consists of its last
full commit plus all later append commits. Only one job may write to a table at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearvote.operators.ordering import first_rows
from nearvote.sources import files
from nearvote.workspace import new_scratch_path

log = logging.getLogger(__name__)

FULL, APPENDED = "full", "more"


class Commit(NamedTuple):
    number: int
    kind: str
    tag: str
    folder: str


class Table:
    """A table stored at `path`. Each commit has a tag that identifies its work, so retries can be detected."""

    def __init__(self, spark: SparkSession, path: str, **write_options):
        self.spark, self.path = spark, path
        self._write_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            **write_options,
        }
        # Cached after the first write: this instance is then the only writer, so it need not list the directory again.
        self._schema: StructType | None = None
        self._commits: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first. Directories are named `<number>-<kind>-<attempt>-<tag>`."""
        if self._commits is not None:
            return self._commits
        commits = []
        for marker in files.glob(self.spark, f"{self.path}/[0-9]*-*-*-*/_SUCCESS"):
            commit_dir = marker.rsplit("/", 1)[0]
            number, kind, _, tag = commit_dir.rsplit("/", 1)[1].split("-", 3)
            commits.append(Commit(int(number), kind, tag, commit_dir))
        return sorted(commits)

    def current(self, before_tag: str | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the one just before the commit tagged `before_tag`."""
        commits = list(
            takewhile(lambda commit: commit.tag != before_tag, self.commits())
        )
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == FULL),
                default=0,
            ) :
        ]

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        commits = self.current() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*[commit.folder for commit in commits])

    def replace(self, df: DataFrame, tag: str = "all") -> DataFrame:
        """Overwrite the table with `df` and return the committed rows."""
        return self._commit(df, FULL, tag)

    def append(
        self, df: DataFrame, tag: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` unless a commit with this tag already exists. Return that commit's rows in either case."""
        existing_commits = [commit for commit in self.commits() if commit.tag == tag]
        if existing_commits:
            return self.spark.read.schema(df.schema).parquet(existing_commits[0].folder)
        return self._commit(df, APPENDED, tag, *partition_by)

    def resume(self, tag: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored rows if the latest commit has this `tag`; otherwise overwrite them with `build_df()`."""
        current = self.current()
        return (
            self.read(current)
            if current and current[-1].tag == tag
            else self.replace(build_df(), tag)
        )

    def _commit(
        self, df: DataFrame, kind: str, tag: str, *partition_by: str
    ) -> DataFrame:
        previous_commits, self._commits = self.commits(), None
        number = previous_commits[-1].number + 1 if previous_commits else 1
        commit = Commit(
            number,
            kind,
            tag,
            f"{self.path}/{number:06d}-{kind}-{uuid.uuid4().hex[:8]}-{tag}",
        )
        df.write.options(**self._write_options).parquet(
            commit.folder, partitionBy=list(partition_by) or None
        )
        log.info("committed %s", commit.folder)
        self._schema, self._commits = df.schema, [*previous_commits, commit]
        return self.read([commit])


class KeyedTable:
    """A merge-on-read table that keeps one row per key: the highest by `order_by` of all rows ever merged.

    A merge writes only its own rows, and arrival order does not matter. Reads deduplicate only the keys
    that merges have touched. After `compact_after` merges the table is compacted into a full commit sorted
    by key, so a filter on the first key skips most files.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order_by: Sequence[str],
        compact_after: int = 16,
    ):
        self.table = table
        self.keys = list(keys)
        self.order = order_by
        self.compact_after = compact_after

    def start_from(self, build_df: Callable[[], DataFrame]) -> None:
        """Initialize the table with `build_df()`, which must have one row per key, unless it already exists."""
        if not self.table.commits():
            self._write_in_full(build_df(), "start")

    def merge(self, df: DataFrame, tag: str) -> None:
        """Upsert `df`. The operation is idempotent."""
        self.table.append(self._latest(df), tag)
        if len(self.table.current()) > self.compact_after:
            self._write_in_full(self.read(), "compacted")

    def read(self) -> DataFrame:
        commits = self.table.current()
        base_df = self.table.read(commits[:1])
        if len(commits) == 1:
            return base_df
        updates_df = self.table.read(commits[1:])
        versions_df = base_df.join(updates_df, self.keys, "left_semi").unionByName(
            updates_df
        )
        return (
            base_df.join(updates_df, self.keys, "left_anti")
            .unionByName(self._latest(versions_df))
            .select(*base_df.columns)
        )

    def _write_in_full(self, df: DataFrame, tag: str) -> None:
        self.table.replace(
            df.hint("rebalance", self.keys[0]).sortWithinPartitions(*self.keys), tag
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_rows(
            df, self.keys, [F.desc_nulls_last(name) for name in self.order]
        )


class Output:
    """The output directory for a job's tables. Defaults to a new path under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark)).rstrip("/")
        self._tables: dict[str, Table] = {}
        if not path:
            log.info("no output folder was given, so tables go to %s", self.path)

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, f"{self.path}/{name}"))
