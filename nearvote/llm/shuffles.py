"""Join and materialization helpers for corpus-scale data, using native DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nearvote.settings import Limits
from nearvote.workspace import write_out

SALT_COLUMN = "_salt"
TASKS_PER_CORE = 16
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Broadcast size of one Bloom filter word, and the shifts that extract bit positions in that word from a hash.
BLOOM_WORD_BYTES = 64
BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


def store(
    frame: DataFrame, write: Callable[[DataFrame], DataFrame] = write_out
) -> DataFrame:
    """Materialize `frame` to shared storage and let Spark clean up its shuffle files, which are no longer needed."""
    conf = frame.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write(frame)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, original_value)


def grouped(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Group `rows` by the `number` column, whose values are below `count`.

    Groups are assigned to partitions round-robin to avoid the skew that hash partitioning would cause.
    """
    spark = rows.sparkSession
    max_partitions = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        _get_shuffle_partitions(rows),
    )
    return rows.repartitionById(min(count, max_partitions), number).groupBy(number)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a salt below the shuffle partition count. It is hash-based, so it is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_get_shuffle_partitions(rows))).alias(
        SALT_COLUMN
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `table` to `rows`, which may be arbitrarily skewed on `key`. `rows` is read twice.

    `salt_columns` spread each key's rows across all partitions, and its `table` rows are replicated only for the
    salts in use. Rare keys therefore need no replication, and no upfront count or broadcast is required.
    """
    salted = rows.select("*", compute_salt(rows, salt_columns))
    replicated = salted.select(key, SALT_COLUMN).distinct().join(table, key)
    return salted.join(replicated, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def apply_bloom_filter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key`, a 64-bit hash, may be in `build_side`. This avoids most of a later join's shuffle.

    The Bloom filter is capped at `broadcast_bytes` regardless of the size of `build_side`. A saturated filter
    yields more false positives, but never false negatives.
    """
    n_words = max(1, Limits.of(rows.sparkSession).broadcast_bytes // BLOOM_WORD_BYTES)
    word_index = F.pmod(key, F.lit(n_words))
    bitmask = reduce(
        Column.bitwiseOR,
        [F.expr(f"1L << int(({key} >> {shift}) & 63)") for shift in BLOOM_BIT_SHIFTS],
    )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
