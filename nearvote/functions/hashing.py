"""Deterministic hash-based sampling.

The hash depends only on a row's id, so it is stable across retries, repartitioning and added rows. Each use
is salted with its own `purpose`; otherwise every row of a 1% sample would also fall in the training split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_RANGE = 2**32


def draw(purpose: str, id_column: str, seed: int | Column = DEFAULT_SEED) -> Column:
    """Hash an id to an integer below 2**32, using the first eight hex digits of the MD5 of `<purpose>:<seed>:<id>`."""
    key = F.concat_ws(
        ":", F.lit(purpose), F.lit(seed).cast("string"), F.col(id_column).cast("string")
    )
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def is_drawn(
    purpose: str,
    id_column: str,
    fraction: float | Column,
    seed: int | Column = DEFAULT_SEED,
) -> Column:
    """Return true for approximately `fraction` of all ids. A larger fraction selects a superset of a smaller one."""
    if not isinstance(fraction, Column) and not 0 <= fraction <= 1:
        raise ValueError(f"a {purpose} share must lie between 0 and 1, got {fraction}")
    return draw(purpose, id_column, seed) < fraction * HASH_RANGE
