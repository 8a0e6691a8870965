"""Exact kNN via a balanced block nested loop join, for high-dimensional vectors where spatial pruning fails."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import unique
from nearvote.operators.joins import SMALLEST_SHARD
from nearvote.operators.ordering import first_rows
from nearvote.operators.search.cells import ROW_OVERHEAD_BYTES
from nearvote.operators.search.distances import Distance
from nearvote.operators.search.exact import nearest
from nearvote.operators.search.index import NEAREST
from nearvote.roles import Roles
from nearvote.settings import Limits

# Bytes budgeted per feature in a block: a distance may store it twice, and hash partitioning is slightly uneven.
FEATURE_BYTES = 18


def block_nested_loop_knn(
    training: DataFrame,
    queries: DataFrame,
    roles: Roles,
    k: int,
    distance: Distance,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each query's id and `keep` columns with its `NEAREST`; without training rows there is no output.

    The training rows are dealt by hash into blocks of one cell each, and every shard of queries meets every
    block once. All pairs are compared, but there are no cuts to choose, no boxes and no second pass.
    """
    n_blocks = _choose_block_count(training, roles)
    keep = unique([roles.id, *keep])
    training_blocks = training.withColumn(
        "_block", F.pmod(F.hash(roles.id), F.lit(n_blocks))
    )
    replicated_queries = queries.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    block_neighbors = nearest(
        training_blocks,
        replicated_queries,
        roles,
        k,
        distance,
        by=["_block"],
        keep=keep,
    )
    top_k = first_rows(
        block_neighbors.select(*keep, F.explode(NEAREST).alias("_one")),
        [roles.id],
        ["_one"],
        k,
    )
    return top_k.groupBy(*keep).agg(F.sort_array(F.collect_list("_one")).alias(NEAREST))


def _choose_block_count(training: DataFrame, roles: Roles) -> int:
    """Return enough blocks to meet the cell size limit and to get roughly square tiles at full parallelism.

    Square tiles minimize the number of rows held for a given number of compared pairs.
    """
    spark = training.sparkSession
    row_bytes = ROW_OVERHEAD_BYTES + FEATURE_BYTES * F.size(roles.point())
    n_rows, total_bytes = training.agg(F.count("*"), F.sum(row_bytes)).first()
    square_tile_blocks = min(
        math.ceil(math.sqrt(spark.sparkContext.defaultParallelism)),
        n_rows // SMALLEST_SHARD,
    )
    return max(
        (total_bytes or 0) // Limits.of(spark).cell_bytes + 1, square_tile_blocks
    )
