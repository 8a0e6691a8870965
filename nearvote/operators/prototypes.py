"""Class prototypes: a few cluster centers per class that represent the whole training set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearvote.functions.hashing import DEFAULT_SEED
from nearvote.functions.vectors import to_list_array, to_matrix
from nearvote.operators.joins import LookupTable
from nearvote.operators.search import NEAREST, nearest
from nearvote.roles import Roles
from nearvote.workspace import LoopCheckpointer, materialize, materialize_with_metrics

# Each shard is summarized by this many times the final number of centers.
SUMMARY_FACTOR = 10
LLOYD_STEPS = 20
# Rows per batch when a Lloyd iteration computes distances to the centers.
LLOYD_ROWS = 1024

SHARPENING_PASSES = 3
SHARPENING_RATE = 0.6
# How fast a row's influence decays with its distance from the decision boundary.
BORDER_FOCUS = 5
# Damping term, as a pseudo-count of rows, so that a few rows cannot move a center far.
INERTIA = 10


def compute_class_prototypes(
    training: DataFrame,
    roles: Roles,
    per_class: int,
    seed: int = DEFAULT_SEED,
    shard_rows: int = 20_000,
) -> DataFrame:
    """Compute up to `per_class` prototypes per label: `prototype_no`, `center`, and the `n_members` nearest to it.

    Each class is clustered in shards of `shard_rows` distinct rows. Like the seed, that value affects the result.
    """
    rows = training.select(
        roles.id, F.col(roles.label).alias("label"), roles.point().alias("center")
    )
    # Duplicates with conflicting labels are weighted by count only for their most frequent label,
    # otherwise every class would place a center on them.
    is_most_frequent = (
        F.row_number().over(
            Window.partitionBy("center").orderBy(F.desc("count"), "label")
        )
        == 1
    )
    weight = F.when(is_most_frequent, F.col("count")).otherwise(1).alias("weight")
    deduplicated = (
        rows.groupBy("label", "center").count().select("label", "center", weight)
    )
    points, stats = materialize_with_metrics(
        deduplicated, width=F.max(F.size("center"))
    )
    centers = _cluster_by_class(points, per_class, seed, shard_rows).drop("weight")
    checkpoint = LoopCheckpointer()
    for _ in range(SHARPENING_PASSES):
        centers = checkpoint(
            _refine_centers(centers, points, per_class, stats["width"] or 1)
        )

    prototype_roles = Roles("prototype_no", "center")
    assigned = nearest(
        centers,
        rows,
        prototype_roles,
        1,
        by=["label"],
        query_id=roles.id,
        keep=["label"],
    )
    nearest_prototype = F.get(f"{NEAREST}.id", 0).alias("prototype_no")
    member_counts = assigned.groupBy("label", nearest_prototype).agg(
        F.count("*").alias("n_members")
    )
    prototypes = centers.join(member_counts, ["label", "prototype_no"], "left").fillna(
        0, ["n_members"]
    )
    return prototypes.withColumnRenamed("label", roles.label)


def _cluster_by_class(
    points: DataFrame, per_class: int, seed: int, shard_rows: int
) -> DataFrame:
    """Compute the k-means centers of each class.

    Each shard of a class is reduced to weighted centers. This repeats until the centers fit in one shard,
    which is then clustered (Guha, Meyerson, Mishra, Motwani and O'Callaghan, 2003).
    """
    summary_size = SUMMARY_FACTOR * per_class
    shard_rows = max(4 * summary_size, shard_rows)
    center_fields = StructType.fromDDL(
        "prototype_no int, center array<double>, weight long"
    )
    schema = StructType([points.schema["label"], *center_fields])

    def get_class_sizes(rows: DataFrame) -> LookupTable:
        return LookupTable.of(
            rows.groupBy("label").agg(F.count("*").alias("size")), largest=F.max("size")
        )

    def cluster_shards(with_sizes: DataFrame, n_centers: int) -> DataFrame:
        hashed = with_sizes.withColumn("lot", F.xxhash64("center", "weight"))
        shards = hashed.withColumn(
            "shard", F.pmod("lot", F.ceil(F.col("size") / shard_rows))
        ).groupBy("label", "shard")
        return shards.applyInArrow(_make_shard_clusterer(n_centers, seed), schema)

    summaries = materialize(
        cluster_shards(get_class_sizes(points).join(points, ["label"]), summary_size)
    )
    while ((sizes := get_class_sizes(summaries)).stats["largest"] or 0) > shard_rows:
        with_sizes, fits_in_shard = (
            sizes.join(summaries, ["label"]),
            F.col("size") <= shard_rows,
        )
        summaries = materialize(
            cluster_shards(with_sizes.filter(~fits_in_shard), summary_size).unionByName(
                with_sizes.filter(fits_in_shard).drop("size")
            )
        )
    return materialize(cluster_shards(sizes.join(summaries, ["label"]), per_class))


def _make_shard_clusterer(n_centers: int, seed: int):
    def cluster(shard: pa.Table) -> pa.Table:
        shard, k = shard.sort_by("lot"), min(n_centers, len(shard))
        centers, weights = _k_means(
            to_matrix(shard["center"]), shard["weight"].to_numpy(), k, seed
        )
        prototype_ids = np.arange(1, k + 1, dtype=np.int32)
        labels = shard["label"][:k]
        return pa.table(
            {
                "label": labels,
                "prototype_no": prototype_ids,
                "center": to_list_array(centers),
                "weight": weights,
            }
        )

    return cluster


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means with k-means++ init. Returns the centers as columns and their weights, by descending weight."""
    rng = np.random.default_rng(seed)
    init_indices = []
    min_sq_distances = np.inf
    sampling_weights = weights.astype(float)
    for _ in range(k):
        init_indices.append(
            rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
            if sampling_weights.any()
            else 0
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            np.square(points - points[:, init_indices[-1:]]).sum(axis=0),
        )
        sampling_weights = weights * min_sq_distances
    centers = points[:, init_indices]
    batches = np.split(points.T, range(LLOYD_ROWS, len(weights), LLOYD_ROWS))
    for _ in range(LLOYD_STEPS):
        sq_norms = np.square(centers).sum(axis=0)
        assignments = np.concatenate(
            [(sq_norms - 2 * batch @ centers).argmin(axis=1) for batch in batches]
        )
        cluster_weights = np.bincount(assignments, weights, k)
        weighted_sums = np.array(
            [np.bincount(assignments, weights * values, k) for values in points]
        )
        centers = np.where(
            cluster_weights > 0, weighted_sums / np.maximum(cluster_weights, 1), centers
        )
    order = np.argsort(-cluster_weights, kind="stable")
    return centers[:, order], cluster_weights[order].astype(np.int64)


def _refine_centers(
    centers: DataFrame, points: DataFrame, per_class: int, width: int
) -> DataFrame:
    """Apply one update step to the centers to improve nearest-prototype accuracy.

    Rows near a decision boundary attract the nearest center of their own class and repel the nearest of any other
    (generalized learning vector quantization; Sato and Yamada, 1995).
    """
    keyed_centers = centers.withColumn("id", F.xxhash64("label", "prototype_no"))
    roles = Roles("id", "center", "label")
    with_same_class = nearest(
        keyed_centers,
        points.withColumn("id", F.xxhash64("center")),
        roles,
        1,
        by=["label"],
    )
    with_same_class = materialize(
        with_same_class.withColumn("friend", F.get(NEAREST, 0)).drop(NEAREST)
    )
    nearest_other_class = F.get(
        F.filter(NEAREST, lambda center: center["label"] != F.col("label")), 0
    )
    center_pairs = (
        nearest(keyed_centers, with_same_class, roles, per_class + 1)
        .withColumn("rival", nearest_other_class)
        .filter("rival IS NOT NULL")
    )

    same_sq_distance = F.col("friend.distance") ** 2
    other_sq_distance = F.col("rival.distance") ** 2
    error = F.coalesce(
        F.try_divide(
            same_sq_distance - other_sq_distance, same_sq_distance + other_sq_distance
        ),
        F.lit(0.0),
    )
    influence = F.col("weight") / F.cosh(BORDER_FOCUS * error) ** 2

    def build_update(center_column: str, factor: Column) -> Column:
        return F.struct(
            F.col(f"{center_column}.id").alias("id"), (influence * factor).alias("pull")
        )

    updates = center_pairs.select(
        "center",
        F.inline(
            F.array(
                build_update("friend", 1 - error), build_update("rival", -1 - error)
            )
        ),
    )
    totals = updates.groupBy("id").agg(
        (SHARPENING_RATE / (F.sum(F.abs("pull")) + INERTIA)).alias("rate"),
        F.sum("pull").alias("net"),
        F.array(
            *[F.expr(f"sum(pull * center[{axis}])") for axis in range(width)]
        ).alias("towards"),
    )
    updated_center = F.zip_with(
        "center",
        "towards",
        lambda coord, weighted_sum: coord
        + F.col("rate") * (weighted_sum - F.col("net") * coord),
    )
    joined = keyed_centers.join(totals, "id", "left")
    return joined.withColumn("center", F.coalesce(updated_center, "center")).select(
        *centers.columns
    )
