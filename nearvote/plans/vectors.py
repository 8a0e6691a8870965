"""k-NN jobs on high-dimensional vectors: exact and approximate search, a persisted index, and data reduction."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS, classify
from nearvote.functions import vectors
from nearvote.functions.hashing import is_drawn
from nearvote.operators import prototypes
from nearvote.operators.condensing import condense
from nearvote.operators.graphs import propagate_labels
from nearvote.operators.projection import PrincipalAxes
from nearvote.operators.sampling import IS_TEST, holdout
from nearvote.operators.search import (
    COSINE,
    NEAREST,
    Distance,
    NeighborIndex,
    answered,
    ranked_neighbors,
)
from nearvote.operators.search.blocks import block_nested_loop_knn
from nearvote.operators.search.exact import exclude_self_matches
from nearvote.operators.voting import PREDICTION, majority_vote
from nearvote.plans.inputs import load_complete_vectors
from nearvote.sources.catalog import (
    EMBEDDING_ROLES,
    EMBEDDING_DIM,
    VECTOR_ROLES,
    VECTOR_DIM,
)
from nearvote.sources.indexes import StoredIndex
from nearvote.sources.tables import Output

# Approximate search prunes candidates that could reduce a query's k-th distance by at most a factor of 1 + TOLERANCE.
TOLERANCE = 0.5


def _load_labelled_and_unlabelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors_df = load_complete_vectors(spark, data_dir)
    return vectors_df.filter("label IS NOT NULL"), vectors_df.filter(
        "label IS NULL"
    ).drop("label")


def _fit_rotated_euclidean(rows: DataFrame) -> Distance:
    return PrincipalAxes.fit(rows, VECTOR_ROLES, VECTOR_DIM).euclidean()


def _build_index_and_queries(
    spark: SparkSession, data_dir: str, k: int
) -> tuple[NeighborIndex, DataFrame]:
    labelled_df, unlabelled_df = _load_labelled_and_unlabelled(spark, data_dir)
    return (
        NeighborIndex.build(
            labelled_df, VECTOR_ROLES, k, _fit_rotated_euclidean(labelled_df)
        ),
        unlabelled_df,
    )


def _explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    ranked_df = ranked_neighbors(neighbors_df, "vector_id")
    return ranked_df.selectExpr(
        "vector_id", "rank", "neighbor.id AS neighbor_id", "neighbor.distance"
    )


def vector_classification(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify the unlabelled vectors with exact k-NN, returning each prediction with its neighbours."""
    index, queries_df = _build_index_and_queries(spark, data_dir, k)
    return majority_vote(answered(index.search(queries_df, keep=["vector_id"]))).select(
        "vector_id",
        PREDICTION,
        F.col(f"{NEAREST}.id").alias("neighbor_ids"),
        F.array_max(f"{NEAREST}.distance").alias("farthest_distance"),
    )


def approx_vector_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find the approximate nearest labelled neighbours of each unlabelled vector, trading some recall for speed."""
    index, queries_df = _build_index_and_queries(spark, data_dir, k)
    return _explode_neighbors(
        index.search(queries_df, keep=["vector_id"], tolerance=tolerance)
    )


def approx_vector_classification(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBORS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify the unlabelled vectors by majority vote of their approximate nearest neighbours."""
    index, queries_df = _build_index_and_queries(spark, data_dir, k)
    neighbors_df = index.search(queries_df, keep=["vector_id"], tolerance=tolerance)
    return majority_vote(answered(neighbors_df)).select(
        "vector_id", PREDICTION, F.col(f"{NEAREST}.id").alias("neighbor_ids")
    )


def approx_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBORS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Build an approximate k-NN graph over all vectors, excluding self-matches."""
    vectors_df = load_complete_vectors(spark, data_dir)
    index = NeighborIndex.build(
        vectors_df,
        replace(VECTOR_ROLES, label=None),
        k + 1,
        _fit_rotated_euclidean(vectors_df),
    )
    return _explode_neighbors(
        exclude_self_matches(
            index.search(vectors_df, keep=["vector_id"], tolerance=tolerance),
            "vector_id",
            k,
        )
    )


def neighbor_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBORS,
    first_share: float = 0.8,
) -> DataFrame:
    """Persist an index of the labelled vectors, then query it for each unlabelled vector's neighbours.

    The index is built from a `first_share` fraction of the rows, then reopened and extended with the rest.
    """
    labelled_df, unlabelled_df = _load_labelled_and_unlabelled(spark, data_dir)
    in_initial_sample = is_drawn("index", "vector_id", first_share)
    initial_df = labelled_df.filter(in_initial_sample)
    index_path = f"{Output(spark, output).path}/index"
    StoredIndex.save(
        NeighborIndex.build(
            initial_df, VECTOR_ROLES, k, _fit_rotated_euclidean(initial_df)
        ),
        index_path,
    )
    stored_index = StoredIndex.open(spark, index_path).extend(
        labelled_df.filter(~in_initial_sample), "rest"
    )
    return ranked_neighbors(
        stored_index.index.search(unlabelled_df, keep=["vector_id"]), "vector_id"
    ).selectExpr(
        "vector_id",
        "rank",
        "neighbor.id AS neighbor_id",
        "neighbor.label",
        "neighbor.distance",
    )


def projected_vector_classification(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS, directions: int = 8
) -> DataFrame:
    """Classify the unlabelled vectors after projecting onto the top principal components of the labelled ones."""
    labelled_df, unlabelled_df = _load_labelled_and_unlabelled(spark, data_dir)
    pca = PrincipalAxes.fit(labelled_df, VECTOR_ROLES, VECTOR_DIM)
    projected_features = vectors.project(
        VECTOR_ROLES.point(), pca.directions[:directions]
    )
    training_df, queries_df = (
        df.withColumn("features", projected_features)
        for df in (labelled_df, unlabelled_df)
    )
    explained_variance = F.lit(pca.kept_variance(directions)).cast("double")
    return classify(training_df, queries_df, VECTOR_ROLES, k).select(
        "vector_id", PREDICTION, explained_variance.alias("kept_variance")
    )


def embedding_cosine_classification(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify the test half of the embeddings against the training half using cosine distance."""
    embeddings_df = load_complete_vectors(
        spark, data_dir, "embeddings", EMBEDDING_ROLES, EMBEDDING_DIM
    )
    split_df = holdout(
        EMBEDDING_ROLES.examples(embeddings_df).filter(
            ~vectors.is_zero(F.col("embedding"))
        ),
        "vec_id",
    )
    neighbors_df = block_nested_loop_knn(
        split_df.filter(~F.col(IS_TEST)),
        split_df.filter(IS_TEST),
        EMBEDDING_ROLES,
        k,
        COSINE,
        keep=["label"],
    )
    return majority_vote(neighbors_df).drop(NEAREST)


def label_spreading(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Propagate labels through the k-NN graph into sparsely labelled regions."""
    vectors_df = load_complete_vectors(spark, data_dir)
    return propagate_labels(
        vectors_df, VECTOR_ROLES, k, _fit_rotated_euclidean(vectors_df)
    )


def condensed_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a condensed subset of the labelled vectors that preserves the 1-NN label of every labelled vector."""
    labelled_df, _ = _load_labelled_and_unlabelled(spark, data_dir)
    return condense(labelled_df, VECTOR_ROLES, _fit_rotated_euclidean(labelled_df))


def class_prototypes(
    spark: SparkSession, data_dir: str, per_class: int = 10
) -> DataFrame:
    """Learn a few centroids per class from the training split, so that classification needs only a small table."""
    labelled_df, _ = _load_labelled_and_unlabelled(spark, data_dir)
    return prototypes.compute_class_prototypes(
        holdout(labelled_df, "vector_id").filter(~F.col(IS_TEST)),
        VECTOR_ROLES,
        per_class,
    )
