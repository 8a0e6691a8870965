"""Unsupervised similarity jobs on companies: k-NN graph, outlier detection and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS
from nearvote.operators import graphs
from nearvote.operators.scaling import fit_scaler
from nearvote.operators.search import NEAREST, nearest_others
from nearvote.roles import Roles
from nearvote.sources.catalog import FUNDING_FEATURES, load

PEER = Roles("company_id", FUNDING_FEATURES)


def _load_scaled_companies(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    companies = PEER.examples(load(spark, data_dir, "companies"), *also)
    return fit_scaler(companies, FUNDING_FEATURES).transform(companies)


def neighbor_graph(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Build the k-NN graph of companies and flag mutual edges."""
    return graphs.build_knn_graph(_load_scaled_companies(spark, data_dir), PEER, k)


def distance_outliers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS, top: int = 100
) -> DataFrame:
    """Return the `top` companies farthest from their k-th nearest neighbour, where k-NN is least reliable."""
    neighbors = nearest_others(
        _load_scaled_companies(spark, data_dir, "name"), PEER, k, keep=["name"]
    )
    scored = neighbors.select(
        "company_id", "name", F.get(f"{NEAREST}.distance", k - 1).alias("score")
    )
    outliers = (
        scored.orderBy(F.desc_nulls_last("score"), "company_id")
        .limit(top)
        .filter("score IS NOT NULL")
    )
    sorted_outliers = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "company_id", "name", "score"))
    )
    ranked = outliers.agg(sorted_outliers.alias("leaders")).select(
        F.posexplode("leaders").alias("place", "company")
    )
    return ranked.selectExpr(
        "company.company_id", "place + 1 AS rank", "company.name", "company.score"
    )


def mutual_neighbor_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Cluster companies by the connected components of the mutual k-NN graph."""
    return graphs.find_mutual_knn_clusters(
        _load_scaled_companies(spark, data_dir), PEER, k
    )
