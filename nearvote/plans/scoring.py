"""Jobs that score requests and other unlabelled rows against the labelled companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS, Classifier, classify
from nearvote.functions.numbers import all_finite, euclidean, finite_or_null
from nearvote.operators import voting
from nearvote.operators.conformal import compute_p_values
from nearvote.operators.joins import cross_join_variants
from nearvote.operators.ordering import with_row_index
from nearvote.operators.sampling import IS_TEST, holdout
from nearvote.operators.scaling import GroupScaler, fit_scaler
from nearvote.operators.search import (
    MANHATTAN,
    NEAREST,
    Distance,
    WithCategory,
    answered,
    nearest,
    ranked_neighbors,
)
from nearvote.operators.search.distances import OverKnownFeatures
from nearvote.operators.search.index import validate_neighbor_count
from nearvote.operators.voting import PREDICTION, majority_vote
from nearvote.plans.inputs import (
    load_companies_with_status,
    load_distinct_requests,
    load_scorable_requests,
    load_training_companies,
)
from nearvote.roles import Roles
from nearvote.sources.catalog import (
    COMPANY_ROLES,
    FUNDING_FEATURES,
    WIDE_COMPANY_ROLES,
    load,
)
from nearvote.sources.tables import Output
from nearvote.workspace import materialize

MARKET_DISTANCE = WithCategory(MANHATTAN, "market", penalty=0.01)


def _find_request_neighbors(training: DataFrame, data_dir: str, k: int) -> DataFrame:
    requests = load_scorable_requests(training.sparkSession, data_dir)
    return answered(
        Classifier.fit(training, COMPANY_ROLES, k).neighbors(requests, "request_id")
    )


def request_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Fit and save the classifier, then score every request with the reloaded model.

    Requests with a null or non-finite feature are quarantined and returned with a null prediction.
    """
    tables = Output(spark, output)
    Classifier.fit(load_training_companies(spark, data_dir), COMPANY_ROLES, k).save(
        f"{tables.path}/model"
    )
    model = Classifier.load(spark, f"{tables.path}/model")

    requests = materialize(load_distinct_requests(spark, data_dir, "name"))
    rejected = tables["quarantine"].replace(
        requests.filter(~all_finite(FUNDING_FEATURES))
    )
    predictions = model.predict(
        requests.filter(all_finite(FUNDING_FEATURES)), "request_id"
    ).drop(NEAREST)
    unscored = rejected.select("request_id", "name")
    return tables["predictions"].replace(
        predictions.unionByName(unscored, allowMissingColumns=True)
    )


def nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Return each request's k nearest labelled companies, to explain its prediction."""
    ranked = ranked_neighbors(
        _find_request_neighbors(load_training_companies(spark, data_dir), data_dir, k),
        "request_id",
    )
    neighbor_exprs = [
        "neighbor.id AS company_id",
        "neighbor.label AS status",
        "neighbor.distance",
    ]
    return ranked.selectExpr("request_id", "rank", *neighbor_exprs)


def vote_shares(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Return each request's class probabilities as neighbour vote shares, with tie-breaking details."""
    neighbors = _find_request_neighbors(
        load_training_companies(spark, data_dir), data_dir, k
    )
    return voting.tallies(neighbors, "request_id").withColumnRenamed("label", "status")


def distance_weighted_vote(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify requests with votes weighted by inverse distance."""
    neighbors = _find_request_neighbors(
        load_training_companies(spark, data_dir), data_dir, k
    )
    return voting.distance_weighted_vote(neighbors).drop(NEAREST)


def class_balanced_vote(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify requests with votes divided by class size, so the majority class does not dominate."""
    training = load_training_companies(spark, data_dir)
    return voting.class_balanced_vote(
        _find_request_neighbors(training, data_dir, k), "request_id", training, "status"
    )


def classify_unlabelled_companies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Predict a status for each unlabelled company from its unscaled features."""
    validate_neighbor_count(k)
    valid_companies = load_companies_with_status(spark, data_dir).filter(
        all_finite(FUNDING_FEATURES)
    )
    queries = materialize(
        valid_companies.filter("status IS NULL").select(
            "company_id", "name", *FUNDING_FEATURES
        )
    )
    return classify(
        COMPANY_ROLES.examples(valid_companies), queries, COMPANY_ROLES, k
    ).drop(NEAREST, "votes")


def mixed_distance_classification(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBORS,
    roles: Roles = WIDE_COMPANY_ROLES,
    distance: Distance | WithCategory = MARKET_DISTANCE,
) -> DataFrame:
    """Classify unlabelled companies using, by default, nine scaled features and a market mismatch penalty."""
    valid_companies = load_companies_with_status(spark, data_dir).filter(
        all_finite(roles.features)
    )
    category_cols = [distance.column] if isinstance(distance, WithCategory) else []
    companies = materialize(valid_companies.select(*roles.columns, *category_cols))
    is_labelled = F.col(roles.label).isNotNull()
    scaled = fit_scaler(companies.filter(is_labelled), roles.features).transform(
        companies
    )
    top_neighbor = F.get(NEAREST, 0)
    return classify(
        scaled.filter(is_labelled), scaled.filter(~is_labelled), roles, k, distance
    ).select(
        roles.id,
        PREDICTION,
        top_neighbor["id"].alias("nearest_id"),
        top_neighbor["distance"].alias("nearest_distance"),
    )


def per_market_classification(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify each request against companies in the same market, with a scaler fitted per market."""
    training = load_training_companies(spark, data_dir, "market")
    scaler = GroupScaler.fit(training, FUNDING_FEATURES, ["market"])
    requests = scaler.transform(
        load_scorable_requests(spark, data_dir, "market"), count_as="n_train"
    )
    keep_cols = ["request_id", "market", "n_train"]
    neighbors = nearest(
        scaler.transform(training),
        requests,
        COMPANY_ROLES,
        k,
        by=["market"],
        query_id="request_id",
        keep=keep_cols,
    )
    return majority_vote(neighbors).select(*keep_cols, PREDICTION)


def nearest_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest company per status, to show how close it is to the other classes."""
    training = load_training_companies(spark, data_dir)
    scaler = fit_scaler(training, FUNDING_FEATURES)
    requests = scaler.transform(load_scorable_requests(spark, data_dir))
    queries = cross_join_variants(requests, training.select("status").distinct())
    keep_cols = ["request_id", "status"]
    neighbors = nearest(
        scaler.transform(training),
        queries,
        COMPANY_ROLES,
        1,
        by=["status"],
        query_id="request_id",
        keep=keep_cols,
    )
    return ranked_neighbors(neighbors, *keep_cols).selectExpr(
        *keep_cols, "neighbor.id AS company_id", "neighbor.distance"
    )


def request_prediction_sets(
    spark: SparkSession, data_dir: str, error_rate: float = 0.1
) -> DataFrame:
    """Compute each request's conformal prediction set, calibrated on the holdout companies."""
    split_companies = holdout(load_training_companies(spark, data_dir), "company_id")
    datasets = [
        split_companies.filter(~F.col(IS_TEST)),
        split_companies.filter(IS_TEST),
        load_scorable_requests(spark, data_dir),
    ]
    p_values = compute_p_values(
        *map(fit_scaler(datasets[0], FUNDING_FEATURES).transform, datasets),
        COMPANY_ROLES,
        "request_id",
    )
    return p_values.withColumn("in_set", F.col("p_value") > error_rate)


def incomplete_request_classification(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify the requests that batch scoring rejects, using only their finite features."""
    training = load_training_companies(spark, data_dir)
    scaler = fit_scaler(training, FUNDING_FEATURES)
    rejected = load_distinct_requests(spark, data_dir).filter(
        ~all_finite(FUNDING_FEATURES)
    )
    requests = (
        rejected.withColumns(
            {name: finite_or_null(F.col(name)) for name in FUNDING_FEATURES}
        )
        .withColumn("n_features", F.size(F.array_compact(COMPANY_ROLES.point())))
        .filter("n_features > 0")
    )
    keep_cols = ["request_id", "n_features"]
    scaled_inputs = scaler.transform(training), materialize(scaler.transform(requests))
    neighbors = nearest(
        *scaled_inputs,
        COMPANY_ROLES,
        k,
        OverKnownFeatures(),
        query_id="request_id",
        keep=keep_cols,
    )
    return majority_vote(answered(neighbors)).select(*keep_cols, PREDICTION)


def funding_regression(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Estimate each request's total funding by k-NN regression on the other five features."""
    target, *features = FUNDING_FEATURES
    roles = Roles("company_id", features, target)
    companies = load(spark, data_dir, "companies").filter(all_finite(FUNDING_FEATURES))
    requests = materialize(
        load_distinct_requests(spark, data_dir).filter(all_finite(features))
    )
    neighbors = answered(
        Classifier.fit(companies, roles, k).neighbors(requests, "request_id")
    )
    reported = finite_or_null(F.col(target))
    return neighbors.select(
        "request_id",
        reported.alias("reported"),
        voting.mean_neighbor_label().alias("estimate"),
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled distance from each profile in the small watchlist to every labelled company."""
    training = load_training_companies(spark, data_dir)
    scaler = fit_scaler(training, FUNDING_FEATURES)
    profiles = scaler.transform(
        load(spark, data_dir, "watchlist").filter(all_finite(FUNDING_FEATURES))
    )
    profile_structs = profiles.select(
        "watch_id", F.struct(*FUNDING_FEATURES).alias("profile")
    )
    pairs = cross_join_variants(scaler.transform(training), profile_structs)
    distance = euclidean(
        [pairs.profile[name] for name in FUNDING_FEATURES],
        [pairs[name] for name in FUNDING_FEATURES],
    )
    return pairs.select("watch_id", "company_id", "status", distance.alias("distance"))


def pairs_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist pairs sorted by ascending distance."""
    return candidate_pairs(spark, data_dir).orderBy(
        "distance", "watch_id", "company_id"
    )


def watchlist_pair_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist pairs with a global 1-based row number, ordered by distance."""
    ranked = with_row_index(
        candidate_pairs(spark, data_dir),
        ["distance", "watch_id", "company_id"],
        "position",
    )
    return ranked.withColumn("position", F.col("position") + 1)
