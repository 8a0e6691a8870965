"""Jobs that sample, split, scale and profile the company data before training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.columns import utc_date
from nearvote.functions.numbers import all_finite, finite_or_null, safe_divide
from nearvote.operators import profiles, sampling
from nearvote.operators.scaling import MinMaxScaler, bounds_with_ids
from nearvote.plans.inputs import (
    load_companies_with_status,
    load_distinct_requests,
    load_scorable_requests,
    load_training_companies,
)
from nearvote.sources.catalog import (
    ALL_FUNDING_FEATURES,
    COMPANY_ROLES,
    FUNDING_FEATURES,
    load,
)
from nearvote.sources.tables import Output
from nearvote.workspace import materialize_with_metrics, run_concurrently

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def bernoulli_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.01,
) -> DataFrame:
    """Write a deterministic sample of the companies and their labels to two tables, and return them joined."""
    companies = load(spark, data_dir, "companies").select(
        "company_id", "name", *FUNDING_FEATURES
    )
    company_labels = load(spark, data_dir, "company_labels")
    features, labels = sampling.sample_with_labels(
        companies, company_labels, "company_id", fraction
    )
    tables = Output(spark, output)
    return (
        tables["features"]
        .replace(features)
        .join(tables["labels"].replace(labels), "company_id", "left")
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_share: float = 0.5,
) -> DataFrame:
    """Write training and test features and labels to four tables, and return each id's split assignment."""
    split = sampling.train_test_split(
        load(spark, data_dir, "companies"),
        load(spark, data_dir, "company_labels"),
        "company_id",
        train_share,
    )
    tables = Output(spark, output)
    write_tasks = [
        partial(tables[name].replace, df) for name, df in split._asdict().items()
    ]
    stored_split = sampling.TrainTestSplit(*run_concurrently(spark, *write_tasks))

    def union_splits(
        train_df: DataFrame, test_df: DataFrame, flag_col: str
    ) -> DataFrame:
        combined = train_df.withColumn("side", F.lit("train")).unionByName(
            test_df.withColumn("side", F.lit("test"))
        )
        return combined.select("company_id", "side", F.lit(True).alias(flag_col))

    features = union_splits(
        stored_split.train_features, stored_split.test_features, "has_features"
    )
    labels = union_splits(
        stored_split.train_labels, stored_split.test_labels, "has_label"
    )
    return features.join(labels, ["company_id", "side"], "full").fillna(False)


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign deterministic folds, stratified by status so that even rare classes are distributed evenly."""
    companies = load_training_companies(spark, data_dir).select("company_id", "status")
    return sampling.stratified_folds(companies, "company_id", "status", folds)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels per status, including how many match a company and how many are usable for training."""
    companies = load(spark, data_dir, "companies").select(
        "company_id", all_finite(FUNDING_FEATURES).alias("is_usable")
    )
    labels = load(spark, data_dir, "company_labels").filter("status IS NOT NULL")
    counts, totals = materialize_with_metrics(
        labels.join(companies, "company_id", "left")
        .groupBy("status")
        .agg(
            F.count("*").alias("n_labels"),
            F.count("is_usable").alias("n_matched"),
            F.count_if("is_usable").alias("n_usable"),
        ),
        usable=F.coalesce(F.sum("n_usable"), F.lit(0)),
    )
    return counts.withColumn("share", safe_divide("n_usable", F.lit(totals["usable"])))


def minmax_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training minimum and maximum, with the corresponding company ids."""
    return bounds_with_ids(
        COMPANY_ROLES.examples(load_companies_with_status(spark, data_dir)),
        FUNDING_FEATURES,
        "company_id",
    )


def minmax_scaled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the requests using the training bounds, and flag out-of-range requests."""
    scaler = MinMaxScaler.fit(
        COMPANY_ROLES.examples(load_companies_with_status(spark, data_dir)),
        FUNDING_FEATURES,
    )
    requests = load_distinct_requests(spark, data_dir, "name")
    cleaned = requests.withColumns(
        {name: finite_or_null(F.col(name)) for name in FUNDING_FEATURES}
    )
    return scaler.transform(cleaned.withColumn("out_of_range", scaler.is_outside()))


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics per status, to guide feature selection and detect ranges that distort scaling."""
    labelled = load_companies_with_status(spark, data_dir).filter("status IS NOT NULL")
    return profiles.describe_features(labelled, ALL_FUNDING_FEATURES, ["status"])


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each month's requests and the training set, to detect a stale classifier."""
    training = COMPANY_ROLES.examples(load_companies_with_status(spark, data_dir))
    month = F.trunc(utc_date("requested_at"), "month")
    requests = load_scorable_requests(spark, data_dir, "requested_at").withColumn(
        "month", month
    )
    return profiles.compute_drift(
        training, requests, FUNDING_FEATURES, "month"
    ).withColumnRenamed("n_rows", "n_requests")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles in one pass, for use as scaling bounds that are robust to outliers."""
    return profiles.approximate_quantiles(
        load(spark, data_dir, "companies"), ALL_FUNDING_FEATURES, QUANTILE_PERCENTS
    )
