"""Each workflow step as a standalone job, for inspecting intermediate results.

The ingestion steps read the raw export; later steps read the companies and their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS
from nearvote.functions import delimited
from nearvote.functions.numbers import all_finite, euclidean, parse_money, safe_divide
from nearvote.operators import metrics, sampling, scaling, validation
from nearvote.operators.joins import LookupTable
from nearvote.operators.sampling import FOLD, IS_TEST
from nearvote.operators.voting import NEIGHBORS, PREDICTION
from nearvote.plans.inputs import (
    load_companies_with_status,
    export_path,
    read_export_records,
    load_training_companies,
)
from nearvote.sources.catalog import COMPANY_ROLES, FUNDING_FEATURES, load
from nearvote.sources.export import INVESTMENTS_LAYOUT, Export
from nearvote.sources.lines import POSITION_COLUMNS, RECORD_ID, read_lines
from nearvote.sources.tables import Output
from nearvote.workspace import materialize


def row_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each export line a 0-based index in file order, without reading the line text."""
    return read_lines(
        spark, export_path(data_dir), lambda lines: lines.drop("line")
    ).select(*POSITION_COLUMNS, RECORD_ID)


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's total funding as raw text and as a parsed amount (null if parsing fails)."""
    raw_amounts = delimited.extract_fields(
        F.col("line"), [INVESTMENTS_LAYOUT.numbers["total_funding"]]
    )
    lines = load(spark, data_dir, "investment_lines").select(
        *POSITION_COLUMNS, F.explode_outer(raw_amounts).alias("written")
    )
    return lines.withColumn("amount", parse_money(F.col("written")))


def _scan_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export.scan(spark, export_path(data_dir)).records()


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name and six numeric features of every well-formed line."""
    return _scan_export_records(spark, data_dir).drop("status")


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the status of every well-formed line."""
    return _scan_export_records(spark, data_dir).select(RECORD_ID, "status")


def extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's minimum and maximum, with the IDs of the corresponding export records."""
    return scaling.bounds_with_ids(
        _scan_export_records(spark, data_dir), FUNDING_FEATURES, RECORD_ID
    )


def fold_slices(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Flag each export record as test or train for every range-based fold."""
    return sampling.range_folds(
        read_export_records(spark, data_dir), RECORD_ID, folds
    ).select(FOLD, RECORD_ID, IS_TEST)


def row_counts(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Count the test and training records in each range-based fold of the export."""
    count_exprs = [
        F.count_if(IS_TEST).alias("n_tested"),
        F.count_if(~F.col(IS_TEST)).alias("n_train"),
    ]
    return fold_slices(spark, data_dir, folds).groupBy(FOLD).agg(*count_exprs)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "companies").select(
        "company_id", "name", *FUNDING_FEATURES
    )


def _split(spark: SparkSession, data_dir: str) -> sampling.TrainTestSplit:
    return sampling.train_test_split(
        _features(spark, data_dir),
        load(spark, data_dir, "company_labels"),
        "company_id",
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join company features with their labels on `company_id`."""
    return sampling.attach_labels(
        _features(spark, data_dir),
        load(spark, data_dir, "company_labels"),
        "company_id",
    )


def restrict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the companies in the training split."""
    return _split(spark, data_dir).train_labels


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labels that are not in the training split."""
    return _split(spark, data_dir).test_labels


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null statuses in the holdout labels."""
    return (
        holdout_complement(spark, data_dir)
        .filter("status IS NOT NULL")
        .select("status")
        .distinct()
    )


def minmax_fit(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Compute min-max scaling bounds per cross-validation fold, using only that fold's training rows."""
    fold_rows = sampling.hash_folds(
        COMPANY_ROLES.examples(load_companies_with_status(spark, data_dir)),
        "company_id",
        folds,
    )
    return scaling.bounds_by_feature(
        fold_rows.filter(~F.col(IS_TEST)), FUNDING_FEATURES, [FOLD]
    )


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale both splits of the labelled companies using the training split's bounds."""
    return validation.scale_trials(
        sampling.holdout(load_training_companies(spark, data_dir), "company_id"),
        COMPANY_ROLES,
    )


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance between each update and the existing company's stored features."""
    updates = load(spark, data_dir, "company_updates").filter(
        ~F.col("is_delete") & all_finite(FUNDING_FEATURES)
    )
    new_features = updates.select(
        "update_id", "company_id", *FUNDING_FEATURES
    ).distinct()
    old_features = _features(spark, data_dir).filter(all_finite(FUNDING_FEATURES))
    lookup = LookupTable.of(
        old_features.select("company_id", F.struct(*FUNDING_FEATURES).alias("old"))
    )
    distance = euclidean(
        [new_features[name] for name in FUNDING_FEATURES],
        [F.col("old")[name] for name in FUNDING_FEATURES],
    )
    return lookup.join(new_features, ["company_id"]).select(
        "update_id", "company_id", distance.alias("distance")
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each market's labelled companies usable for training, or 0 if none are labelled."""
    count_exprs = [
        F.count("status").alias("n_labelled"),
        F.count_if(COMPANY_ROLES.usable()).alias("n_usable"),
    ]
    market_counts = (
        load_companies_with_status(spark, data_dir).groupBy("market").agg(*count_exprs)
    )
    return market_counts.withColumn("share", safe_divide("n_usable", "n_labelled"))


def majority_vote(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Return each holdout company's true status, majority-vote prediction and winning vote count."""
    predictions = validation.holdout_predictions(
        load_training_companies(spark, data_dir), COMPANY_ROLES, k
    )
    return predictions.select("company_id", "status", PREDICTION, "votes")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join holdout predictions to the true statuses by ID, failing unless they match one-to-one."""
    companies = load_training_companies(spark, data_dir)
    predictions = materialize(
        validation.holdout_predictions(companies, COMPANY_ROLES).select(
            "company_id", PREDICTION
        )
    )
    true_labels = (
        sampling.holdout(companies, "company_id")
        .filter(IS_TEST)
        .select("company_id", "status")
    )
    return metrics.align_predictions(predictions, true_labels, "company_id")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout companies by true and predicted status."""
    return metrics.confusion_counts(majority_vote(spark, data_dir), "status")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy, or 0 if the holdout set is empty."""
    return metrics.accuracy(majority_vote(spark, data_dir), "status")


def precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision for each status."""
    scores = metrics.class_scores(majority_vote(spark, data_dir), "status")
    return scores.select("status", "predicted", "tp", "precision")


def recall_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout recall for each status."""
    return metrics.class_scores(majority_vote(spark, data_dir), "status").select(
        "status", "support", "tp", "recall"
    )


def f1_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall and F1 for each status."""
    return metrics.class_scores(majority_vote(spark, data_dir), "status").select(
        "status", *metrics.CLASS_METRICS
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout precision, recall, F1 and accuracy for the labelled companies in one table."""
    return metrics.class_report(majority_vote(spark, data_dir), "status")


def result_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the holdout predictions and classification report, and return the saved predictions."""
    tables = Output(spark, output)
    predictions = validation.holdout_predictions(
        load_training_companies(spark, data_dir, "name"), COMPANY_ROLES
    )
    saved_predictions = tables["predictions"].replace(predictions)
    tables["report"].replace(metrics.class_report(saved_predictions, "status"))
    return saved_predictions


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold scores in long format, before averaging."""
    return metrics.unpivot_scores(
        validation.fold_scores(load_training_companies(spark, data_dir), COMPANY_ROLES),
        [FOLD, "status"],
    )


def fold_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's unweighted mean scores over the folds that test it, in long format."""
    mean_scores = validation.cross_validate(
        load_training_companies(spark, data_dir), COMPANY_ROLES
    )
    return metrics.unpivot_scores(mean_scores, ["status", "n_folds"])


def cross_validate(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS, folds: int = 5
) -> DataFrame:
    """Cross-validate a single k on the export records, returning per-status scores and overall accuracy."""
    records = read_export_records(spark, data_dir)
    return validation.cross_validate(
        records, INVESTMENTS_LAYOUT.roles, [k], folds, metrics.METRICS
    ).drop(NEIGHBORS)


def sweep_k(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validate k from 1 to 10 on the labelled companies, reusing a single neighbour search."""
    return validation.cross_validate(
        load_training_companies(spark, data_dir),
        COMPANY_ROLES,
        validation.DEFAULT_NEIGHBOR_COUNTS,
        folds,
    )


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the k sweep to long format, with one chart series per metric and status."""
    series = metrics.unpivot_scores(sweep_k(spark, data_dir), ["status", NEIGHBORS])
    return series.select("metric", "status", NEIGHBORS, "value")
