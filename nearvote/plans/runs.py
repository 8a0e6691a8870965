"""Jobs that evaluate logged predictions from external classifiers against the true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions.numbers import mean_score, safe_divide
from nearvote.operators import metrics
from nearvote.operators.bootstrap import with_f1_interval
from nearvote.operators.joins import LookupTable
from nearvote.operators.ranking import with_rank
from nearvote.sources.catalog import load
from nearvote.workspace import materialize

SLICE_LEVELS = ("run_market", "run", "market", "all")


def _join_true_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join non-null predictions to their company's true `status`, dropping those without a label."""
    return LookupTable.of(labels.filter("status IS NOT NULL")).join(
        predictions.filter("guess IS NOT NULL"), ["company_id"]
    )


def _load_prediction_log(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return (
        load(spark, data_dir, "logged_predictions")
        .select("run_id", "company_id", "guess", *also)
        .distinct()
    )


def _load_prediction_pairs(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return _join_true_labels(
        _load_prediction_log(spark, data_dir, *also),
        load(spark, data_dir, "company_labels"),
    )


def prediction_alignment(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join logged predictions to their true labels, keeping unmatched ids from both sides.

    With `strict`, raise an error if any id is missing a prediction or a label.
    """
    outcome = (
        F.when(F.col("status").isNull(), "no_truth")
        .when(F.col("guess").isNull(), "no_guess")
        .when(F.col("guess") == F.col("status"), "right")
        .otherwise("wrong")
    )
    # Use a left join plus an anti-join, since a full outer join cannot split a skewed company_id across tasks.
    labels = load(spark, data_dir, "company_labels")
    logged_ids = (
        load(spark, data_dir, "logged_predictions").select("company_id").distinct()
    )
    aligned = (
        LookupTable.of(labels)
        .join(_load_prediction_log(spark, data_dir), ["company_id"], "left")
        .unionByName(
            labels.join(logged_ids, "company_id", "left_anti"), allowMissingColumns=True
        )
        .select("run_id", "company_id", "guess", "status", outcome.alias("outcome"))
    )
    if strict:
        metrics.raise_if_unmatched(
            aligned.filter("outcome IN ('no_truth', 'no_guess')"), "company_id"
        )
    return aligned


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of true versus predicted status."""
    counts = metrics.confusion_counts(
        _load_prediction_pairs(spark, data_dir), "status", ["run_id"], "guess"
    )
    return counts.withColumn(
        "share",
        safe_divide(
            "n_pairs", F.sum("n_pairs").over(Window.partitionBy("run_id", "status"))
        ),
    )


def run_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and true status."""
    return metrics.class_scores(
        _load_prediction_pairs(spark, data_dir), "status", ["run_id"], "guess"
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by accuracy, and report their macro F1 and majority-class baseline accuracy."""
    run_metrics = (
        run_class_report(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.sum("support").alias("n_pairs"),
            F.sum("tp").alias("n_correct"),
            safe_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
            safe_divide(F.max("support"), F.sum("support")).alias("majority_share"),
            mean_score("f1").alias("macro_f1"),
        )
    )
    run_ids = load(spark, data_dir, "logged_predictions").select("run_id").distinct()
    return with_rank(
        run_ids.join(run_metrics, "run_id", "left").fillna(0), "accuracy", "rank"
    )


def run_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of each metric across folds, per cross-validation run and status."""
    pairs = _load_prediction_pairs(spark, data_dir, "fold").filter("fold IS NOT NULL")
    scores = metrics.class_scores(pairs, "status", ["run_id", "fold"], "guess")
    return (
        metrics.unpivot_scores(scores, ["run_id", "status"])
        .groupBy("run_id", "status", "metric")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            mean_score("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the largest run, using McNemar's significance test on the companies both predicted."""
    pairs = materialize(
        _load_prediction_pairs(spark, data_dir).selectExpr(
            "run_id", "company_id", "guess = status AS is_right"
        )
    )
    largest_run = (
        pairs.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
    )
    baseline_run_id = F.lit(largest_run and largest_run.run_id).cast("long")
    baseline = pairs.filter(F.col("run_id") == baseline_run_id).selectExpr(
        "company_id", "is_right AS baseline_is_right"
    )
    counts = (
        LookupTable.of(baseline)
        .join(pairs.filter(F.col("run_id") != baseline_run_id), ["company_id"])
        .groupBy("run_id", baseline_run_id.alias("baseline_run"))
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(is_right AND NOT baseline_is_right) AS wins"),
            F.expr("count_if(baseline_is_right AND NOT is_right) AS losses"),
        )
    )
    return counts.withColumn(
        "statistic", metrics.mcnemar_statistic(F.col("wins"), F.col("losses"))
    )


def market_slice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by run and market, with subtotals and a grand total, to find underperforming slices."""
    markets = load(spark, data_dir, "companies").select("company_id", "market")
    labels = load(spark, data_dir, "company_labels").join(markets, "company_id", "left")
    run_market_accuracy = metrics.accuracy(
        _join_true_labels(_load_prediction_log(spark, data_dir), labels),
        "status",
        ["run_id", "market"],
        "guess",
    )
    slices = run_market_accuracy.cube("run_id", "market").agg(
        F.lit(list(SLICE_LEVELS))[F.grouping_id().cast("int")].alias("level"),
        F.sum("n_tested").alias("n_pairs"),
        F.sum("n_correct").alias("n_correct"),
    )
    return metrics.with_accuracy(
        slices.select("level", "run_id", "market", "n_pairs", "n_correct"), "n_pairs"
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every confidence threshold, per run and status, for threshold tuning."""
    pairs = _load_prediction_pairs(spark, data_dir, "confidence").filter(
        "confidence BETWEEN 0 AND 1"
    )
    return metrics.precision_recall_curves(
        pairs, "status", ["run_id"], "guess", "confidence"
    )


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's status by majority vote across runs, breaking ties by the lowest run id."""
    vote_counts = (
        _load_prediction_log(spark, data_dir)
        .filter("guess IS NOT NULL")
        .groupBy("company_id", "guess")
        .agg(F.count("*").alias("votes"), F.min("run_id").alias("first_run"))
    )
    return vote_counts.groupBy("company_id").agg(
        F.min_by("guess", F.struct(-F.col("votes"), "first_run")).alias("prediction"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("n_votes"),
    )


def bootstrap_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for F1 per run and status, as point estimates are noisy for rare classes."""
    intervals = with_f1_interval(run_class_report(spark, data_dir), ["run_id"])
    return intervals.select("run_id", "status", "f1", "low", "high")
