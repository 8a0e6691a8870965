"""Streaming jobs that run over the stored input tables until all available data is processed.

Rerunning a job with the same `output` directory resumes it from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearvote.classifier import Classifier
from nearvote.plans.inputs import load_companies_with_status, load_training_companies
from nearvote.sources.catalog import COMPANY_ROLES, load
from nearvote.sources.indexes import StoredIndex
from nearvote.sources.tables import Output
from nearvote.streaming.jobs import (
    DailyAccuracy,
    LineIngest,
    OutcomeMatch,
    RequestScoring,
    ScalerBounds,
)
from nearvote.streaming.sources import replay_as_stream


def stream_line_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest streaming export lines into a typed table with exactly-once semantics."""
    job_output = Output(spark, output)
    return LineIngest(job_output).catch_up(
        replay_as_stream(data_dir, "investment_lines", job_output)
    )


def stream_request_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify streaming requests against a static training set with exactly-once semantics."""
    job_output = Output(spark, output)
    model_path = f"{job_output.path}/model"
    if not StoredIndex.exists(spark, model_path):
        Classifier.fit(load_training_companies(spark, data_dir), COMPANY_ROLES).save(
            model_path
        )
    return RequestScoring(job_output, Classifier.load(spark, model_path)).catch_up(
        replay_as_stream(data_dir, "scoring_requests", job_output)
    )


def stream_scaler_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the training set and the scaler's bounds under inserts, updates and deletes."""
    job_output = Output(spark, output)
    job = ScalerBounds(job_output, load_companies_with_status(spark, data_dir))
    return job.catch_up(replay_as_stream(data_dir, "company_updates", job_output))


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily accuracy per run from the stream of logged predictions."""
    job_output = Output(spark, output)
    labels_df = load(spark, data_dir, "company_labels")
    return DailyAccuracy(job_output, labels_df).catch_up(
        replay_as_stream(data_dir, "logged_predictions", job_output)
    )


def stream_outcome_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join streaming predictions to the statuses reported for the same company within the following week."""
    job_output = Output(spark, output)
    predictions_df, updates_df = (
        replay_as_stream(data_dir, name, job_output)
        for name in ("logged_predictions", "company_updates")
    )
    return OutcomeMatch(job_output).catch_up(
        OutcomeMatch.events(predictions_df, updates_df)
    )
