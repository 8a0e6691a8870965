"""Jobs that parse the raw investments export, predict statuses and evaluate the predictions."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.experiment import Experiment, Settings
from nearvote.functions.columns import explode_literals
from nearvote.operators.metrics import class_scores, unpivot_scores
from nearvote.operators.sampling import FOLD, range_folds
from nearvote.operators.validation import (
    DEFAULT_NEIGHBOR_COUNTS,
    fold_means,
    search_trials,
)
from nearvote.operators.voting import NEIGHBORS, votes_by_count
from nearvote.plans.inputs import export_path
from nearvote.sources.export import (
    INVESTMENTS_LAYOUT,
    Export,
    read_fields,
    raise_if_malformed,
)
from nearvote.sources.lines import RECORD_ID
from nearvote.sources.tables import Output
from nearvote.workspace import run_concurrently


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the export into a numbered record of string fields, without applying a schema."""
    return read_fields(spark, export_path(data_dir))


def investments_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into a features table and a labels table, and quarantine the malformed lines."""
    return Export.read(spark, export_path(data_dir)).store(Output(spark, output))


def investments_validation(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return the malformed lines. With `strict`, raise an error if there are any."""
    malformed = Output(spark, output)["quarantine"].replace(
        Export.scan(spark, export_path(data_dir)).malformed()
    )
    if strict:
        raise_if_malformed(malformed)
    return malformed


def investments_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on half of the export and predict the status of each record in the hold-out half."""
    return Experiment(spark, export_path(data_dir), output).holdout_predictions()


def investments_holdout_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute accuracy and per-status precision, recall and F1 on the hold-out half of the export."""
    return Experiment(spark, export_path(data_dir), output).holdout_report()


def investments_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a resumable hold-out evaluation and five-fold sweep over k = 1 to 10, and write chart files."""
    return Experiment(spark, export_path(data_dir), output).run()


def investments_sampled_run(
    spark: SparkSession, data_dir: str, output: str | None = None, percent: int = 1
) -> DataFrame:
    """Run the full experiment concurrently on the whole export and a sample, writing to separate subdirectories."""
    output_dir = Output(spark, output).path

    def run_experiment(sample_percent: int) -> DataFrame:
        experiment = Experiment(
            spark,
            export_path(data_dir),
            f"{output_dir}/{sample_percent}_percent",
            Settings(sample_percent / 100),
        )
        return experiment.run().select(F.lit(sample_percent).alias("percent"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *[
                partial(run_experiment, sample_percent)
                for sample_percent in {100, percent}
            ],
        ),
    )


def investments_range_fold_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep with legacy behaviour: folds by line range, scaling for recall only, and NaN for undefined F1."""
    experiment = Experiment(spark, export_path(data_dir), output)
    roles = INVESTMENTS_LAYOUT.roles
    k = max(DEFAULT_NEIGHBOR_COUNTS)
    folds = range_folds(
        experiment.records().select(*roles.columns),
        RECORD_ID,
        features=roles.features,
        thin_to=k,
    )
    trials = folds.withColumn("scaled", explode_literals([True, False]))
    neighbors = search_trials(
        trials, roles, k, ["scaled", FOLD], scale=F.col("scaled"), thinned=True
    )
    predictions = votes_by_count(neighbors, DEFAULT_NEIGHBOR_COUNTS)
    scores = class_scores(
        predictions, "status", ["scaled", FOLD, NEIGHBORS], f1_undefined=math.nan
    )
    mean_metrics = unpivot_scores(
        fold_means(scores, "status", ["scaled", NEIGHBORS]),
        ["scaled", NEIGHBORS, "status", "n_folds"],
    )
    legacy_metrics = mean_metrics.filter("scaled = (metric = 'recall')").select(
        "metric", NEIGHBORS, "status", "n_folds", "value"
    )
    return experiment.output["range_fold_sweep"].replace(legacy_metrics)
