"""Jobs that apply the classifier to a second dataset (flower measurements) and handle metric curve files."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS, classify
from nearvote.experiment import Experiment, Settings
from nearvote.functions.numbers import all_finite
from nearvote.operators.metrics import CLASS_METRICS
from nearvote.operators.search import EUCLIDEAN, NEAREST, Distance
from nearvote.operators.search.distances import norm, add_tolerance
from nearvote.operators.search.radius import vote_within_radius
from nearvote.operators.validation import (
    DEFAULT_NEIGHBOR_COUNTS,
    cross_validate,
    metric_curves,
)
from nearvote.operators.voting import PREDICTION
from nearvote.sources.catalog import SPECIMEN_FEATURES, SPECIMEN_ROLES, load, table_path
from nearvote.sources.curves import CurveFiles, read_curves, write_curves
from nearvote.sources.tables import Output
from nearvote.workspace import materialize, ensure_parallelism

CHARTED_SPECIES = ("velmora", "tarnissa", "quillosa", "ombrelia")


@dataclass(frozen=True)
class SepalPetalDistance(Distance):
    """Example custom distance: the Euclidean sepal distance plus the Euclidean petal distance."""

    def between(self, queries, points):
        return norm(queries[:2] - points[:2], 2) + norm(queries[2:] - points[2:], 2)

    def reach(self, radius, queries):
        # The Euclidean distance over all four features is a lower bound on this sum.
        return add_tolerance(radius)


@dataclass(frozen=True)
class Canberra(Distance):
    """Canberra distance: the sum of per-feature relative differences, treating 0/0 as 0."""

    def between(self, queries, points):
        return sum(
            np.abs(q - p) / np.where(q == p, 1, np.abs(q) + np.abs(p))
            for q, p in zip(queries, points)
        )

    def reach(self, radius, queries):
        # A per-feature term t < 1 bounds |q - p| by 2t / (1 - t) * |q|. At t = 1 the difference is unbounded.
        max_term = add_tolerance(radius)
        return np.where(
            max_term < 1,
            add_tolerance(2 * max_term / (1 - max_term) * np.abs(queries).max(axis=0)),
            np.inf,
        )


def _load_labelled_and_unlabelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    specimens = materialize(
        ensure_parallelism(load(spark, data_dir, "specimens")).filter(
            all_finite(SPECIMEN_FEATURES)
        )
    )
    return specimens.filter("species IS NOT NULL"), specimens.filter(
        "species IS NULL"
    ).drop("species")


def classify_specimens(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBORS,
    distance: Distance = EUCLIDEAN,
) -> DataFrame:
    """Classify each unlabelled specimen by majority vote of its k nearest labelled neighbours."""
    labelled, unlabelled = _load_labelled_and_unlabelled(spark, data_dir)
    nearest_distance = F.get(f"{NEAREST}.distance", 0).alias("nearest_distance")
    return classify(labelled, unlabelled, SPECIMEN_ROLES, k, distance).select(
        "specimen_id", PREDICTION, "votes", nearest_distance
    )


def custom_distance(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify unlabelled specimens using the dataset-specific `SepalPetalDistance`."""
    return classify_specimens(spark, data_dir, k, SepalPetalDistance())


def custom_distance_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full workflow with a custom schema, label and distance, using a saved classifier."""
    settings = Settings(distance=Canberra(), store_classifier=True)
    return Experiment(
        spark, table_path(data_dir, "specimens"), output, settings, SPECIMEN_ROLES
    ).run()


def radius_vote(spark: SparkSession, data_dir: str, radius: float = 0.55) -> DataFrame:
    """Classify unlabelled specimens by all labelled neighbours within `radius`, predicting null if there are none."""
    labelled, unlabelled = _load_labelled_and_unlabelled(spark, data_dir)
    return vote_within_radius(labelled, unlabelled, SPECIMEN_ROLES, radius).drop(
        *SPECIMEN_FEATURES
    )


def specimen_metric_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sweep k from 1 to 10, write the curve files, and return one series per species in `CHARTED_SPECIES`."""
    labelled, _ = _load_labelled_and_unlabelled(spark, data_dir)
    sweep = materialize(
        cross_validate(labelled, SPECIMEN_ROLES, DEFAULT_NEIGHBOR_COUNTS)
    )
    write_curves(sweep, "species", CLASS_METRICS, Output(spark, output).path)
    return metric_curves(sweep, "species", CHARTED_SPECIES, DEFAULT_NEIGHBOR_COUNTS)


def curve_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep and read back its curve files, which cover every species."""
    output_dir = Output(spark, output).path
    specimen_metric_curves(spark, data_dir, output_dir)
    return read_curves(spark, output_dir)


def curve_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all experiments' curve files into one table of series, and write the skipped records with reasons."""
    curves = CurveFiles.parse(load(spark, data_dir, "curve_files"))
    Output(spark, output)["skipped"].replace(curves.skipped())
    return curves.series()
