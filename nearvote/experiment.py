"""The whole workflow on one export or table: load, sample, evaluate on a hold-out split, and sweep the neighbour count.

Each stage is stored under a tag made from the input files and the settings. A run that was stopped picks
up after its last finished stage; a run with other input or settings starts afresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS, Classifier
from nearvote.functions.hashing import DEFAULT_SEED, is_drawn
from nearvote.operators.metrics import (
    CLASS_METRICS,
    METRICS,
    align_predictions,
    validate_metrics,
    class_report,
)
from nearvote.operators.sampling import IS_TEST, validate_fold_count, holdout, sample
from nearvote.operators.search import EUCLIDEAN, NEAREST, Distance, answered
from nearvote.operators.search.index import validate_neighbor_count
from nearvote.operators.validation import (
    FOLD_SCHEMES,
    DEFAULT_NEIGHBOR_COUNTS,
    cross_validate,
    holdout_predictions,
)
from nearvote.operators.voting import NEIGHBORS, PREDICTION, majority_vote
from nearvote.roles import Roles
from nearvote.sources import files
from nearvote.sources.curves import write_curves
from nearvote.sources.export import (
    INVESTMENTS_LAYOUT,
    Export,
    Layout,
    raise_if_malformed,
)
from nearvote.sources.tables import Output
from nearvote.workspace import run_concurrently


@dataclass(frozen=True)
class Settings:
    """`metrics` are those that get a chart file. With `strict`, a malformed line stops the run.

    The sweep takes the `scaled_metrics` from scaled features and the others from raw ones. With
    `store_classifier`, the hold-out classifier is kept in the folder `classifier` and predicts from there.
    """

    sample_fraction: float = 1.0
    train_share: float = 0.5
    holdout_neighbors: int = DEFAULT_NEIGHBORS
    sweep_neighbors: Sequence[int] = DEFAULT_NEIGHBOR_COUNTS
    folds: int = 5
    metrics: Sequence[str] = CLASS_METRICS
    seed: int = DEFAULT_SEED
    strict: bool = False
    distance: Distance = EUCLIDEAN
    fold_scheme: str = "hash"
    scaled_metrics: Sequence[str] = METRICS
    f1_undefined: float = 0.0
    store_classifier: bool = False

    def __post_init__(self):
        validate_neighbor_count(self.holdout_neighbors)
        validate_neighbor_count(min(self.sweep_neighbors, default=0))
        validate_fold_count(self.folds)
        validate_metrics([*self.metrics, *self.scaled_metrics])
        if self.fold_scheme not in FOLD_SCHEMES:
            raise ValueError(
                f"unknown fold scheme {self.fold_scheme!r}; choose from {', '.join(FOLD_SCHEMES)}"
            )
        for name in ("sample_fraction", "train_share"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, got {getattr(self, name)}"
                )


def _stage(
    build: Callable[[Experiment], DataFrame],
) -> Callable[[Experiment], DataFrame]:
    """Store a method's result in the table of its name, and reuse that table for as long as its tag is current."""

    @wraps(build)
    def stored(experiment: Experiment) -> DataFrame:
        return experiment.output[build.__name__].resume(
            experiment.tag, lambda: build(experiment)
        )

    return stored


class Experiment:
    """Each stage runs the stages it needs, and returns its table in `output`.

    `source` is an export with the `Layout` of its fields, or a Parquet table with the `Roles` of its columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        settings: Settings = Settings(),
        layout: Layout | Roles = INVESTMENTS_LAYOUT,
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.layout = layout
        self.roles = layout if isinstance(layout, Roles) else layout.roles
        self.output = Output(spark, output)
        identity = repr(
            (files.fingerprint(spark, source) if output else None, settings, layout)
        )
        self.tag = hashlib.sha256(identity.encode()).hexdigest()[:12]

    @_stage
    def records(self) -> DataFrame:
        """The sampled, usable rows. An export's malformed lines, sampled or not, go to the table `quarantine`."""
        fraction = self.settings.sample_fraction
        seed = self.settings.seed
        if isinstance(self.layout, Roles):
            return sample(
                self.roles.examples(self.spark.read.parquet(self.source)),
                self.roles.id,
                fraction,
                seed,
            )
        is_sampled = fraction == 1 or is_drawn("sample", self.roles.id, fraction, seed)
        export = Export.read(self.spark, self.source, self.layout, is_sampled)
        malformed = self.output["quarantine"].replace(export.malformed(), self.tag)
        if self.settings.strict:
            raise_if_malformed(malformed)
        return export.records()

    @_stage
    def holdout_predictions(self) -> DataFrame:
        """The held-out records with their scaled features and a prediction."""
        k = self.settings.holdout_neighbors
        share = self.settings.train_share
        distance = self.settings.distance
        if not self.settings.store_classifier:
            options = {
                "scale": not self.roles.is_vector,
                "distance": distance,
                "seed": self.settings.seed,
            }
            return holdout_predictions(
                self.records(), self.roles, k, share, **options
            ).drop("votes")
        trial = self._split()
        folder = f"{self.output.path}/classifier"
        Classifier.fit(trial.filter(~F.col(IS_TEST)), self.roles, k, distance).save(
            folder
        )
        model = Classifier.load(self.spark, folder, distance)
        found = model.index.search(model.scaler.transform(trial.filter(IS_TEST)))
        return majority_vote(answered(found)).drop(IS_TEST, NEAREST, "votes")

    @_stage
    def holdout_report(self) -> DataFrame:
        """Scores per class of the stored predictions, which must match the held-out labels one to one."""
        trial = self._split()
        key = self.roles.id
        label = self.roles.label
        had_training = not trial.filter(~F.col(IS_TEST)).isEmpty()
        truth = trial.filter(F.col(IS_TEST) & F.lit(had_training)).select(key, label)
        pairs = align_predictions(
            self.holdout_predictions().select(key, PREDICTION), truth, key
        )
        return class_report(pairs, label, f1_undefined=self.settings.f1_undefined)

    @_stage
    def sweep(self) -> DataFrame:
        """Cross-validated scores per neighbour count and class."""
        settings = self.settings
        keys = [NEIGHBORS, self.roles.label, "n_folds", "support"]
        trials = (self.records(), self.roles, settings.sweep_neighbors, settings.folds)
        options = {
            name: getattr(settings, name)
            for name in ("fold_scheme", "distance", "f1_undefined", "seed")
        }
        scaled = [
            name
            for name in METRICS
            if name in settings.scaled_metrics and not self.roles.is_vector
        ]
        by_scaling = {
            True: scaled,
            False: [name for name in METRICS if name not in scaled],
        }
        parts = [
            cross_validate(*trials, names, scale=scale, **options)
            for scale, names in by_scaling.items()
            if names
        ]
        return reduce(lambda left, right: left.join(right, keys), parts).select(
            *keys, *METRICS
        )

    def run(self) -> DataFrame:
        """Run every stage, write the chart files, and return the scores of the hold-out split and the sweep."""
        self.records()
        report, sweep = run_concurrently(self.spark, self.holdout_report, self.sweep)
        write_curves(sweep, self.roles.label, self.settings.metrics, self.output.path)

        columns = ["stage", NEIGHBORS, self.roles.label, "n_sets", *METRICS]
        held_out = {
            "stage": F.lit("holdout"),
            NEIGHBORS: F.lit(self.settings.holdout_neighbors),
            "n_sets": F.lit(1),
        }
        swept = {"stage": F.lit("sweep"), "n_sets": F.col("n_folds")}
        return (
            report.withColumns(held_out)
            .select(columns)
            .union(sweep.withColumns(swept).select(columns))
        )

    def _split(self) -> DataFrame:
        return holdout(
            self.records(), self.roles.id, self.settings.train_share, self.settings.seed
        )
