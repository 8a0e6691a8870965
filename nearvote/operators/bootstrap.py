"""Bootstrap confidence intervals for per-class F1."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.hashing import DEFAULT_SEED


def with_f1_interval(
    scores: DataFrame,
    by: Sequence[str],
    level: float = 0.95,
    resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the F1 confidence bounds `low` and `high` to the output of `class_scores`.

    For a given class, each row is a true positive, an error (false positive or false negative) or a true negative.
    Resampling is therefore a multinomial draw over three counts, whose cost does not depend on the number of rows.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def compute_interval(total: int, tp: int, errors: int) -> np.ndarray:
        proportions = np.array([tp, errors, total - tp - errors]) / total
        rng = np.random.default_rng([seed, total, tp, errors])
        sampled_tp, sampled_errors, _ = rng.multinomial(total, proportions, resamples).T
        f1 = 2 * sampled_tp / np.maximum(2 * sampled_tp + sampled_errors, 1)
        return np.quantile(f1, quantiles, method="inverted_cdf")

    @F.pandas_udf("low double, high double")
    def interval_udf(
        total: pd.Series, tp: pd.Series, errors: pd.Series
    ) -> pd.DataFrame:
        # Memoize, since small groups often have identical counts.
        return pd.DataFrame(
            list(map(cache(compute_interval), total, tp, errors)),
            columns=["low", "high"],
        )

    # There are few rows but each is expensive, so repartition explicitly to use all cores.
    repartitioned = scores.repartition(
        scores.sparkSession.sparkContext.defaultParallelism, *by
    )
    with_totals = repartitioned.withColumn(
        "_total", F.sum("support").over(Window.partitionBy(*by))
    )
    bounds = interval_udf("_total", "tp", F.expr("support + predicted - 2 * tp"))
    return with_totals.withColumn("_bounds", bounds).select(
        *scores.columns, "_bounds.low", "_bounds.high"
    )
