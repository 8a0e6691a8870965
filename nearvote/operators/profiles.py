"""Profiling of feature distributions. Exact order statistics are computed from counts of distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.functions.numbers import finite_or_null
from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import with_running_totals
from nearvote.workspace import materialize, materialize_with_metrics


def value_counts(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, `feature` and `value` as `n`. Non-finite values are treated as null."""
    unpivoted = rows.unpivot(list(by), list(features), "feature", "value")
    return unpivoted.groupBy(
        *by, "feature", finite_or_null(F.col("value")).alias("value")
    ).agg(F.count("*").alias("n"))


def describe_features(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute finite, missing and zero counts, min, max, mean and exact median per group and feature."""
    keys = [*by, "feature"]
    counts = materialize(value_counts(rows, features, by))
    summary = LookupTable.of(
        counts.groupBy(*keys).agg(
            F.expr("sum(if(value IS NULL, 0, n)) AS n_finite"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
            F.expr("sum(if(value = 0, n, 0)) AS n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("sum(value * n) / sum(if(value IS NULL, NULL, n)) AS mean"),
        )
    )
    finite_counts = summary.join(counts.filter("value IS NOT NULL"), keys).select(
        *counts.columns, "n_finite"
    )
    # A value occupies ranks `through - n + 1` to `through`. The median averages the one or two values at the midpoint.
    medians = (
        with_running_totals(finite_counts, keys, ["value"], through="n")
        .filter("n_finite BETWEEN 2 * (through - n) AND 2 * through")
        .groupBy(*keys)
        .agg(F.avg("value").alias("median"))
    )
    return summary.frame.join(medians, keys, "left")


def compute_drift(
    baseline: DataFrame, recent: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Measure per-feature drift from `baseline` for each `period` of `recent`. All values must be finite.

    Returns `n_rows`, the counts `n_below` and `n_above` the baseline's range, and `max_gap`, the exact
    Kolmogorov-Smirnov distance. The baseline is sorted once, regardless of the number of periods.
    """
    baseline_counts, stats = materialize_with_metrics(
        value_counts(baseline, features).withColumnRenamed("n", "n_known"),
        values=F.sum("n_known"),
    )
    n_baseline = (stats["values"] or 0) // len(features)
    recent_counts = value_counts(recent, features, [period]).select(
        "feature", "value", F.struct(period, "n").alias("seen")
    )
    combined_counts = (
        baseline_counts.unionByName(recent_counts, allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(
            F.coalesce(F.sum("n_known"), F.lit(0)).alias("n_known"),
            F.collect_list("seen").alias("periods"),
        )
    )
    with_baseline_cdf = with_running_totals(
        combined_counts, ["feature"], ["value"], known_through="n_known"
    ).select("feature", "value", "n_known", "known_through", F.inline("periods"))
    period_sizes = LookupTable.of(
        recent.groupBy(period).agg(F.count("*").alias("n_rows"))
    )
    cumulative = with_running_totals(
        period_sizes.join(with_baseline_cdf, [period]),
        [period, "feature"],
        ["value"],
        through="n",
    )

    # A period's empirical CDF is constant between its values, so the gap peaks at a value or just below one.
    gap_at = f"abs(known_through / {n_baseline} - through / n_rows)"
    gap_below = (
        f"abs((known_through - n_known) / {n_baseline} - (through - n) / n_rows)"
    )
    return (
        cumulative.filter(F.lit(n_baseline > 0))
        .groupBy(period, "feature", "n_rows")
        .agg(
            F.expr("sum(if(known_through = 0, n, 0)) AS n_below"),
            F.expr(f"sum(if(known_through - n_known = {n_baseline}, n, 0)) AS n_above"),
            F.expr(f"max(greatest({gap_at}, {gap_below})) AS max_gap"),
        )
    )


def approximate_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate a finite quantile `value` per feature and `percent`, with a rank error of at most `n_values / accuracy`."""
    probabilities = F.lit([percent / 100 for percent in percents])

    def build_sketch(name):
        value = finite_or_null(F.col(name))
        quantiles = F.percentile_approx(value, probabilities, accuracy)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            quantiles.alias("quantiles"),
        )

    return (
        rows.agg(F.array(*map(build_sketch, features)).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "feature", "n_values", F.posexplode("quantiles").alias("place", "value")
        )
        .select(
            "feature",
            F.lit(list(percents))[F.col("place")].alias("percent"),
            "n_values",
            "value",
        )
    )
