"""Global ranking that scales to any number of ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import with_running_totals
from nearvote.workspace import materialize


def with_rank(df: DataFrame, score: str, name: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher `score`, so that ties share a rank."""
    df = materialize(df)
    score_counts = df.groupBy(score).agg(F.count("*").alias("_ties"))
    cumulative = with_running_totals(
        score_counts, [], [F.desc(score)], _through="_ties"
    )
    ranks = cumulative.select(
        score, (F.col("_through") - F.col("_ties") + 1).alias(name)
    )
    return LookupTable.of(ranks).join(df, [score]).select(*df.columns, name)
