"""A random forest baseline to compare against the k-NN classifier."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.functions.hashing import DEFAULT_SEED
from nearvote.operators.voting import PREDICTION
from nearvote.roles import Roles
from nearvote.workspace import new_scratch_path


def predict_random_forest(
    training: DataFrame, queries: DataFrame, roles: Roles, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `prediction` to `queries` from a small random forest, which needs no training rows once fitted.

    Trees differ only by feature subsampling. Bootstrapping rows would make the model depend on their partitioning.
    """
    label_type = training.schema[roles.label].dataType
    if training.isEmpty():
        return queries.limit(0).withColumn(PREDICTION, F.lit(None).cast(label_type))
    label_indexer = StringIndexer(inputCol=roles.label, outputCol="_class").fit(
        training
    )
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_class",
        predictionCol="_guess",
        probabilityCol="",
        rawPredictionCol="",
        maxDepth=7,
        maxBins=64,
        bootstrap=False,
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(roles.features), outputCol="_features")
    # A newly fitted binary classifier references its session, which is not serializable. A reloaded copy does not.
    model_path = new_scratch_path(training.sparkSession)
    forest.fit(assembler.transform(label_indexer.transform(training))).save(model_path)
    predictions = RandomForestClassificationModel.load(model_path).transform(
        assembler.transform(queries)
    )
    decoded = IndexToString(
        inputCol="_guess", outputCol=PREDICTION, labels=label_indexer.labels
    ).transform(predictions)
    return decoded.select(*queries.columns, F.col(PREDICTION).cast(label_type))
