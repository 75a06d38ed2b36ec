"""Predict an aircraft's category from its flight behaviour."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count_if, lit, when

from skytally.functions.values import is_airborne, plausible_speed
from skytally.models.evaluation import (
    TrainingResult,
    order_deterministically,
    is_held_out,
    with_features,
)
from skytally.operators.fleet import clean_addresses
from skytally.operators.ranking import get_max_row_per_key
from skytally.workspace import materialize_and_measure

# Readings beyond these limits (metres and metres per second) are treated as outliers.
_MAX_ALTITUDE_M = 16_000
_MAX_VERTICAL_RATE = 40

# Maximum absolute vertical rate, in metres per second, that counts as level flight.
_LEVEL_RATE_THRESHOLD = 1

_MISSING_VALUE = -1.0


def build_aircraft_features(positions: DataFrame) -> DataFrame:
    """Return `icao24` and `features` for each aircraft, as expected by the saved model.

    The features are the mean speed, altitude and vertical rate in climb, level flight and descent.
    """
    rate = col("vertical_rate")
    altitude = col("baro_altitude")
    phases = (
        rate.between(_LEVEL_RATE_THRESHOLD, _MAX_VERTICAL_RATE),
        rate.between(-_LEVEL_RATE_THRESHOLD, _LEVEL_RATE_THRESHOLD),
        rate.between(-_MAX_VERTICAL_RATE, -_LEVEL_RATE_THRESHOLD),
    )
    readings = (
        plausible_speed(),
        when(F.abs(altitude) <= _MAX_ALTITUDE_M, altitude),
        rate,
    )
    means = [
        avg(when(is_airborne() & phase, reading))
        for phase in phases
        for reading in readings
    ]
    aircraft_means = (
        clean_addresses(positions).groupBy("icao24").agg(array(*means).alias("means"))
    )
    # Round so that the features do not depend on floating-point summation order.
    features = (
        coalesce(F.round(col("means")[index], 3), lit(_MISSING_VALUE))
        for index in range(len(means))
    )
    return with_features(aircraft_means, features).drop("means")


def train(
    positions: DataFrame, aircraft_refs: DataFrame, seed: int = 0
) -> TrainingResult:
    """Train on the labelled aircraft outside the test set, then classify all aircraft."""
    reference_labels = clean_addresses(aircraft_refs).select(
        "icao24", "updated_at", col("category").alias("label")
    )
    labels = get_max_row_per_key(
        reference_labels.filter("label IS NOT NULL"), ["icao24"], ["updated_at"]
    ).drop("updated_at")
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    aircraft, metrics = materialize_and_measure(
        build_aircraft_features(positions)
        .join(labels, "icao24", "left")
        .withColumn("split", split),
        examples=count_if(col("split") == "train"),
    )
    if metrics["examples"]:
        model = _fit(aircraft.filter("split = 'train'"), metrics["examples"], seed)
        classified = model.transform(aircraft)
        majority_class = model.stages[-1].getLabels()[0]
    else:
        model = None
        classified = aircraft.withColumn("predicted", lit(None).cast("string"))
        majority_class = None
    predictions, scores = materialize_and_measure(
        classified.select("icao24", "label", "split", "predicted"),
        test=_accuracy(col("predicted")),
        baseline=_accuracy(lit(majority_class)),
    )
    return TrainingResult(model, predictions, "accuracy", **scores)


def _fit(examples: DataFrame, num_examples: int, seed: int) -> PipelineModel:
    """Fit a random forest and append a stage that maps class indices to labels, ordered most frequent first."""
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(examples)
    # Declare at least three classes: with fewer, the forest keeps a summary that Spark 4.1 fails to send to executors.
    class_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(indexer.labels), 3)}
    }
    indexed = order_deterministically(
        indexer.transform(examples).withMetadata("class", class_metadata),
        ["icao24"],
        num_examples,
    )
    forest = RandomForestClassifier(
        labelCol="class", numTrees=30, maxDepth=6, seed=seed
    ).fit(indexed)
    return PipelineModel(
        [
            forest,
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )


def _accuracy(prediction: Column) -> Column:
    return avg(
        when(col("split") == "test", (col("label") == prediction).cast("double"))
    )
