"""Shared helpers for model training, evaluation and persistence."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, current_timestamp, lit, substring

from skytally.sources.store import FolderStore

log = logging.getLogger(__name__)

_HELD_OUT_DIGITS = ("0", "1", "2", "3")
_ROWS_PER_TRAINING_TASK = 2_000_000


class TrainingResult(NamedTuple):
    """A model with its predictions, test score and baseline score. `model` is None if there were no training rows."""

    model: Model | None
    predictions: DataFrame
    metric: str
    test: float | None
    baseline: float | None


def save_model(result: TrainingResult, store: FolderStore, name: str) -> DataFrame:
    """Save the model as a new version, append its scores to `model_scores`, and return its predictions."""
    path = None
    if result.model is not None:
        path = store.folder.child(store.folder.new_name(f"models/{name}"))
        result.model.save(path)
    log.info(
        "%s: %s is %s in the test and %s for the baseline",
        name,
        result.metric,
        result.test,
        result.baseline,
    )
    entry = store.spark.range(1, numPartitions=1).select(
        lit(name).alias("model"),
        current_timestamp().alias("trained_at"),
        lit(path).cast("string").alias("path"),
        lit(result.metric).alias("metric"),
        lit(result.test).cast("double").alias("test"),
        lit(result.baseline).cast("double").alias("baseline"),
    )
    store.table("model_scores").append(entry)
    return result.predictions


def is_held_out() -> Column:
    """Return whether a row's aircraft is in the test set. About a quarter are, based on the last digit of `icao24`."""
    return substring("icao24", -1, 1).isin(*_HELD_OUT_DIGITS)


def with_features(df: DataFrame, features: Iterable[Column]) -> DataFrame:
    """Assemble the given columns into an MLlib `features` vector column."""
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )


def order_deterministically(df: DataFrame, keys: list[str], num_rows: int) -> DataFrame:
    """Repartition and sort training rows by `keys`, so that a seeded model does not depend on file layout."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_rows // _ROWS_PER_TRAINING_TASK,
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
