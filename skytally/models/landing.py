"""Predict the time to landing for airborne aircraft."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lag,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skytally.functions.clock import HOUR, seconds_between
from skytally.functions.values import finite_or_null
from skytally.models.evaluation import (
    TrainingResult,
    order_deterministically,
    is_held_out,
    with_features,
)
from skytally.operators.flights import with_next_ground_time
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import with_overlapping_slices
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import materialize, materialize_and_measure

HORIZON_SECONDS = HOUR

_SNAPSHOT_KEYS = ["icao24", "ingestion_time"]
_READINGS = {"altitude": "baro_altitude", "climb": "vertical_rate", "speed": "velocity"}
_PEAK_EXPRESSIONS = {
    "from_ground": "int(on_ground)",
    **{f"top_{name}": name for name in _READINGS},
}
_STATE_FEATURES = [*_READINGS, "seconds_flown", *_PEAK_EXPRESSIONS]

# Sentinel values outside the valid range, so a tree can isolate them with a split.
_MISSING_VALUE = -1000.0
_NOT_DESCENDING = 1e5


def build_flight_states(positions: DataFrame) -> DataFrame:
    """Build point-in-time flight features for each unambiguous airborne snapshot of an ICAO address.

    `actual_seconds` is the time until the next ground report, or null if there is none within the horizon.
    """
    slice_window = Window.partitionBy("icao24", "_slice").orderBy("ingestion_time")
    flight_window = Window.partitionBy("icao24", "_slice", "began").orderBy(
        "ingestion_time"
    )
    in_contact = seconds_between("seen_before", "ingestion_time") <= CONTACT_GAP_SECONDS
    is_same_flight = in_contact & ~col("on_ground").eqNullSafe(True)
    sliced = with_overlapping_slices(
        _deduplicate_snapshots(positions),
        "ingestion_time",
        CONTACT_GAP_SECONDS,
        HORIZON_SECONDS,
    )
    slice_states = materialize(
        with_next_ground_time(sliced, HORIZON_SECONDS)
        .withColumn("seen_before", lag("ingestion_time").over(slice_window))
        .filter("_own")
        .withColumn(
            "began",
            F.max(when(is_same_flight, None).otherwise(col("ingestion_time"))).over(
                slice_window
            ),
        )
        .withColumns(
            {
                name: F.max(F.expr(expr)).over(flight_window)
                for name, expr in _PEAK_EXPRESSIONS.items()
            }
        )
    )
    # A flight that started in an earlier slice carries forward the final state of the previous slice.
    initial_state = when(col("began").isNull(), col("opening"))
    return (
        Lookup(_compute_slice_initial_states(slice_states), ["icao24", "_slice"])
        .join(slice_states.filter("unambiguous AND NOT on_ground"))
        .withColumns(
            {
                name: greatest(name, initial_state[name])
                for name in ("began", *_PEAK_EXPRESSIONS)
            }
        )
        .withColumn("seconds_flown", seconds_between("began", "ingestion_time"))
        .select(
            *_SNAPSHOT_KEYS,
            seconds_between("ingestion_time", "ground_time").alias("actual_seconds"),
            *_STATE_FEATURES,
        )
    )


def train(positions: DataFrame, seed: int = 0) -> TrainingResult:
    """Train a random forest on the training aircraft and predict time to landing for the held-out aircraft."""
    time_to_landing = col("actual_seconds")
    labelled_states, metrics = materialize_and_measure(
        build_flight_states(positions).filter(time_to_landing.isNotNull()),
        examples=count_if(~is_held_out()),
        median=percentile_approx(when(~is_held_out(), time_to_landing), 0.5),
    )
    model = None
    if metrics["examples"]:
        training_set = order_deterministically(
            labelled_states.filter(~is_held_out()), _SNAPSHOT_KEYS, metrics["examples"]
        )
        forest = RandomForestRegressor(
            numTrees=12,
            maxDepth=8,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        # A square-root label transform brings predictions close to the median, which minimises absolute error.
        model = forest.fit(
            with_features(training_set, _feature_columns()).withColumn(
                "label", sqrt(time_to_landing)
            )
        )
    predictions, errors = materialize_and_measure(
        predict(model, labelled_states.filter(is_held_out())).drop(*_STATE_FEATURES),
        test=avg(F.abs(time_to_landing - col("predicted_seconds"))),
        baseline=avg(F.abs(time_to_landing - lit(metrics["median"]))),
    )
    return TrainingResult(model, predictions, "mean absolute error", **errors)


def predict(model: RandomForestRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to the output of `build_flight_states`."""
    if model is None:
        return df.withColumn("predicted_seconds", lit(HORIZON_SECONDS / 2))
    predicted = least(col("prediction") ** 2, lit(HORIZON_SECONDS)).alias(
        "predicted_seconds"
    )
    return model.transform(with_features(df, _feature_columns())).select(
        *df.columns, predicted
    )


def _compute_slice_initial_states(slice_states: DataFrame) -> DataFrame:
    """Return the `opening` state (flight start time and running maxima) of each slice that continues a flight."""
    final_state = F.max(struct("ingestion_time", "began", *_PEAK_EXPRESSIONS))
    aircraft_window = Window.partitionBy("icao24").orderBy("_slice")
    flight_window = Window.partitionBy("icao24", "began").orderBy("_slice")
    return (
        slice_states.groupBy("icao24", "_slice")
        .agg(
            final_state.alias("last"), bool_or(col("began").isNull()).alias("continues")
        )
        .select("icao24", "_slice", "continues", "last.*")
        .withColumn("began", F.max("began").over(aircraft_window))
        .withColumns(
            {name: F.max(name).over(flight_window) for name in _PEAK_EXPRESSIONS}
        )
        .withColumn(
            "opening", lag(struct("began", *_PEAK_EXPRESSIONS)).over(aircraft_window)
        )
        .filter("continues")
        .select("icao24", "_slice", "opening")
    )


def _deduplicate_snapshots(positions: DataFrame) -> DataFrame:
    """Return one row per ICAO address and snapshot, flagged `unambiguous` if all its source rows are identical."""
    value_columns = [name for name in positions.columns if name not in _SNAPSHOT_KEYS]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns))
    return (
        positions.filter("icao24 IS NOT NULL")
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            (F.min(row_hash) == F.max(row_hash)).alias("unambiguous"),
            bool_or("on_ground").alias("on_ground"),
            *(
                F.max(finite_or_null(column)).alias(name)
                for name, column in _READINGS.items()
            ),
        )
    )


def _feature_columns() -> list[Column]:
    altitude, climb_rate, speed = map(col, _READINGS)
    derived = (
        when(climb_rate < -1, altitude / -climb_rate).otherwise(_NOT_DESCENDING),
        col("top_altitude") - altitude,
        speed / greatest("top_speed", lit(1.0)),
    )
    return [
        coalesce(feature, lit(_MISSING_VALUE))
        for feature in (*_STATE_FEATURES, *derived)
    ]
