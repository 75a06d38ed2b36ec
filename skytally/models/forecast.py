"""Forecast each zone's aircraft count for the next period from the preceding periods."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    rint,
    sequence,
    timestamp_seconds,
    when,
)

from skytally.functions.clock import MINUTE, period_index
from skytally.functions.geo import zone_columns
from skytally.functions.values import is_airborne
from skytally.models.evaluation import TrainingResult, with_features
from skytally.operators.tracks import get_sightings
from skytally.workspace import materialize, materialize_and_measure

PERIOD_SECONDS = 10 * MINUTE

_ZONE_KEYS = ["zone_lat", "zone_lon"]
_LOOKBACK_PERIODS = 6


def train(
    positions: DataFrame, degrees: int = 5, test_periods: int = 6
) -> TrainingResult:
    """Train on earlier periods, then forecast each of the last `test_periods` complete periods one step ahead.

    The target is the change from the previous period, so with little data the model falls back to a naive forecast.
    """
    (current_period,) = positions.agg(
        F.max(period_index("ingestion_time", PERIOD_SECONDS))
    ).first()
    first_test_period = (current_period or 0) - test_periods
    is_training_example = (col("period") < first_test_period) & (col("usual") > 0)
    dataset, metrics = materialize_and_measure(
        _build_lagged_examples(
            _count_aircraft(positions, degrees), first_test_period, test_periods
        ),
        examples=count_if(is_training_example),
    )
    actual = col("actual")
    previous = col("previous")
    dataset = with_features(
        dataset,
        [previous, col("usual") - previous, col("older") - previous, col("landed")],
    )
    if metrics["examples"]:
        # Down-weight busy zones, since the variance of a count grows with its mean.
        examples = dataset.filter(is_training_example).withColumns(
            {"label": actual - previous, "weight": 1 / (col("usual") + 1)}
        )
        model = LinearRegression(
            solver="normal", fitIntercept=False, weightCol="weight", regParam=0.02
        ).fit(examples)
        predicted_changes = model.transform(dataset.filter("asked"))
    else:
        model = None
        predicted_changes = dataset.filter("asked").withColumn("prediction", lit(0.0))

    period_start = timestamp_seconds(col("period") * PERIOD_SECONDS).alias(
        "period_start"
    )
    forecast = rint(greatest(previous + col("prediction"), lit(0.0))).alias("forecast")
    forecasts, errors = materialize_and_measure(
        predicted_changes.select(*_ZONE_KEYS, period_start, actual, forecast, previous),
        test=avg(F.abs(actual - col("forecast"))),
        baseline=avg(F.abs(actual - previous)),
    )
    return TrainingResult(
        model, forecasts.drop("previous"), "mean absolute error", **errors
    )


def _count_aircraft(positions: DataFrame, degrees: int) -> DataFrame:
    """Count the `aircraft` per zone and period, and how many of them `landed` and will soon stop reporting."""
    time = col("ingestion_time")
    has_landed = F.max(when(col("on_ground"), time)) > F.max(when(is_airborne(), time))
    return (
        get_sightings(positions)
        .groupBy(
            *zone_columns(degrees),
            period_index(time, PERIOD_SECONDS).alias("period"),
            "icao24",
        )
        .agg(has_landed.alias("landed"))
        .groupBy(*_ZONE_KEYS, "period")
        .agg(count("*").alias("aircraft"), count_if("landed").alias("landed"))
    )


def _build_lagged_examples(
    counts: DataFrame, first_test_period: int, test_periods: int
) -> DataFrame:
    """Build lag features per zone and period. `asked` flags the test periods of zones seen before the test window.

    Each count is exploded into the later periods whose lookback window includes it, so gaps need no filling.
    """
    period = col("period")
    last_test_period = first_test_period + test_periods - 1
    counts = materialize(counts.filter(period <= last_test_period))
    test_keys = (
        counts.filter(period < first_test_period)
        .select(*_ZONE_KEYS, lit(True).alias("asked"))
        .distinct()
        .withColumn(
            "period", explode(sequence(lit(first_test_period), lit(last_test_period)))
        )
    )
    lag = col("age")

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        counts.withColumn("age", explode(sequence(lit(0), lit(_LOOKBACK_PERIODS))))
        .withColumn("period", period + lag)
        .unionByName(test_keys, allowMissingColumns=True)
        .groupBy(*_ZONE_KEYS, "period")
        .agg(
            sum_if("aircraft", lag == 0).alias("actual"),
            sum_if("aircraft", lag == 1).alias("previous"),
            sum_if("aircraft", lag == 2).alias("older"),
            (sum_if("aircraft", lag > 0) / _LOOKBACK_PERIODS).alias("usual"),
            sum_if("landed", lag == 1).alias("landed"),
            bool_or("asked").alias("asked"),
        )
    )
