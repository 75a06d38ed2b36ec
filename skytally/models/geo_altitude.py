"""Predict geometric altitude from barometric altitude and latitude.

The difference between the two altitudes grows with height and air temperature. Latitude is a proxy for temperature.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    radians,
)

from skytally.functions.clock import HOUR, add_seconds
from skytally.functions.values import finite_or_null, is_airborne, is_finite
from skytally.models.evaluation import TrainingResult, with_features
from skytally.workspace import materialize_and_measure

# Valid barometric altitude range, in metres. Values outside it are errors and cannot be used for prediction.
_LOWEST_M, _HIGHEST_M = -500, 20_000

# Residual scale per iteration, in metres. Each fit downweights rows whose previous residual is much larger.
_OUTLIER_SCALES_M = (500, 100, 50)

_BIN_WIDTHS = {"baro_altitude": 250, "latitude": 2, "label": 10}


def train(positions: DataFrame, test_seconds: int = HOUR) -> TrainingResult:
    """Train on airborne rows, holding out the last `test_seconds` for prediction and evaluation."""
    is_valid = col("latitude").between(-90, 90) & col("baro_altitude").between(
        _LOWEST_M, _HIGHEST_M
    )
    airborne = positions.filter(
        col("icao24").isNotNull() & is_airborne() & is_valid
    ).select("icao24", "ingestion_time", "latitude", "baro_altitude", "geo_altitude")
    test_start = positions.agg(
        add_seconds(F.max("ingestion_time"), -test_seconds)
    ).scalar()
    model = fit(
        airborne.filter(
            (col("ingestion_time") < test_start) & is_finite("geo_altitude")
        )
    )
    predictions, errors = materialize_and_measure(
        predict(model, airborne.filter(col("ingestion_time") >= test_start)),
        test=_median_error("predicted"),
        baseline=_median_error("baro_altitude"),
    )
    return TrainingResult(model, predictions, "median absolute error", **errors)


def fit(df: DataFrame) -> LinearRegressionModel | None:
    """Fit a robust regression of the altitude difference using iteratively reweighted least squares.

    The input is scanned once to build a fine-grained histogram; each iteration runs on the weighted bins.
    """
    difference = col("geo_altitude") - col("baro_altitude")
    bins, metrics = materialize_and_measure(
        df.withColumn(
            "label", greatest(least(difference, lit(_HIGHEST_M)), lit(-_HIGHEST_M))
        )
        .groupBy(*(floor(col(name) / width) for name, width in _BIN_WIDTHS.items()))
        .agg(
            count("*").alias("reports"),
            *(avg(name).alias(name) for name in _BIN_WIDTHS),
        )
        .select("reports", *_BIN_WIDTHS),
        bins=count("*"),
    )
    if not metrics["bins"]:
        return None
    bins = with_features(bins, _feature_columns())
    model = None
    predictions = bins.withColumn("prediction", lit(0.0))
    for scale in _OUTLIER_SCALES_M:
        residual = (col("label") - col("prediction")) / scale
        weighted = predictions.withColumn(
            "weight", col("reports") / (1 + residual**2) ** 2
        ).drop("prediction")
        model = LinearRegression(
            solver="normal", weightCol="weight", regParam=1e-3
        ).fit(weighted)
        predictions = model.transform(bins)
    return model


def predict(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add the `predicted` geometric altitude. Input rows must have a latitude and a barometric altitude."""
    if model is None:
        return df.withColumn("predicted", col("baro_altitude"))
    predicted = (col("baro_altitude") + col("prediction")).alias("predicted")
    return model.transform(with_features(df, _feature_columns())).select(
        *df.columns, predicted
    )


def _feature_columns() -> list[Column]:
    altitude_km = col("baro_altitude") / 1000
    cos_latitude = cos(radians("latitude"))
    return [
        altitude_km,
        cos_latitude,
        altitude_km * cos_latitude,
        altitude_km * cos_latitude**2,
    ]


def _median_error(prediction_col: str) -> Column:
    return percentile_approx(
        F.abs(finite_or_null("geo_altitude") - col(prediction_col)), 0.5
    )
