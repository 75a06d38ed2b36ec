"""Estimate true aircraft positions with a Kalman smoother.

Dead reckoning from speed and heading gives a path of the right shape that slowly drifts. Reported positions do
not drift, but can be noisy, stale or outliers. The offset between the two is modelled as a random walk and
estimated with a forward-backward Kalman filter, excluding stale positions and outliers.

Tracks are partitioned into time slices. The filter state is propagated across slices in both directions, so
every estimate uses the full track regardless of slice boundaries. A slice with empty overlap margins has no
state to inherit and is completed in the first pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from skytally.functions import kalman
from skytally.functions.arrays import (
    ecef_to_lat_lon,
    fill_missing,
    vector_norms,
    to_ecef_positions,
    neighbour_indices,
    to_ecef_velocities,
)
from skytally.functions.clock import MICROS_PER_SECOND
from skytally.functions.values import MAX_SPEED
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import map_ordered_groups, with_overlapping_slices
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import materialize_in_small_tasks

_POSITION_ERROR_M = 30.0
_TIMING_ERROR_SECONDS = 3.0
_OUTLIER_MARGIN_M = 2000.0
_OUTLIER_SIGMAS = 5.0

# A report's weight depends on seven chained neighbour lookups, each reaching up to this far.
_NEIGHBOUR_WINDOW_SECONDS = CONTACT_GAP_SECONDS
_MARGIN_SECONDS = 7 * _NEIGHBOUR_WINDOW_SECONDS

_TRACK_KEYS = ["icao24", "track_id"]
_SLICE_KEYS = [*_TRACK_KEYS, "_slice"]
_REPORT_COLUMNS = ["micros", "latitude", "longitude"]
_STATUSES = ["ok", "stale", "stray"]

_STEP_COLUMNS = ["jump_x", "jump_y", "jump_z", "drift", "weight"]
_BEFORE, _AFTER = (
    [f"{side}_{i}" for i in range(kalman.ESTIMATE_SIZE)] for side in ("before", "after")
)
_SLICE_SCHEMA = "icao24 string, track_id bigint, _slice bigint"
_ESTIMATE_COLUMNS = ["likely_latitude", "likely_longitude", "uncertainty_m"]
_ESTIMATED_SCHEMA = ", ".join(
    [
        _SLICE_SCHEMA,
        "micros bigint, latitude double, longitude double, status int",
        *(f"{name} double" for name in _ESTIMATE_COLUMNS),
    ]
)
_FIRST_PASS_SCHEMA = ", ".join(
    [
        _ESTIMATED_SCHEMA,
        "finished boolean, whole array<double>",
        *(f"{name} double" for name in _STEP_COLUMNS),
    ]
)
_BOUNDARY_SCHEMA = ", ".join(
    [_SLICE_SCHEMA, *(f"{name} double" for name in _BEFORE + _AFTER)]
)


def smooth_tracks(tracks: DataFrame) -> DataFrame:
    """Return one estimated position per track and snapshot, with the reported position and its `status`.

    `tracks` contains reports with a `track_id`. The status is `ok`, `stale` or `stray` (outlier). All positions in
    a snapshot are considered, and the best one is returned as the reported position.
    """
    reports = tracks.select(
        *_TRACK_KEYS,
        "ingestion_time",
        "latitude",
        "longitude",
        "velocity",
        "true_track",
    )
    sliced = with_overlapping_slices(
        reports, "ingestion_time", _MARGIN_SECONDS, _MARGIN_SECONDS
    )
    # Repartition once so that deduplication and the per-slice sort share a shuffle.
    deduplicated = (
        sliced.repartition(*_SLICE_KEYS)
        .withColumn("micros", unix_micros("ingestion_time"))
        .groupBy(*_SLICE_KEYS, *_REPORT_COLUMNS, "_own")
        .agg(
            F.max("velocity").alias("velocity"), F.max("true_track").alias("true_track")
        )
    )
    first_pass = materialize_in_small_tasks(
        map_ordered_groups(
            deduplicated,
            _SLICE_KEYS,
            _REPORT_COLUMNS,
            _run_first_pass,
            _FIRST_PASS_SCHEMA,
        )
    )
    slice_summaries = first_pass.where("whole IS NOT NULL").select(
        *_SLICE_KEYS, "whole"
    )
    boundary_states = Lookup(
        map_ordered_groups(
            slice_summaries,
            _TRACK_KEYS,
            ["_slice"],
            _propagate_boundary_states,
            _BOUNDARY_SCHEMA,
        ),
        _SLICE_KEYS,
    )
    pending = boundary_states.join(
        first_pass.where("NOT finished").select(
            *_SLICE_KEYS, *_REPORT_COLUMNS, "status", *_STEP_COLUMNS
        )
    )
    second_pass = map_ordered_groups(
        pending, _SLICE_KEYS, _REPORT_COLUMNS, _estimate_positions, _ESTIMATED_SCHEMA
    )
    return second_pass.unionByName(
        first_pass.where("finished").select(*second_pass.columns)
    ).select(
        *_TRACK_KEYS,
        timestamp_micros("micros").alias("ingestion_time"),
        col("likely_latitude").alias("latitude"),
        col("likely_longitude").alias("longitude"),
        "uncertainty_m",
        col("latitude").alias("reported_latitude"),
        col("longitude").alias("reported_longitude"),
        lit(_STATUSES)[col("status")].alias("status"),
    )


def _run_first_pass(frame: pd.DataFrame) -> pd.DataFrame:
    """Return `finished` estimates for slices with empty margins, and weighted steps for all other slices."""
    is_own = frame["_own"].to_numpy()
    slice_ids = np.cumsum(frame["_first"].to_numpy())
    is_isolated = ~np.isin(slice_ids[is_own], slice_ids[~is_own])
    weighted_steps = _compute_weighted_steps(frame)
    pending = weighted_steps[~is_isolated].assign(
        finished=False, **dict.fromkeys(_ESTIMATE_COLUMNS, np.nan)
    )
    if not is_isolated.any():
        return pending
    estimates = _estimate_positions(
        weighted_steps[is_isolated].assign(
            _first=frame["_first"], **dict.fromkeys(_BEFORE + _AFTER, 0.0)
        )
    )
    return pd.concat(
        [pending, estimates.assign(finished=True, whole=None)], ignore_index=True
    )


def _compute_weighted_steps(frame: pd.DataFrame) -> pd.DataFrame:
    """Compute each non-margin report's filter step. A slice's last report holds its combined segment in `whole`."""
    first = frame["_first"].to_numpy()
    micros = frame["micros"].to_numpy()
    positions = to_ecef_positions(frame)
    epoch_seconds = micros / MICROS_PER_SECOND
    seconds = np.where(first, 0, np.diff(micros, prepend=0) / MICROS_PER_SECOND)
    # Reset the filter after a long gap, since the previous report no longer predicts the next.
    is_reset = first | (seconds > _NEIGHBOUR_WINDOW_SECONDS)
    is_stale = (
        ~is_reset
        & (positions == np.roll(positions, 1, axis=0)).all(axis=1)
        & (frame["velocity"].to_numpy() != 0)
    )
    displacement, process_variance, speed = _dead_reckoning(
        frame, is_reset, is_stale, epoch_seconds, np.where(is_reset, 0, seconds)
    )
    residual = np.where(
        is_reset[:, None], 0, positions - np.roll(positions, 1, axis=0) - displacement
    )
    measurement_variance = _POSITION_ERROR_M**2 + (_TIMING_ERROR_SECONDS * speed) ** 2

    is_outlier = np.zeros(len(frame), bool)
    detection_inputs = (
        np.cumsum(residual, axis=0),
        np.cumsum(process_variance),
        measurement_variance,
        is_reset,
        epoch_seconds,
    )
    is_outlier[~is_stale] = _detect_outliers(
        *(values[~is_stale] for values in detection_inputs)
    )
    steps = np.column_stack(
        [
            residual,
            np.where(is_reset, kalman.UNKNOWN_VARIANCE, process_variance),
            np.where(is_stale | is_outlier, 0, 1 / measurement_variance),
        ]
    )

    is_own = frame["_own"].to_numpy()
    weighted_steps = frame.loc[is_own, _SLICE_KEYS + _REPORT_COLUMNS].assign(
        status=(is_stale + 2 * is_outlier)[is_own],
        **dict(zip(_STEP_COLUMNS, steps[is_own].T)),
    )
    is_slice_start = np.diff(np.cumsum(first)[is_own], prepend=0) > 0
    cumulative_segments = kalman.accumulate_segments(
        _build_kalman_steps(weighted_steps), is_slice_start
    )
    slice_summaries = np.full(len(weighted_steps), None)
    for end_idx in np.flatnonzero(np.roll(is_slice_start, -1)):
        slice_summaries[end_idx] = cumulative_segments[end_idx]
    return weighted_steps.assign(whole=slice_summaries)


def _propagate_boundary_states(slices: pd.DataFrame) -> pd.DataFrame:
    """Return the filter states from all preceding and following slices for each slice of a multi-slice track."""
    first = slices["_first"].to_numpy()
    slice_summaries = np.stack(slices["whole"])
    uninformative_prior = np.zeros((len(slices), kalman.ESTIMATE_SIZE))
    forward_prior = np.where(
        first[:, None],
        0,
        np.roll(
            kalman.filter_forward(slice_summaries, first, uninformative_prior),
            1,
            axis=0,
        ),
    )
    boundary_states = np.hstack(
        [
            forward_prior,
            kalman.filter_backward(slice_summaries, first, uninformative_prior),
        ]
    )
    return slices[_SLICE_KEYS].assign(**dict(zip(_BEFORE + _AFTER, boundary_states.T)))[
        boundary_states.any(axis=1)
    ]


def _estimate_positions(frame: pd.DataFrame) -> pd.DataFrame:
    first = frame["_first"].to_numpy()
    segments = _build_kalman_steps(frame)
    status = frame["status"].to_numpy()
    forward_prior, backward_prior = (
        np.nan_to_num(frame[columns].to_numpy(float)) for columns in (_BEFORE, _AFTER)
    )
    posterior = kalman.filter_forward(
        segments, first, forward_prior
    ) + kalman.filter_backward(segments, first, backward_prior)
    correction = posterior[:, 1:] / posterior[:, :1]
    latitude, longitude = ecef_to_lat_lon(to_ecef_positions(frame) + correction)
    estimates = frame[[*_SLICE_KEYS, *_REPORT_COLUMNS, "status"]].assign(
        likely_latitude=latitude,
        likely_longitude=longitude,
        uncertainty_m=posterior[:, 0] ** -0.5,
    )
    is_snapshot_start = first | (np.diff(frame["micros"].to_numpy(), prepend=0) != 0)
    return estimates.iloc[
        np.lexsort((vector_norms(correction), status, np.cumsum(is_snapshot_start)))[
            is_snapshot_start
        ]
    ]


def _build_kalman_steps(frame: pd.DataFrame) -> np.ndarray:
    steps = frame[_STEP_COLUMNS].to_numpy(float)
    return kalman.build_step_segments(steps[:, :3], steps[:, 3], steps[:, 4])


def _dead_reckoning(
    frame: pd.DataFrame,
    first: np.ndarray,
    is_stale: np.ndarray,
    epoch_seconds: np.ndarray,
    seconds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the displacement predicted from velocity, its variance, and the speed for each step."""
    velocity = np.where(is_stale[:, None], np.nan, to_ecef_velocities(frame))
    filled_speeds = fill_missing(
        vector_norms(velocity), first, epoch_seconds, _NEIGHBOUR_WINDOW_SECONDS
    )
    median_speed = np.median(
        filled_speeds[
            neighbour_indices(first, epoch_seconds, 3, _NEIGHBOUR_WINDOW_SECONDS)
        ],
        axis=1,
    )
    velocity[vector_norms(velocity) > 2 * median_speed + 30] = np.nan
    velocity = fill_missing(velocity, first, epoch_seconds, _NEIGHBOUR_WINDOW_SECONDS)
    is_missing = np.isnan(velocity[:, 0])
    velocity[is_missing] = 0

    previous_velocity = np.roll(velocity, 1, axis=0)
    speed = vector_norms(velocity)
    # The uncertainty of a step's mean velocity grows with the change in velocity and the step's duration.
    velocity_error = (
        0.5
        + 0.3 * vector_norms(velocity - previous_velocity)
        + speed * (0.01 + seconds / 2000)
        + MAX_SPEED * is_missing
    )
    return (
        (velocity + previous_velocity) * (seconds / 2)[:, None],
        (velocity_error * seconds) ** 2,
        speed,
    )


def _detect_outliers(
    offset: np.ndarray,
    cumulative_variance: np.ndarray,
    measurement_variance: np.ndarray,
    first: np.ndarray,
    epoch_seconds: np.ndarray,
) -> np.ndarray:
    """Flag offsets that deviate from the rolling median by more than process and measurement noise can explain."""
    neighbours = neighbour_indices(first, epoch_seconds, 5, _NEIGHBOUR_WINDOW_SECONDS)
    threshold = _OUTLIER_MARGIN_M + _OUTLIER_SIGMAS * np.sqrt(
        np.ptp(cumulative_variance[neighbours], axis=1) + measurement_variance
    )
    exceeds_threshold = (
        vector_norms(offset - np.median(offset[neighbours], axis=1)) > threshold
    )
    start = neighbours.min(axis=1)
    stop = neighbours.max(axis=1) + 1
    cumulative_inliers = np.append(0, np.cumsum(~exceeds_threshold))
    # Require a majority of inliers in the window; otherwise there is no way to tell which reports are wrong.
    return exceeds_threshold & (
        2 * (cumulative_inliers[stop] - cumulative_inliers[start]) > stop - start
    )
