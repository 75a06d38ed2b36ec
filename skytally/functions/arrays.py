"""NumPy helpers for batches of concatenated tracks, with a boolean mask marking the first row of each track."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from skytally.functions.geo import EARTH_RADIUS_M
from skytally.functions.values import MAX_SPEED


def to_ecef_positions(reports: pd.DataFrame) -> np.ndarray:
    """Convert positions to earth-centred (ECEF) metres, avoiding special cases at the antimeridian and the poles."""
    lat = np.radians(reports["latitude"].to_numpy())
    lon = np.radians(reports["longitude"].to_numpy())
    return EARTH_RADIUS_M * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def ecef_to_lat_lon(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ECEF positions to latitudes and longitudes in degrees."""
    x, y, z = positions.T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def to_ecef_velocities(reports: pd.DataFrame) -> np.ndarray:
    """Compute ECEF velocities from speed and heading, with NaN where either is missing or invalid."""
    lat = np.radians(reports["latitude"].to_numpy())
    lon = np.radians(reports["longitude"].to_numpy())
    heading = np.radians(
        reports["true_track"].where(np.isfinite(reports["true_track"])).to_numpy()
    )[:, None]
    speed = (
        reports["velocity"]
        .where(reports["velocity"].between(0, MAX_SPEED))
        .to_numpy()[:, None]
    )
    east_unit = np.column_stack([-np.sin(lon), np.cos(lon), np.zeros(len(lon))])
    north_unit = np.column_stack(
        [-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)]
    )
    return speed * (np.sin(heading) * east_unit + np.cos(heading) * north_unit)


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each vector along the last axis."""
    return np.sqrt((vectors * vectors).sum(axis=-1))


def neighbour_indices(
    is_track_start: np.ndarray,
    seconds: np.ndarray,
    num_neighbours: int,
    radius_seconds: float,
) -> np.ndarray:
    """Return the indices of each row's `num_neighbours` nearest rows in the same track within `radius_seconds`.

    Indices repeat if too few rows are in range.
    """
    lower, upper = _window_bounds(is_track_start, seconds, radius_seconds)
    start = np.maximum(
        np.minimum(
            np.arange(len(is_track_start)) - num_neighbours // 2,
            upper - num_neighbours + 1,
        ),
        lower,
    )
    return start[:, None] + np.arange(num_neighbours) % (upper - lower + 1)[:, None]


def fill_missing(
    values: np.ndarray,
    is_track_start: np.ndarray,
    seconds: np.ndarray,
    radius_seconds: float,
) -> np.ndarray:
    """Impute NaN with the mean of the previous and next valid values in the same track within `radius_seconds`."""
    lower, upper = _window_bounds(is_track_start, seconds, radius_seconds)
    indices = np.arange(len(is_track_start))
    is_valid = ~np.isnan(values.reshape(len(is_track_start), -1)[:, 0])
    prev_idx = np.maximum.accumulate(np.where(is_valid, indices, -1))
    next_idx = np.minimum.accumulate(np.where(is_valid, indices, len(indices))[::-1])[
        ::-1
    ]
    prev_idx = np.where(
        prev_idx >= lower, prev_idx, np.where(next_idx <= upper, next_idx, indices)
    )
    return (
        values[prev_idx] + values[np.where(next_idx <= upper, next_idx, prev_idx)]
    ) / 2


def iter_track_steps(is_track_start: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the second row of every track, then the third row, and so on."""
    is_continuation = np.append(~is_track_start, False)
    indices = np.flatnonzero(is_track_start)
    while len(indices := indices[is_continuation[indices + 1]] + 1):
        yield indices


def _window_bounds(
    is_track_start: np.ndarray, seconds: np.ndarray, radius_seconds: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the first and last index (inclusive) in the same track within `radius_seconds`."""
    gaps = np.where(
        is_track_start,
        2 * radius_seconds,
        np.minimum(np.diff(seconds, prepend=0), 2 * radius_seconds),
    )
    elapsed_ms = np.cumsum(np.rint(1000 * gaps))
    radius_ms = 1000 * radius_seconds
    return (
        np.searchsorted(elapsed_ms, elapsed_ms - radius_ms),
        np.searchsorted(elapsed_ms, elapsed_ms + radius_ms, "right") - 1,
    )
