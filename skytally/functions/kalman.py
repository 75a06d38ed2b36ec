"""Kalman smoother for a 3D random walk, formulated so that long tracks can be chunked without losing accuracy.

A track segment of one or more reports is summarized by its likelihood for the preceding error state and the
transition from that state to its final one (Särkkä and García-Fernández, "Temporal parallelization of Bayesian
smoothers", 2021). The same forward and backward passes therefore apply to reports in a chunk and chunks in a track.

An estimate is a row of four values in information form: the precision and the precision-weighted x, y and z.
Each step is vectorized across all tracks.
"""

from __future__ import annotations

import numpy as np

from skytally.functions.arrays import iter_track_steps

# Column layout of a segment. Given the preceding error e, its final error has mean `KEPT * e + SHIFT` and variance
# `VARIANCE`. `BELIEF` holds the likelihood of its reports as a function of e, in information form.
KEPT = slice(0, 1)
VARIANCE = slice(1, 2)
SHIFT = slice(2, 5)
BELIEF = slice(5, 9)
ESTIMATE_SIZE = 4

# An effectively infinite variance, which discards any prior information.
UNKNOWN_VARIANCE = 1e30


def build_step_segments(
    residual: np.ndarray, process_variance: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Build one segment per report. `residual` is its offset from the position dead-reckoned from the previous one."""
    transition = (1 / (1 + precision * process_variance))[:, None]
    innovation_precision = transition * precision[:, None]
    return np.hstack(
        [
            transition,
            transition * process_variance[:, None],
            -transition * residual,
            innovation_precision,
            innovation_precision * residual,
        ]
    )


def accumulate_segments(segments: np.ndarray, is_track_start: np.ndarray) -> np.ndarray:
    """Combine the segments from the start of the track through each row (an inclusive prefix scan)."""
    cumulative = segments.copy()
    for indices in iter_track_steps(is_track_start):
        prefix = cumulative[indices - 1]
        current = segments[indices]
        precision = current[:, BELIEF][:, :1]
        info_vector = current[:, BELIEF][:, 1:]
        gain = current[:, KEPT] / (1 + prefix[:, VARIANCE] * precision)
        cumulative[indices, KEPT] = gain * prefix[:, KEPT]
        cumulative[indices, VARIANCE] += gain * current[:, KEPT] * prefix[:, VARIANCE]
        cumulative[indices, SHIFT] += gain * (
            prefix[:, SHIFT] + prefix[:, VARIANCE] * info_vector
        )
        cumulative[indices, BELIEF] = _propagate_backward(prefix, current[:, BELIEF])
    return cumulative


def filter_forward(
    segments: np.ndarray, is_track_start: np.ndarray, initial_estimates: np.ndarray
) -> np.ndarray:
    """Estimate the state at the end of each segment from all reports up to that point.

    `initial_estimates` supplies the prior before each track's first row.
    """
    estimates = _propagate_forward(segments, initial_estimates)
    for indices in iter_track_steps(is_track_start):
        estimates[indices] = _propagate_forward(
            segments[indices], estimates[indices - 1]
        )
    return estimates


def filter_backward(
    segments: np.ndarray, is_track_start: np.ndarray, terminal_estimates: np.ndarray
) -> np.ndarray:
    """Estimate the state at the end of each segment from all later reports.

    `terminal_estimates` supplies the information from beyond each track's last row.
    """
    estimates = terminal_estimates.copy()
    for reversed_indices in iter_track_steps(np.roll(is_track_start, -1)[::-1]):
        indices = len(is_track_start) - 1 - reversed_indices
        estimates[indices] = _propagate_backward(
            segments[indices + 1], estimates[indices + 1]
        )
    return estimates


def _propagate_forward(segment: np.ndarray, estimate: np.ndarray) -> np.ndarray:
    posterior = estimate + segment[:, BELIEF]
    precision = posterior[:, :1]
    info_vector = posterior[:, 1:]
    scale = segment[:, KEPT] ** 2 + segment[:, VARIANCE] * precision
    return (
        np.hstack(
            [precision, segment[:, KEPT] * info_vector + segment[:, SHIFT] * precision]
        )
        / scale
    )


def _propagate_backward(segment: np.ndarray, estimate: np.ndarray) -> np.ndarray:
    precision = estimate[:, :1]
    info_vector = estimate[:, 1:]
    gain = segment[:, KEPT] / (1 + segment[:, VARIANCE] * precision)
    return segment[:, BELIEF] + gain * np.hstack(
        [segment[:, KEPT] * precision, info_vector - precision * segment[:, SHIFT]]
    )
