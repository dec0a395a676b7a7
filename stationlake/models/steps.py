"""Change point detection on the daily differences between a station and its neighbours.

Comparisons are pairwise, as in Menne and Williams (Journal of Climate, 2009). A change point is
attributed to the station only if most pairs show it, since a shift in a neighbour affects only one.
"""

from __future__ import annotations

import numpy as np

_MIN_DAYS_EACH_SIDE = 10
_MIN_COMPARISONS = 2


def _build_design_matrix(days: np.ndarray, change_days: list[int]) -> np.ndarray:
    """Build the regressors: an intercept, two annual harmonics, then one step per change point."""
    angle = days * (2 * np.pi / 365.25)
    seasonal_terms = [
        trig_fn(angle * harmonic) for trig_fn in (np.sin, np.cos) for harmonic in (1, 2)
    ]
    return np.column_stack(
        [np.ones(len(days)), *seasonal_terms, *(days >= day for day in change_days)]
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1], axis=0)[::-1]


def _scan(
    days: np.ndarray, difference: np.ndarray, change_days: list[int]
) -> np.ndarray:
    """Return the shift and t-statistic of an additional change point on each day, as two rows.

    Values are NaN where they cannot be estimated.
    """
    observed = ~np.isnan(difference)
    if observed.sum() < 2 * _MIN_DAYS_EACH_SIDE:
        return np.full((2, len(days)), np.nan)
    basis, singular_values, _ = np.linalg.svd(
        _build_design_matrix(days[observed], change_days), full_matrices=False
    )
    basis = basis[:, singular_values > 1e-6 * singular_values[0]]
    residual = difference[observed] - basis @ (basis.T @ difference[observed])

    index = np.arange(len(residual))
    boundaries = np.array(
        [0, *np.searchsorted(days[observed], change_days), len(residual)]
    )
    has_enough_days = (
        np.abs(index[:, None] - boundaries).min(axis=1) >= _MIN_DAYS_EACH_SIDE
    )
    # Sum of squares of each candidate step regressor after projecting out the other regressors.
    step_ss = len(residual) - index - (_reverse_cumsum(basis) ** 2).sum(axis=1)
    step_ss = np.where(has_enough_days & (step_ss > 0.5), step_ss, np.nan)
    shift = _reverse_cumsum(residual) / step_ss
    dof = len(residual) - basis.shape[1] - 1
    variance = np.maximum((residual @ residual - shift**2 * step_ss) / dof, 1e-4)
    # Daily weather is autocorrelated, which reduces the effective sample size.
    autocorrelation = np.clip(
        1 - np.mean(np.diff(residual) ** 2) / (2 * variance), 0, 0.9
    )
    score = shift * np.sqrt(
        step_ss / variance * (1 - autocorrelation) / (1 + autocorrelation)
    )
    next_observed = np.minimum(np.searchsorted(days[observed], days), len(residual) - 1)
    return np.array([shift, score])[:, next_observed]


def _consensus_scores(scores: np.ndarray) -> np.ndarray:
    """Return, per day, the score that a majority of comparisons reach in the same direction."""
    comparison_counts = (~np.isnan(scores)).sum(axis=0)
    majority_idx = (comparison_counts // 2)[None]
    up, down = (
        -np.take_along_axis(np.sort(s, axis=0), majority_idx, 0)[0]
        for s in (-scores, scores)
    )
    return np.where(comparison_counts >= _MIN_COMPARISONS, np.maximum(up, down), 0)


def detect_change_points(
    days: np.ndarray, differences: np.ndarray, min_score: float, min_shift: float
) -> list[tuple[int, float, float]]:
    """Return (day, shift, score) for each change point.

    `days` holds ascending day numbers and `differences` has one row per neighbour.

    Forward selection repeatedly adds the highest-scoring change point to the model. Backward
    elimination then re-estimates each one given all the others and drops the weakest of those below
    `min_score` or `min_shift`, until all meet both thresholds.
    """

    def score_candidates(change_days: list[int]) -> tuple[np.ndarray, np.ndarray]:
        shifts, scores = np.stack(
            [_scan(days, row, change_days) for row in differences], axis=1
        )
        return shifts, _consensus_scores(scores)

    selected: list[int] = []
    while True:
        shifts, scores = score_candidates([days[index] for index in selected])
        best = int(scores.argmax())
        if scores[best] < min_score or abs(np.nanmedian(shifts[:, best])) < min_shift:
            break
        selected.append(best)

    while True:
        change_points = {}
        for index in sorted(selected):
            shifts, scores = score_candidates(
                [days[other] for other in selected if other != index]
            )
            shift = np.nanmedian(shifts[:, index]) if scores[index] > 0 else 0.0
            change_points[index] = (int(days[index]), shift, scores[index])
        below_threshold = [
            (score, index)
            for index, (_, shift, score) in change_points.items()
            if score < min_score or abs(shift) < min_shift
        ]
        if not below_threshold:
            return list(change_points.values())
        selected.remove(min(below_threshold)[1])
