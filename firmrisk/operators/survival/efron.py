"""Per-task contributions to Efron's partial likelihood (Cox 1972, Efron 1977).

Input blocks are matrices of [duration, event, covariates...], sorted by descending duration with
censored rows before events. Each tie (the events at one duration) is therefore preceded by exactly
the rest of its risk set. The likelihood depends on a set of rows only through its moments: the sum
of w z z', with z = [1, x]. Moments are stored relative to the running maximum risk, so no finite
log risk can cause overflow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from firmrisk.operators.newton import Evaluation

# Terms summed directly per tie. The Euler-Maclaurin formula sums the remainder to full precision.
MAX_EXACT_TERMS = 4_096
# Rows share one scale while the running maximum log risk grows by less than this.
SCALE_SPAN = 50.0
# Floor for log risk relative to the scale. Lower values are negligible; clamping keeps every tie's risk nonzero.
MIN_LOG_RATIO = -200.0
# Sentinel event flag: the row removes its record from the risk sets at this and all shorter durations.
WITHDRAWN = -1


def centre_covariates(
    matrix: np.ndarray, coefficients: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's z with centred covariates, its log risk, and the sign of its risk set contribution."""
    z = matrix[:, 1:] - np.r_[0.0, centres]
    z[:, 0] = 1.0
    return (
        z,
        z @ np.r_[0.0, coefficients],
        np.where(matrix[:, 1] == WITHDRAWN, -1.0, 1.0),
    )


def _relative_risk(log_ratio: np.ndarray | float) -> np.ndarray:
    return np.exp(np.maximum(log_ratio, MIN_LOG_RATIO))


@dataclass(frozen=True)
class Moments:
    """Risk-weighted moments of a set of rows, represented as `scaled` * exp(`scale`). Additive across sets."""

    scale: float
    scaled: np.ndarray

    @classmethod
    def zero(cls, n_covariates: int) -> Moments:
        """Return the moments of an empty set of rows."""
        return cls(
            np.finfo(float).min / 2, np.zeros((n_covariates + 1, n_covariates + 1))
        )

    @classmethod
    def of(cls, z: np.ndarray, log_risk: np.ndarray, signs: np.ndarray) -> Moments:
        """Compute moments from the output of `centre_covariates`."""
        return cls(
            log_risk.max(),
            (z.T * (signs * _relative_risk(log_risk - log_risk.max()))) @ z,
        )

    @classmethod
    def from_vector(cls, values: np.ndarray) -> Moments:
        """Deserialize the output of `to_vector`."""
        return cls(values[0], values[1:].reshape(math.isqrt(len(values)), -1))

    def to_vector(self) -> np.ndarray:
        """Serialize to a flat array."""
        return np.r_[self.scale, self.scaled.ravel()]

    def at(self, scale: float) -> np.ndarray:
        """Return the moments rescaled to `scale`, which must be at least `self.scale`."""
        return self.scaled * _relative_risk(self.scale - scale)

    def __add__(self, other: Moments) -> Moments:
        scale = max(self.scale, other.scale)
        return Moments(scale, self.at(scale) + other.at(scale))


def _tie_sums(
    rest_risk: np.ndarray, tied_risk: np.ndarray, n_tied: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum ln A, 1/A and (rest_risk/A)^2 over k = 1..n_tied, where A(k) = rest_risk + tied_risk * k / n_tied."""
    step = tied_risk / n_tied
    n_terms = np.minimum(n_tied, MAX_EXACT_TERMS).astype(int)
    tie_ids = np.repeat(np.arange(len(n_tied)), n_terms)
    k = np.arange(1, len(tie_ids) + 1) - (np.cumsum(n_terms) - n_terms)[tie_ids]
    risk = rest_risk[tie_ids] + step[tie_ids] * k
    log_sums, inv_sums, sq_sums = (
        np.bincount(tie_ids, terms)
        for terms in (np.log(risk), 1 / risk, (rest_risk[tie_ids] / risk) ** 2)
    )

    for i in np.flatnonzero(n_tied > MAX_EXACT_TERMS):
        n_remaining = n_tied[i] - MAX_EXACT_TERMS
        start = rest_risk[i] / step[i]
        a = start + MAX_EXACT_TERMS + 0.5
        b = a + n_remaining
        log_ratio = np.log1p(n_remaining / a)
        log_sums[i] += (
            n_remaining * (np.log(b * step[i]) - 1)
            + a * log_ratio
            + (1 / a - 1 / b) / 24
        )
        inv_sums[i] += (log_ratio - (a**-2 - b**-2) / 24) / step[i]
        sq_sums[i] += start**2 * (n_remaining / (a * b) - (a**-3 - b**-3) / 12)
    return log_sums, inv_sums, sq_sums


class EfronTieTerms:
    """Efron's likelihood terms for ties of `n_tied` events.

    `tied` and `rest` are the first moments of each tie and of the rest of its risk set, at a common
    `scale`. At step k the risk set's mean is s * rest_mean + (1 - s) * tied_mean, where s is the
    share of the risk that comes from `rest`. Only sums of s and s^2 are needed, regardless of tie size.
    """

    def __init__(
        self,
        rest: np.ndarray,
        tied: np.ndarray,
        n_tied: np.ndarray,
        scale: np.ndarray | float,
    ):
        log_sums, inv_sums, sq_sums = _tie_sums(rest[:, 0], tied[:, 0], n_tied)
        share_sums = rest[:, 0] * inv_sums
        rest_mean = rest[:, 1:] / np.where(rest[:, :1] > 0, rest[:, :1], 1.0)
        tied_mean = tied[:, 1:] / tied[:, :1]
        mean_diff = rest_mean - tied_mean
        self.expected = tied_mean + mean_diff * (share_sums / n_tied)[:, None]
        self.rest_weight = inv_sums
        self.own_weight = (n_tied - share_sums) / tied[:, 0]
        mean_products = (self.expected.T * n_tied) @ self.expected + (
            mean_diff.T * (sq_sums - share_sums**2 / n_tied)
        ) @ mean_diff
        self._terms = Evaluation(
            -(log_sums + n_tied * scale).sum(),
            -(n_tied @ self.expected),
            -mean_products,
        )

    def terms(self, moments: np.ndarray) -> Evaluation:
        """Return the denominator terms, given the sum of moments weighted by `rest_weight` and `own_weight`."""
        return Evaluation(
            self._terms.log_likelihood,
            self._terms.gradient,
            self._terms.information + moments[1:, 1:],
        )


@dataclass
class BoundaryTie:
    """Tied events at a block boundary, which may continue into the next block."""

    duration: float
    count: float
    rest: Moments
    own: Moments

    def to_vector(self) -> np.ndarray:
        """Serialize to a flat array."""
        return np.r_[
            self.duration, self.count, self.rest.to_vector(), self.own.to_vector()
        ]


class LikelihoodAccumulator:
    """Accumulates likelihood terms over consecutive blocks, given the moments of all preceding rows."""

    def __init__(
        self,
        coefficients: np.ndarray,
        centres: np.ndarray,
        before: Moments | None = None,
    ):
        self._coefficients = coefficients
        self._centres = centres
        self._before = before or Moments.zero(len(coefficients))
        self._open: list[BoundaryTie] = []
        self.total = Evaluation.zero(len(coefficients))

    def add(self, matrix: np.ndarray) -> np.ndarray:
        """Add the next block and return [duration, expected covariates...] for each tie it finalizes."""
        centred = _, log_risk, _ = centre_covariates(
            matrix, self._coefficients, self._centres
        )
        running_max = np.maximum(np.maximum.accumulate(log_risk), self._before.scale)
        split_indices = 1 + np.flatnonzero(
            np.diff((running_max - running_max[0]) // SCALE_SPAN) > 0
        )
        segments = zip(
            *[np.split(array, split_indices) for array in (matrix, *centred)]
        )
        return np.vstack([self._add_stretch(*segment) for segment in segments])

    def _add_stretch(
        self, matrix: np.ndarray, z: np.ndarray, log_risk: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        durations = matrix[:, 0]
        is_event = matrix[:, 1] == 1
        self.total += Evaluation(
            log_risk[is_event].sum(), z[is_event, 1:].sum(axis=0), 0.0
        )

        # A run is a sequence of consecutive rows with the same duration and event status.
        run_starts = np.flatnonzero(
            np.r_[
                True,
                (durations[1:] != durations[:-1]) | (is_event[1:] != is_event[:-1]),
            ]
        )
        interior_ties = 1 + np.flatnonzero(is_event[run_starts[1:-1]])
        scale = max(self._before.scale, log_risk.max())
        weighted_z = z * (signs * _relative_risk(log_risk - scale))[:, None]
        expected = self._settle_runs(z, weighted_z, scale, run_starts, interior_ties)

        # The first and last runs may continue in an adjacent block, so keep them open if they are events.
        for start, end in pairwise(
            sorted({*run_starts[:2], run_starts[-1], len(matrix)})
        ):
            moments = Moments.of(z[start:end], log_risk[start:end], signs[start:end])
            if is_event[start] and start in (0, run_starts[-1]):
                self._extend(
                    BoundaryTie(durations[start], end - start, self._before, moments)
                )
            self._before = self._before + moments
        return np.column_stack([durations[run_starts[interior_ties]], expected])

    def _settle_runs(
        self,
        z: np.ndarray,
        weighted_z: np.ndarray,
        scale: float,
        run_starts: np.ndarray,
        tie_runs: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the terms of a block's complete ties and return their expected covariates."""
        if not len(tie_runs):
            return np.empty((0, len(self._centres)))
        prev_moments = self._before.at(scale)
        run_lengths = np.diff(run_starts, append=len(z))
        run_sums = np.add.reduceat(weighted_z, run_starts)
        ties = EfronTieTerms(
            prev_moments[0] + np.cumsum(run_sums, axis=0)[tie_runs - 1],
            run_sums[tie_runs],
            run_lengths[tie_runs],
            scale,
        )
        # Each row contributes to the risk set of every subsequent tie, so one weighted product covers all ties.
        weights = np.zeros(len(run_starts))
        weights[tie_runs - 1] = ties.rest_weight
        weights = np.cumsum(weights[::-1])[::-1]
        prev_contribution = weights[0] * prev_moments
        weights[tie_runs] += ties.own_weight
        self.total += ties.terms(
            prev_contribution + (weighted_z.T * np.repeat(weights, run_lengths)) @ z
        )
        return ties.expected + self._centres

    def _extend(self, tie: BoundaryTie) -> None:
        if self._open and self._open[-1].duration == tie.duration:
            self._open[-1].count += tie.count
            self._open[-1].own = self._open[-1].own + tie.own
        else:
            self._open.append(tie)

    def close(self, keep_ends: bool = False) -> np.ndarray:
        """Finalize boundary ties. `keep_ends` leaves the first and last open, since they may span partitions."""
        if keep_ends:
            ties_to_close, self._open[1:-1] = self._open[1:-1], []
        else:
            ties_to_close, self._open = self._open, []
        if not ties_to_close:
            return np.empty((0, 1 + len(self._centres)))
        scales = np.array([max(tie.rest.scale, tie.own.scale) for tie in ties_to_close])
        rest = np.array(
            [tie.rest.at(scale) for tie, scale in zip(ties_to_close, scales)]
        )
        tied = np.array(
            [tie.own.at(scale) for tie, scale in zip(ties_to_close, scales)]
        )
        ties = EfronTieTerms(
            rest[:, 0],
            tied[:, 0],
            np.array([tie.count for tie in ties_to_close], dtype=float),
            scales,
        )
        self.total += ties.terms(
            np.tensordot(ties.rest_weight, rest, 1)
            + np.tensordot(ties.own_weight, tied, 1)
        )
        return np.column_stack(
            [[tie.duration for tie in ties_to_close], ties.expected + self._centres]
        )

    def to_vector(self) -> np.ndarray:
        """Serialize the accumulated terms, followed by the open ties, to a flat array."""
        return np.concatenate(
            [self.total.to_vector(), *[tie.to_vector() for tie in self._open]]
        )

    def add_partition(self, vector: np.ndarray) -> None:
        """Add the next partition's `to_vector` output, merging any tie shared with the previous partition."""
        n_covariates = len(self._coefficients)
        totals, open_ties = np.split(
            vector, [1 + n_covariates + n_covariates * n_covariates]
        )
        self.total += Evaluation.from_vector(totals, n_covariates)
        for tie in open_ties.reshape(-1, 2 + 2 * len(self._before.to_vector())):
            self._extend(
                BoundaryTie(
                    tie[0], tie[1], *map(Moments.from_vector, np.split(tie[2:], 2))
                )
            )
