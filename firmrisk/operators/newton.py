"""Newton's method with step halving, advanced one evaluation at a time.

The caller controls the passes over the data, so multiple models can share a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from firmrisk.errors import FitError

MAX_EVALUATIONS = 60
# Convergence tolerance on the predicted gain per observation; a step of about 3e-10 in standardized units.
GAIN_TOLERANCE = 1e-19
# Eigenvalues of the standardized information matrix below this are treated as floating-point noise.
SINGULARITY_THRESHOLD = 1e-11
LIKELIHOOD_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Evaluation:
    """A log-likelihood with its gradient and negative Hessian, additive across data partitions."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray

    @classmethod
    def zero(cls, n_params: int) -> Evaluation:
        """Return the all-zero evaluation of an empty dataset."""
        return cls(0.0, np.zeros(n_params), np.zeros((n_params, n_params)))

    @classmethod
    def from_vector(cls, vector: np.ndarray, n_params: int) -> Evaluation:
        """Rebuild an evaluation from the output of `to_vector`."""
        return cls(
            float(vector[0]),
            vector[1 : 1 + n_params],
            vector[1 + n_params :].reshape(n_params, n_params),
        )

    def to_vector(self) -> np.ndarray:
        """Flatten the evaluation into a single array, the format that tasks return."""
        return np.r_[self.log_likelihood, self.gradient, self.information.ravel()]

    def __add__(self, other: Evaluation) -> Evaluation:
        return Evaluation(
            self.log_likelihood + other.log_likelihood,
            self.gradient + other.gradient,
            self.information + other.information,
        )


class NewtonSearch:
    """Optimizer that maximizes one concave log-likelihood, starting from zero.

    Evaluate at `point` and pass the result to `update` while the search is `running`. `scales` are
    the features' standard deviations, which make the tolerances independent of their units.
    """

    def __init__(self, scales: np.ndarray, n_events: int):
        self.point = np.zeros(len(scales))
        self.at_zero: Evaluation | None = None
        self.best: Evaluation | None = None
        self.failure: str | None = None if n_events else "there are no events"
        self._scales, self._n_events = scales, n_events
        self._best_point = self.point
        self._converged = False
        self._n_evaluations = 0

    @classmethod
    def without_rows(cls) -> NewtonSearch:
        """Return a search in the failed state, for a model with no input rows."""
        return cls(np.empty(0), n_events=0)

    @property
    def running(self) -> bool:
        """Whether the search has neither converged nor failed."""
        return not self._converged and self.failure is None

    def update(self, evaluation: Evaluation) -> None:
        """Take a full Newton step if the evaluation improved; otherwise halve the previous step."""
        self._n_evaluations += 1
        self.at_zero = self.at_zero or evaluation
        if self._improves(evaluation):
            self.best, self._best_point = evaluation, self.point
            step = self.covariance() @ evaluation.gradient
            self._converged = (
                step @ evaluation.gradient < GAIN_TOLERANCE * self._n_events
            )
            self.point = self.point + step
        elif self.best is None:
            self.failure = "the information matrix is singular; a feature is constant or repeats others"
        else:
            self.point = (self._best_point + self.point) / 2
        if self.running and self._n_evaluations == MAX_EVALUATIONS:
            self.failure = "there was no convergence; a feature may separate the events from the other rows"

    def covariance(self) -> np.ndarray:
        """Return the inverse of the information matrix at the best point."""
        scale_matrix = np.outer(self._scales, self._scales)
        return np.linalg.inv(self.best.information / scale_matrix) / scale_matrix

    def require_success(self, model_name: str) -> None:
        """Raise `FitError` with the reason if the search has failed."""
        if self.failure:
            raise FitError(f"Cannot fit the {model_name}: {self.failure}.")

    def _improves(self, evaluation: Evaluation) -> bool:
        if not (np.isfinite(evaluation.to_vector()).all() and (self._scales > 0).all()):
            return False
        standardized = (
            evaluation.information
            / np.outer(self._scales, self._scales)
            / self._n_events
        )
        if np.linalg.eigvalsh(standardized)[0] < SINGULARITY_THRESHOLD:
            return False
        if self.best is None:
            return True
        tolerance = LIKELIHOOD_TOLERANCE * abs(self.best.log_likelihood)
        return evaluation.log_likelihood >= self.best.log_likelihood - tolerance
