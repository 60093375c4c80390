"""Brute-force, single-machine reference implementations used to validate the statistics computed in Spark."""

import numpy as np
import pandas as pd


def efron_partial_likelihood(durations, events, x, beta):
    """Return the partial log-likelihood, gradient, information matrix and per-event Schoenfeld residuals."""
    x = x - x.mean(axis=0)
    risks = np.exp(x @ beta)
    log_likelihood = 0.0
    information = np.zeros((len(beta), len(beta)))
    residuals = x.copy()
    z = np.column_stack([np.ones(len(x)), x])
    risk_set_sums = np.zeros((z.shape[1], z.shape[1]))
    for time in np.unique(durations)[::-1]:
        at_time = np.flatnonzero(durations == time)
        tied = at_time[events[at_time]]
        risk_set_sums += (z[at_time].T * risks[at_time]) @ z[at_time]
        tied_sums = (z[tied].T * risks[tied]) @ z[tied]
        expected = 0.0
        for step in range(len(tied)):
            sums = risk_set_sums - tied_sums * step / len(tied)
            mean = sums[0, 1:] / sums[0, 0]
            log_likelihood -= np.log(sums[0, 0])
            information += sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
            expected += mean / len(tied)
        residuals[tied] -= expected
    return (
        log_likelihood + np.log(risks[events]).sum(),
        residuals[events].sum(axis=0),
        information,
        residuals[events],
    )


def efron_partial_likelihood_log_space(stops, events, x, beta, starts=-np.inf):
    """Return the log-likelihood, gradient and information matrix, normalizing each risk set separately."""
    log_risks = x @ beta
    log_likelihood = log_risks[events].sum()
    gradient = x[events].sum(axis=0)
    information = 0.0
    for time in np.unique(stops[events]):
        at_risk = (starts < time) & (stops >= time)
        is_tied = (events & (stops == time))[at_risk]
        max_log_risk = log_risks[at_risk].max()
        for step in range(is_tied.sum()):
            weights = np.exp(log_risks[at_risk] - max_log_risk) * (
                1 - is_tied * step / is_tied.sum()
            )
            mean = weights @ x[at_risk] / weights.sum()
            log_likelihood = log_likelihood - max_log_risk - np.log(weights.sum())
            gradient = gradient - mean
            information += (
                ((x[at_risk] - mean).T * weights) @ (x[at_risk] - mean) / weights.sum()
            )
    return log_likelihood, gradient, information


class Cox:
    """Cox model with event `is_default` and duration `age`, fitted by undamped Newton-Raphson."""

    def __init__(self, pdf: pd.DataFrame, covariates):
        self.covariates = list(covariates)
        self.durations = pdf["age"].to_numpy()
        self.events = pdf["is_default"].to_numpy() == 1
        x = pdf[self.covariates].to_numpy(dtype=float)
        self.means = x.mean(axis=0)
        self.coef = np.zeros(x.shape[1])
        for iteration in range(30):
            terms = efron_partial_likelihood(self.durations, self.events, x, self.coef)
            self.log_likelihood, gradient, information, self.residuals = terms
            if iteration == 0:
                self.null_log_likelihood = self.log_likelihood
            self.covariance = np.linalg.inv(information)
            step = self.covariance @ gradient
            self.coef = self.coef + step
            if np.abs(step).max() < 1e-11:
                break
        else:
            raise AssertionError("The plain fit did not converge.")
        self.se = np.sqrt(np.diag(self.covariance))
        self.times, risks = np.unique(self.durations), self.risk(pdf)
        hazards = [
            self.events[self.durations == t].sum() / risks[self.durations >= t].sum()
            for t in self.times
        ]
        self.cumulative = np.cumsum(hazards)

    def risk(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.exp(
            ((pdf[self.covariates].to_numpy(dtype=float) - self.means) * self.coef).sum(
                axis=1
            )
        )

    def probability(self, pdf: pd.DataFrame, horizon: float) -> np.ndarray:
        steps = np.r_[0.0, self.cumulative]
        ages = pdf["age"].to_numpy()
        start_hazard, end_hazard = (
            steps[np.searchsorted(self.times, t, side="right")]
            for t in (ages, ages + horizon)
        )
        return 1 - np.exp(-self.risk(pdf) * (end_hazard - start_hazard))

    def expected_survival(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.array(
            [
                np.trapezoid(np.exp(-self.cumulative * risk), self.times)
                for risk in self.risk(pdf)
            ]
        )

    def hazard_statistic(self, time_transform: str) -> np.ndarray:
        ages = self.durations[self.events]
        survival = np.cumprod(
            [1 - (ages == t).sum() / (self.durations >= t).sum() for t in self.times]
        )
        times = {
            "log": np.log(ages),
            "rank": pd.Series(ages).rank().to_numpy(),
            "km": 1 - survival[np.searchsorted(self.times, ages)],
        }[time_transform]
        times = times - times.mean()
        scaled_residuals = len(ages) * self.residuals @ self.covariance
        return (times @ scaled_residuals) ** 2 / (
            len(ages) * self.se**2 * (times @ times)
        )


def concordance(pdf: pd.DataFrame, risks: np.ndarray) -> float | None:
    durations = pdf["age"].to_numpy()
    events = pdf["is_default"].to_numpy() == 1
    score = n_pairs = 0
    for i in np.flatnonzero(events):
        comparable_risks = risks[
            (durations > durations[i]) | ((durations == durations[i]) & ~events)
        ]
        score += (comparable_risks < risks[i]).sum() + (
            comparable_risks == risks[i]
        ).sum() / 2
        n_pairs += len(comparable_risks)
    return score / n_pairs if n_pairs else None


def auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean(
        [
            (np.sign(score - scores[labels == 0]).mean() + 1) / 2
            for score in scores[labels == 1]
        ]
    )


def find_nearest_neighbours(
    pdf: pd.DataFrame, id_column: str, numeric, categorical, k: int
) -> list[tuple]:
    """Return (id, rank, neighbour id, distance) for each row's k nearest neighbours, excluding the row itself."""
    ids = pdf[id_column].to_numpy()
    values = pdf[numeric].to_numpy(dtype=float)
    codes = pdf[categorical].to_numpy()
    penalty = np.median(values.std(axis=0)) ** 2
    neighbours = []
    for i in np.argsort(ids):
        squared_distances = ((values - values[i]) ** 2).sum(axis=1) + penalty * (
            codes != codes[i]
        ).sum(axis=1)
        nearest = [j for j in np.lexsort((ids, squared_distances))[: k + 1] if j != i][
            :k
        ]
        neighbours += [
            (ids[i], rank, ids[j], np.sqrt(squared_distances[j]))
            for rank, j in enumerate(nearest, 1)
        ]
    return neighbours
