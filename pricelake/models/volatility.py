"""A GARCH(1,1) model of each company's time-varying volatility (Bollerslev, 1986).

After a return ``r``, the variance ``v`` becomes ``omega + alpha * r**2 + beta * v``. Spark builds
the series and partitions them by company, and each task evaluates many parameter sets at once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricelake.operators.closes import return_series

_FIT_COLUMNS = ["omega", "alpha", "beta", "log_likelihood", "next_variance"]

# Each candidate is (alpha, beta, log(long-run variance / mean squared return)).
_PARAM_GRID = np.array(
    [(a / 20, b / 20, 0.0) for a in range(20) for b in range(20 - a)]
)
_SEARCH_DIRECTIONS = np.array([(1, 0, 0), (0, 1, 0), (1, -1, 0), (0, 0, 1)])
_NEIGHBOUR_OFFSETS = np.vstack([(0, 0, 0), _SEARCH_DIRECTIONS, -_SEARCH_DIRECTIONS])
_INITIAL_STEP = np.array([0.025, 0.025, 0.5])
_REFINEMENTS = 16
_MAX_PERSISTENCE = 0.999
# Clip powers at exp(_MIN_EXPONENT), which is effectively zero but avoids slow subnormal arithmetic.
_MIN_EXPONENT = -200


def fit_volatility_model(closes: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each company by maximum likelihood, and forecast the variance of its next return."""

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = pd.DataFrame(
                map(_fit_garch, batch.returns), columns=_FIT_COLUMNS, index=batch.index
            )
            yield batch[["company", "return_count"]].join(fits)

    # Fitting is CPU-heavy relative to data size, so fix the partition count to prevent coalescing.
    num_partitions = closes.sparkSession.sparkContext.defaultParallelism
    series = return_series(closes.repartition(num_partitions, "company"), min_returns)
    nonzero_series = series.where("exists(returns, r -> r != 0)").drop("days")
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return nonzero_series.mapInPandas(
        fit_partition, f"company string, return_count bigint, {fit_schema}"
    )


def _fit_garch(returns: np.ndarray) -> np.ndarray:
    """Maximise the likelihood by coarse grid search, then pattern search with a shrinking step."""
    squared_returns = returns**2
    candidates, step = _PARAM_GRID, _INITIAL_STEP
    for _ in range(_REFINEMENTS + 1):
        fits = _evaluate_candidates(squared_returns, candidates)
        best_index = fits[:, _FIT_COLUMNS.index("log_likelihood")].argmax()
        if best_index == 0:
            step = step / 2
        neighbours = candidates[best_index] + _NEIGHBOUR_OFFSETS * step
        coefs = neighbours[:, :2]
        candidates = neighbours[
            (coefs >= 0).all(axis=1) & (coefs.sum(axis=1) <= _MAX_PERSISTENCE)
        ]
    return fits[best_index]


def _evaluate_candidates(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return one row of ``_FIT_COLUMNS`` values for each candidate.

    The unrolled recurrence is linear in ``omega`` and ``alpha``, so it is run once per ``beta``.
    """
    alpha, beta, log_var_ratio = np.hsplit(candidates, 3)
    initial_var = squared_returns.mean()
    omega = initial_var * (1 - alpha - beta) * np.exp(log_var_ratio)
    floor = omega / (1 - beta)
    betas, beta_index = np.unique(beta.ravel(), return_inverse=True)
    powers, decayed_sums = _compute_decayed_sums(squared_returns, betas)
    variance = (
        floor
        + (initial_var - floor) * powers[beta_index]
        + alpha * decayed_sums[beta_index]
    )
    fitted_var = variance[:, :-1]
    deviance = np.log(2 * np.pi * fitted_var).sum(axis=1) + (
        squared_returns / fitted_var
    ).sum(axis=1)
    return np.column_stack([omega, alpha, beta, -deviance / 2, variance[:, -1]])


def _compute_decayed_sums(
    values: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each beta's powers and the exponentially decayed sum of prior values at each step."""
    steps = np.arange(len(values) + 1)
    log_betas = np.log(betas.clip(min=np.exp(_MIN_EXPONENT)))
    powers = np.exp(np.outer(log_betas, steps).clip(min=_MIN_EXPONENT))
    sums = np.tile(np.concatenate([[0.0], values]), (len(betas), 1))
    for lag in (2**n for n in range(len(values).bit_length())):
        sums[:, lag:] += powers[:, lag, None] * sums[:, :-lag]
    return powers, sums
