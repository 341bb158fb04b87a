"""Ordinary least squares regression using a single aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import has_variance


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``explained_variance`` is R squared, or None if the target is constant."""

    intercept: float
    coefficients: dict[str, float]
    explained_variance: float | None

    def predict(self) -> Column:
        """Return a column expression for each row's predicted value."""
        return sum(
            (weight * F.col(name) for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, target_col: str, feature_cols: Sequence[str]
) -> LinearFit:
    """Regress ``target_col`` on ``feature_cols`` with an intercept. Expects rows without missing values.

    Spark computes the means and covariances. The normal equations are solved with a pseudo-inverse, so
    fitted values stay exact for collinear features, unlike with an iterative solver. Constant or
    infinite features get a zero coefficient.
    """
    columns = [*feature_cols, target_col]
    n_rows, means, covariances, is_varying = df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in columns]),
        F.array(*[F.covar_pop(x, y) for x in columns for y in columns]),
        F.array(*[has_variance(F.col(name)) for name in columns]),
    ).first()
    if n_rows == 0 or not is_varying[-1]:
        return LinearFit(means[-1] or 0.0, dict.fromkeys(feature_cols, 0.0), None)

    covariance = np.reshape(covariances, (len(columns), len(columns)))
    is_usable = np.isfinite(covariance.diagonal()) & is_varying
    inv_std = np.divide(
        1.0, np.sqrt(covariance.diagonal()), out=np.zeros(len(columns)), where=is_usable
    )
    correlation = np.nan_to_num(covariance) * np.outer(inv_std, inv_std)
    standardized_weights = (
        np.linalg.pinv(correlation[:-1, :-1], rcond=1e-12, hermitian=True)
        @ correlation[:-1, -1]
    )
    weights = standardized_weights * inv_std[:-1] / inv_std[-1]
    return LinearFit(
        intercept=float(means[-1] - weights @ np.nan_to_num(means[:-1])),
        coefficients=dict(zip(feature_cols, weights.tolist())),
        explained_variance=float(standardized_weights @ correlation[:-1, -1]),
    )
