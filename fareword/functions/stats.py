"""Statistical aggregates that return null when undefined, instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two predictors are treated as collinear when 1 - r^2 between them is within this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def positive_or_null(column: str) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    return F.when(F.col(column) > 0, F.col(column))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unreliable for this check: merging partial aggregates can give a constant column a
    tiny nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(first: Column, second: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    x = F.when(second.isNotNull(), first)
    y = F.when(first.isNotNull(), second)
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped_corr = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(has_multiple_values(x) & has_multiple_values(y), clamped_corr)


def fit_two_predictor_ols(
    target_col: str, first_col: str, second_col: str
) -> dict[str, Column]:
    """Fit an OLS regression of ``target_col`` on two predictors using single-pass covariances.

    Returns the aggregate expressions ``intercept``, ``first_slope``, ``second_slope`` and ``r2``.
    All are null if there is no unique solution, and ``r2`` is also null if the target is constant.
    In each row, the three input columns must be either all null or all non-null.
    """
    y = F.col(target_col)
    a = F.col(first_col)
    b = F.col(second_col)
    var_a = F.var_pop(a)
    var_b = F.var_pop(b)
    cov_ab = F.covar_pop(a, b)
    cov_ay = F.covar_pop(a, y)
    cov_by = F.covar_pop(b, y)
    determinant = var_a * var_b - cov_ab * cov_ab
    solvable = (
        has_multiple_values(a)
        & has_multiple_values(b)
        & (determinant > var_a * var_b * _COLLINEARITY_TOLERANCE)
    )
    divisor = F.when(solvable, determinant)
    first_slope = (cov_ay * var_b - cov_by * cov_ab) / divisor
    second_slope = (cov_by * var_a - cov_ay * cov_ab) / divisor
    explained_variance = first_slope * cov_ay + second_slope * cov_by
    return {
        "intercept": F.avg(y) - first_slope * F.avg(a) - second_slope * F.avg(b),
        "first_slope": first_slope,
        "second_slope": second_slope,
        "r2": F.when(
            has_multiple_values(y), F.try_divide(explained_variance, F.var_pop(y))
        ),
    }
