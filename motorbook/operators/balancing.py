"""Fit one multiplicative factor per level of each rating variable, so that fitted totals match observed ones.

This is the method of marginal totals (Bailey, "Insurance Rates with Minimum Bias", 1963): rescale the factors
of one variable at a time until all of them converge. The input is materialized once, and each step writes only
one variable's factor table.
"""

import warnings
from collections.abc import Mapping
from itertools import cycle, islice
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import ratio_or_zero
from motorbook.operators.joins import skew_join
from motorbook.session import materialize

# A level has converged when its totals satisfy |fitted - observed| <= absolute + relative * observed.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 0.0005
MAX_ITERATIONS = 5_000


class ConvergenceError(RuntimeWarning):
    """Warning issued when the iteration limit is reached before every level converges."""


def fit_rating_factors(
    cells_df: DataFrame,
    factor_cols: Mapping[str, str],
    exposure_col: str,
    observed_col: str,
    fitted_col: str,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a factor column per rating variable, and `fitted_col`: the exposure multiplied by all factors.

    `cells_df` has one row per combination of levels; `factor_cols` maps each variable to its factor column. Null
    is treated as a regular level. Warns with `ConvergenceError` if the fit doesn't converge in `max_sweeps` iterations.
    """
    cells_df, factor_tables = materialize(cells_df), {}

    def apply_factors() -> DataFrame:
        rated_df = cells_df
        for variable, factor_df in factor_tables.items():
            rated_df = skew_join(rated_df, factor_df, [variable], match_nulls=True)
        factor_exprs = [
            (F.col(name) if variable in factor_tables else F.lit(1.0)).alias(name)
            for variable, name in factor_cols.items()
        ]
        return rated_df.select(
            *cells_df.columns,
            *factor_exprs,
            prod(factor_exprs, start=F.col(exposure_col)).alias(fitted_col),
        )

    num_converged = 0
    for variable in islice(cycle(factor_cols), max_sweeps * len(factor_cols)):
        factor_col = factor_cols[variable]
        observed_total = F.sum(observed_col)
        fitted_total = F.sum(fitted_col)
        exceeds_tolerance = (
            F.abs(fitted_total - observed_total)
            > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * observed_total
        ).alias("_is_off")
        factor = (
            F.max(factor_col) * ratio_or_zero(observed_total, fitted_total)
        ).alias(factor_col)
        rescaled_df = materialize(
            apply_factors().groupBy(variable).agg(factor, exceeds_tolerance)
        )
        if not rescaled_df.filter("_is_off").isEmpty():
            factor_tables[variable], num_converged = rescaled_df.drop("_is_off"), 0
        # A variable is within tolerance right after its update, so the fit has converged if no other then needs one.
        if (num_converged := num_converged + 1) == len(factor_cols):
            return apply_factors()
    warnings.warn(
        f"The factors for {', '.join(factor_cols)} don't balance.",
        ConvergenceError,
        stacklevel=2,
    )
    return apply_factors()
