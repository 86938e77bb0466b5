"""Aggregate expressions for Pearson correlation on dense and sparse columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null if ``x`` contains a null or either column is constant.

    The built-in ``corr`` skips nulls, and in ANSI mode it fails on a constant column.
    """
    return F.expr(f"""
        IF(count({x}) = count(*) AND min({x}) < max({x}) AND min({y}) < max({y}),
           try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)
    """)


def sparse_correlation(x: str, label: str, n_rows: str, positive_rate: str) -> Column:
    """Return Pearson's r between a sparse column and a 0/1 label, or null if either is constant.

    The group contains only the stored values of ``x``; the rest of the ``n_rows`` rows are implicit
    zeros. Their moments are merged in analytically, so the zeros are never materialized.
    ``positive_rate`` is the fraction of all rows labelled 1. It and ``n_rows`` must be grouping columns.
    """
    has_variance = f"min({x}) < max({x}) OR (count(*) < {n_rows} AND max({x}) <> 0)"
    co_moment = f"count(*) * (covar_pop({x}, {label}) + avg({x}) * (avg({label}) - {positive_rate}))"
    x_sum_squares = f"count(*) * (var_pop({x}) + pow(avg({x}), 2) * ({n_rows} - count(*)) / {n_rows})"
    label_sum_squares = f"{n_rows} * {positive_rate} * (1 - {positive_rate})"
    return F.expr(
        f"IF({has_variance}, try_divide({co_moment}, sqrt({x_sum_squares} * {label_sum_squares})), NULL)"
    )
