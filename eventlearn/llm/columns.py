"""Helpers for referencing columns and avoiding name collisions with the caller's columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
