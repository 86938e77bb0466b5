"""Rules for which event codes become features and how their events are aggregated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnoses and drugs are summed, lab tests are counted. A marker may appear anywhere in the code.
KIND_MARKERS = {"sum": ("DIAG", "DRUG"), "count": ("LAB",)}


def has_kind(code_col: str, kind: str) -> Column:
    """Return whether the code uses the given aggregation kind. False for a null code."""
    condition = " OR ".join(
        f"contains({code_col}, '{marker}')" for marker in KIND_MARKERS[kind]
    )
    return F.expr(f"({condition}) IS TRUE")


def is_classified(code_col: str) -> Column:
    return has_kind(code_col, "sum") | has_kind(code_col, "count")


def has_both_kinds(code_col: str) -> Column:
    return has_kind(code_col, "sum") & has_kind(code_col, "count")


def aggregation_kinds(code_col: str) -> Column:
    """Return an array of the aggregation kinds that apply to the code: none, one or both."""
    return F.concat(
        *[
            F.when(has_kind(code_col, kind), F.lit([kind])).otherwise(F.array())
            for kind in KIND_MARKERS
        ]
    )


def amount() -> Column:
    """Return an event's contribution to its aggregate. Requires the ``kind`` and ``event_value`` columns."""
    return F.expr("IF(kind = 'sum', event_value, 1D)")
