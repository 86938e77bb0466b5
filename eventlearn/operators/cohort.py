"""Labels, index dates and observation windows.

The index date is the date on which a patient's mortality is predicted: a fixed gap before the
death date for deceased patients, and the latest event date for living patients. Features may only
use events in the observation window that ends on the index date.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.values import parse_date
from eventlearn.operators.skew import skew_aware_join

PATIENT_KEYS = ["patient_id"]


@dataclass(frozen=True)
class Horizon:
    """Prediction gap and observation window length, in days."""

    gap_days: int = 30
    window_days: int = 2000

    def __post_init__(self):
        if self.gap_days < 0 or self.window_days < 0:
            raise ValueError("gap_days and window_days cannot be negative")

    def index_date(self) -> Column:
        """Return a timeline's index date, or null if the date it is derived from is unknown."""
        return F.expr(
            f"IF(label = 1, date_sub(death_date, {self.gap_days}), last_event_date)"
        )

    def in_window(self, end_date: Column | str = "index_date") -> Column:
        """Return whether ``event_date`` is in the window ending on ``end_date``. Both bounds are inclusive."""
        return F.datediff(end_date, "event_date").between(0, self.window_days)


def with_dates(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Convert a string or timestamp column to dates. Invalid date strings become null."""
    is_string = dict(df.dtypes)[column] == "string"
    return df.withColumn(
        column, parse_date(column) if is_string else F.col(column).cast("date")
    )


def find_invalid_rows(df: DataFrame, date_column: str) -> DataFrame:
    """Return events or death notices with a null patient ID or a missing or invalid date."""
    return df.where(F.isnull("patient_id") | F.isnull(parse_date(date_column)))


def event_timelines(events: DataFrame) -> DataFrame:
    """Convert each event to a timeline row for ``merge_timelines``."""
    return with_dates(events).selectExpr(
        "patient_id",
        "0 AS label",
        "true AS has_events",
        "event_date AS last_event_date",
        "CAST(NULL AS date) AS death_date",
    )


def notice_timelines(death_notices: DataFrame) -> DataFrame:
    """Convert each death notice to a timeline row with ``label`` 1, regardless of the notice's own label or date."""
    return with_dates(death_notices, "death_date").selectExpr(
        "patient_id",
        "1 AS label",
        "false AS has_events",
        "CAST(NULL AS date) AS last_event_date",
        "death_date",
    )


def merge_timelines(timelines: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge into one timeline per patient. Order and duplicates have no effect, so stored results can be merged again."""
    for other in others:
        timelines = timelines.unionByName(other)
    return timelines.groupBy("patient_id").agg(
        F.expr("max(label) AS label"),
        F.expr("max(has_events) AS has_events"),
        F.expr("max(last_event_date) AS last_event_date"),
        F.expr("min(death_date) AS death_date"),
    )


def build_timelines(events: DataFrame, death_notices: DataFrame) -> DataFrame:
    """Return ``label``, ``has_events``, ``last_event_date`` and ``death_date`` for each patient in either table.

    Aggregating the union avoids a join and pre-aggregates hot patient keys before the shuffle.
    All dated events count, including those that can never become features. Also supports streaming input.
    """
    return merge_timelines(event_timelines(events), notice_timelines(death_notices))


def get_deceased_patients(death_notices: DataFrame) -> DataFrame:
    """Return one row per deceased patient, with ``label`` 1 and the earliest valid ``death_date``, if any."""
    return merge_timelines(notice_timelines(death_notices)).select(
        "patient_id", "label", "death_date"
    )


def index_dates(
    patient_timelines: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return each patient's ``label`` and ``index_date``, excluding patients without an index date."""
    patient_index_dates = patient_timelines.select(
        "patient_id", "label", horizon.index_date().alias("index_date")
    )
    return patient_index_dates.where("index_date IS NOT NULL")


def filter_to_observation_window(
    events: DataFrame,
    patient_index_dates: DataFrame,
    horizon: Horizon = Horizon(),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the events in each patient's observation window, joined with ``patient_index_dates``."""
    return skew_aware_join(
        with_dates(events), patient_index_dates, PATIENT_KEYS, sample_from=sample_from
    ).where(horizon.in_window())


def label_survivors(
    df: DataFrame, death_notices: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Keep patients known to be alive on their ``query_date``, with ``label`` 1 if they die within the prediction gap."""
    survivors = df.join(
        get_deceased_patients(death_notices), PATIENT_KEYS, "left"
    ).where("label IS NULL OR death_date > query_date")
    return survivors.selectExpr(
        *df.columns,
        f"IF(datediff(death_date, query_date) <= {horizon.gap_days}, 1, 0) AS label",
    )
