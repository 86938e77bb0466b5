"""Build sparse features from events: aggregate per patient, scale, and collect into arrays.

Features stay in long format, one row per ``patient_id``, ``feature_id`` and ``kind``, until the
last step. A patient has at most two such rows per dictionary entry, regardless of event count.
Large inputs are shuffled by patient once, into bounded partitions reused for aggregation and array collection.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.statistics import sparse_correlation
from eventlearn.functions.values import prevent_pushdown, is_finite
from eventlearn.operators import cohort
from eventlearn.operators.cohort import PATIENT_KEYS, Horizon
from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.skew import repartition_for_aggregation

FEATURE_KEYS = ["patient_id", "feature_id", "kind"]


def extract_feature_amounts(events: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the ``amount`` each event contributes to a feature on its ``event_date``. Also supports streaming input.

    Events with no finite value, an unknown code or no aggregation kind are dropped.
    """
    encoded = cohort.with_dates(
        dictionary.encode_by_kind(events.where(is_finite("event_value")))
    )
    event_date = prevent_pushdown(F.col("event_date"))
    return encoded.select(
        *FEATURE_KEYS, event_date.alias("event_date"), codes.amount().alias("amount")
    )


def total(event_amounts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum amounts into ``raw_value``, grouped by the feature keys and any ``extra_keys``."""
    return event_amounts.groupBy(*FEATURE_KEYS, *extra_keys).agg(
        F.expr("sum(amount) AS raw_value")
    )


def training_features(
    events: DataFrame,
    death_notices: DataFrame,
    dictionary: Dictionary,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compute unscaled features over each patient's observation window, with the patient's ``label``."""
    patient_index_dates = cohort.index_dates(
        cohort.build_timelines(events, death_notices), horizon
    )
    in_window = cohort.filter_to_observation_window(
        extract_feature_amounts(events, dictionary),
        patient_index_dates,
        horizon,
        sample_from=events,
    )

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return total(df, "label").withColumnRenamed("raw_value", "amount")

    return total(
        repartition_for_aggregation(
            in_window.select(*FEATURE_KEYS, "label", "amount"),
            PATIENT_KEYS,
            pre_aggregate,
            events,
        ),
        "label",
    )


def features_at(
    events: DataFrame,
    dictionary: Dictionary,
    query_dates: Sequence[datetime.date],
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compute every patient's unscaled features as of each ``query_date``. All dates share one shuffle of the events."""
    dates = F.lit(sorted(set(query_dates)))

    def pre_aggregate(df: DataFrame) -> DataFrame:
        """Sum events that fall in the same set of windows. Any of their dates can represent the group."""
        grouped = df.groupBy(
            *FEATURE_KEYS,
            F.filter(dates, lambda date: horizon.in_window(date)).alias("windows"),
        )
        return grouped.agg(
            F.expr("min(event_date) AS event_date"), F.expr("sum(amount) AS amount")
        ).drop("windows")

    amounts_by_date = repartition_for_aggregation(
        extract_feature_amounts(events, dictionary), PATIENT_KEYS, pre_aggregate, events
    ).withColumn("query_date", F.explode(dates))
    return total(amounts_by_date.where(horizon.in_window("query_date")), "query_date")


def code_totals(events: DataFrame) -> DataFrame:
    """Compute the ``total`` per patient, code and ``kind`` over all finite values, without a window or dictionary."""
    grouped = events.where(is_finite("event_value")).groupBy("patient_id", "event_id")
    sums_and_counts = grouped.agg(
        F.expr("sum(event_value) AS summed"), F.expr("double(count(*)) AS counted")
    )
    by_kind = sums_and_counts.withColumn(
        "kind", F.explode(codes.aggregation_kinds("event_id"))
    )
    return by_kind.selectExpr(
        "patient_id", "event_id", "kind", "IF(kind = 'sum', summed, counted) AS total"
    )


def maxima(features: DataFrame) -> DataFrame:
    """Return each feature's maximum ``raw_value``, comparing signed rather than absolute values."""
    return features.groupBy("feature_id").agg(F.expr("max(raw_value) AS max_value"))


def scale(
    features: DataFrame, dictionary: Dictionary, divisors: DataFrame | None = None
) -> DataFrame:
    """Add ``feature_value``: the raw value divided by the feature's maximum, or 0 if the maximum is 0.

    Pass the training set's ``maxima`` as ``divisors`` to apply the same scaling to new data. Features
    without a divisor are then dropped, and values are not clipped.
    """
    divisors = (
        maxima(features)
        if divisors is None
        else divisors.where("max_value IS NOT NULL")
    )
    joined = dictionary.attach(features, divisors.select("feature_id", "max_value"))
    return joined.selectExpr(
        *features.columns,
        "IF(max_value = 0, 0D, raw_value / max_value) AS feature_value",
    )


def collect_feature_arrays(
    features: DataFrame, keys: Sequence[str], value_column: str = "feature_value"
) -> DataFrame:
    """Return one row per key, with parallel arrays ``feature_ids`` and ``<value_column>s`` sorted by ID, then value."""
    pairs = features.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list(struct(feature_id, {value_column}))) AS pairs")
    )
    return pairs.selectExpr(
        *keys,
        "pairs.feature_id AS feature_ids",
        f"pairs.{value_column} AS {value_column}s",
    )


def label_correlations(scaled_features: DataFrame) -> DataFrame:
    """Compute Pearson's r with ``label`` per feature and kind over all patients, treating missing values as 0."""
    patients = scaled_features.select("patient_id", "label").distinct()
    cohort_size, death_rate = patients.agg(F.count("*"), F.avg("label")).first()
    with_cohort_stats = scaled_features.withColumns(
        {"cohort_size": F.lit(cohort_size), "death_rate": F.lit(death_rate or 0.0)}
    )
    correlation = sparse_correlation(
        "feature_value", "label", "cohort_size", "death_rate"
    )
    return (
        with_cohort_stats.groupBy("feature_id", "kind", "cohort_size", "death_rate")
        .agg(F.expr("count(*) AS n_patients"), correlation.alias("correlation"))
        .drop("cohort_size", "death_rate")
    )
