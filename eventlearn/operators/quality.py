"""Data quality reports on the records dropped at each stage of feature extraction."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.values import is_finite
from eventlearn.operators import cohort
from eventlearn.operators.cohort import PATIENT_KEYS, Horizon
from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.skew import repartition_for_aggregation, skew_aware_join

# Feature extraction stages. Each retains a subset of the previous stage's events.
STAGES = ("read", "dated", "in_window", "valued", "classed", "mapped")


def _build_violation_report(
    df: DataFrame, table_name: str, n_rows: Column, rules: Mapping[str, Column]
) -> DataFrame:
    count_exprs = {"n_rows": n_rows, **rules}
    totals = df.agg(
        *[
            F.coalesce(count, F.lit(0)).alias(name)
            for name, count in count_exprs.items()
        ]
    )
    by_rule = totals.unpivot("n_rows", list(rules), "rule", "violations")
    return by_rule.select(
        F.lit(table_name).alias("table_name"), "rule", "violations", "n_rows"
    )


def event_violations(
    events: DataFrame, deaths: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return the number of events that violate each data quality rule, one row per rule."""
    encoded_df = dictionary.encode(cohort.with_dates(events), "left")
    joined_df = skew_aware_join(
        encoded_df,
        cohort.get_deceased_patients(deaths),
        PATIENT_KEYS,
        "left",
        sample_from=events,
    )
    violation_conditions = {
        "bad_date": F.isnull("event_date"),
        "missing_value": ~is_finite("event_value"),
        "unknown_code": F.isnull("feature_id"),
        "no_class": ~codes.is_classified("event_id"),
        "two_classes": codes.has_both_kinds("event_id"),
        "after_death": F.expr("event_date > death_date"),
    }
    rules = {
        rule: F.count_if(condition) for rule, condition in violation_conditions.items()
    }
    return _build_violation_report(joined_df, "clinical_events", F.count("*"), rules)


def notice_violations(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return the number of death notices that violate each data quality rule, one row per rule."""
    by_patient = cohort.with_dates(deaths, "death_date").groupBy("patient_id")
    counts = by_patient.agg(
        F.expr("count(*) AS n"),
        F.expr("count(death_date) AS n_dated"),
        F.expr("count_if(label = 1) AS n_ones"),
    )
    event_patients = events.selectExpr("patient_id", "true AS has_events").distinct()
    rules = {
        "bad_date": F.expr("sum(n - n_dated)"),
        "repeated_patient": F.expr("sum(n - 1)"),
        "no_events": F.expr("sum(n) FILTER (WHERE has_events IS NULL)"),
        "label_not_one": F.expr("sum(n - n_ones)"),
    }
    return _build_violation_report(
        counts.join(event_patients, PATIENT_KEYS, "left"),
        "mortality_events",
        F.sum("n"),
        rules,
    )


def patient_funnel(
    events: DataFrame,
    deaths: DataFrame,
    dictionary: Dictionary,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Return ``label``, ``index_date`` and the event count after each of ``STAGES`` for each patient with events."""
    stage_flags = dictionary.encode(cohort.with_dates(events), "left").select(
        "patient_id",
        "event_date",
        F.expr("true AS read"),
        F.expr("event_date IS NOT NULL AS dated"),
        is_finite("event_value").alias("valued"),
        codes.is_classified("event_id").alias("classed"),
        F.expr("feature_id IS NOT NULL AS mapped"),
    )
    patients = cohort.build_timelines(events, deaths).withColumn(
        "index_date", horizon.index_date()
    )
    joined_df = skew_aware_join(
        stage_flags, patients, PATIENT_KEYS, sample_from=events
    ).withColumn("in_window", horizon.in_window())
    count_exprs = [
        f"count_if({' AND '.join(STAGES[: i + 1])}) AS {stage}"
        for i, stage in enumerate(STAGES)
    ]
    return joined_df.groupBy("patient_id", "label", "index_date").agg(
        *map(F.expr, count_exprs)
    )


def horizon_sweep(
    events: DataFrame,
    deaths: DataFrame,
    dictionary: Dictionary,
    gaps: Sequence[int],
    windows: Sequence[int],
) -> DataFrame:
    """Compute the training set size for every combination of gap and window length.

    Events are joined and shuffled once, with one counter per combination. Rows are exploded by
    combination only after being aggregated to one per patient and one per feature.
    """
    horizons = [
        Horizon(*days) for days in product(sorted(set(gaps)), sorted(set(windows)))
    ]
    valid_events = cohort.with_dates(events).where(
        is_finite("event_value") & codes.is_classified("event_id")
    )
    encoded_df = dictionary.encode(valid_events).select(
        "patient_id", "feature_id", "event_date"
    )
    joined_df = skew_aware_join(
        encoded_df,
        cohort.build_timelines(events, deaths),
        PATIENT_KEYS,
        sample_from=events,
    )
    cell_keys = ["patient_id", "label", "feature_id"]
    flags = {
        f"n{i}": F.when(h.in_window(h.index_date()), 1).otherwise(0)
        for i, h in enumerate(horizons)
    }

    def sum_by_cell(df: DataFrame) -> DataFrame:
        return df.groupBy(*cell_keys).agg(*[F.sum(name).alias(name) for name in flags])

    cell_counts = sum_by_cell(
        repartition_for_aggregation(
            joined_df.withColumns(flags).select(*cell_keys, *flags),
            PATIENT_KEYS,
            sum_by_cell,
            events,
        )
    )
    horizon_exprs = [
        f"{h.gap_days} AS gap_days, {h.window_days} AS window_days" for h in horizons
    ]
    count_exprs = [
        f"struct({expr}, sum(n{i}) AS events, count_if(n{i} > 0) AS cells)"
        for i, expr in enumerate(horizon_exprs)
    ]
    grouped = cell_counts.groupingSets(
        [["patient_id", "label"], ["feature_id"]], "patient_id", "label", "feature_id"
    )
    subtotals = grouped.agg(F.expr(f"array({', '.join(count_exprs)}) AS tallies"))
    subtotals = subtotals.selectExpr("label", "feature_id", "inline(tallies)").where(
        "events > 0"
    )
    sizes = subtotals.groupBy("gap_days", "window_days").agg(
        F.expr("sum(events) FILTER (WHERE feature_id IS NOT NULL) AS n_events"),
        F.expr("count(label) AS n_patients"),
        F.expr("count_if(label = 1) AS n_deceased"),
        F.expr("count(feature_id) AS n_features"),
        F.expr("sum(cells) FILTER (WHERE feature_id IS NOT NULL) AS n_cells"),
    )
    grid = events.sparkSession.sql(
        " UNION ALL ".join(f"SELECT {expr}" for expr in horizon_exprs)
    )
    return grid.join(sizes, ["gap_days", "window_days"], "left").fillna(0)
