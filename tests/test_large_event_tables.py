"""Large event tables are aggregated in more shuffle partitions than the session default, with the same results."""

import re

import pytest

from eventlearn.operators import features
from eventlearn.plans import cohorts, cohorts_sql, extraction, extraction_sql, inputs
from tests.helpers import assert_matches_sql, override_limits


@pytest.fixture(autouse=True)
def small_partitions(spark):
    with override_limits(spark, rows_per_task=50, rows_per_partition=60):
        yield


def get_patient_partition_count(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(
        map(int, re.findall(r"hashpartitioning\(patient_id#\w+, (\d+)\)", plan)),
        default=0,
    )


def test_backfill_preaggregates_hot_patient_events_only_within_same_windows(
    spark, awkward_dir
):
    events_df, _, feature_map_df = inputs.read_clinical_tables(spark, awkward_dir)
    assert (
        get_patient_partition_count(
            features.features_at(events_df, feature_map_df, extraction.NEW_YEARS_DAYS)
        )
        > 8
    )
    assert_matches_sql(
        extraction.feature_backfill(spark, awkward_dir),
        awkward_dir,
        extraction_sql.FEATURE_BACKFILL,
    )


def test_training_features_are_aggregated_and_nested_in_bounded_partitions(
    spark, awkward_dir
):
    examples_df = extraction.build_features(spark, awkward_dir)
    assert get_patient_partition_count(examples_df) > 8
    assert_matches_sql(examples_df, awkward_dir, extraction_sql.BUILD_FEATURES)


def test_window_sweep_counts_cells_in_bounded_partitions(spark, awkward_dir):
    sizes_df = cohorts.window_sweep(spark, awkward_dir)
    assert get_patient_partition_count(sizes_df) > 8
    assert_matches_sql(sizes_df, awkward_dir, cohorts_sql.WINDOW_SWEEP)
