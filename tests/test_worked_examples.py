"""Test reports against hand-computed results on small synthetic tables."""

import datetime
import math

import pytest

from eventlearn.plans import agents, cohorts, evaluation, ingest, trees
from tests.helpers import assert_rows_equal, write_tables


def day(day_of_month: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, day_of_month)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        # Patient 1 is alive, with a last event on 2020-12-31. Patient 2 died on that date. Patient 3 died on an unknown date.
        clinical_events=[
            (1, "DIAG1", None, "2020-12-31", 1.0),
            (1, "DIAG1", None, "2020-12-31", 1.0),
            (1, "DRUGLAB2", None, "2019-1-1", 2.0),
            (1, "DIAG1", None, "2010-1-1", 1.0),
            (1, "DIAG1", None, "2020-2-30", 1.0),
            (1, "PROC3", None, "2020-1-1", 1.0),
            (1, "LAB9", None, "2020-1-1", 1.0),
            (1, None, None, "2020-1-1", math.nan),
            (2, "DIAG1", None, "2020-12-20", 1.0),
            (2, "DIAG1", None, "2020-11-1", 1.0),
            (2, "DIAG1", None, "2021-1-1", 1.0),
            (3, "DIAG1", None, "2020-1-1", 1.0),
        ],
        mortality_events=[
            (2, "2020-12-31", 1),
            (2, "2021-6-1", 0),
            (3, None, 1),
            (4, "2020-1-1", None),
        ],
        event_feature_map=[(1, "DIAG1"), (2, "DRUGLAB2"), (3, "PROC3")],
        event_csv_lines=[
            (1, "a", "patient_id,event_id,event_description,timestamp,value"),
            (2, "a", '1,LAB1,"with, comma",2020-1-1,NA'),
            (3, "a", "1,LAB1,,2020-1-1,-1e3"),
            (4, "a", ""),
            (5, "b", '1,LAB1,"open,2020-1-1,1'),
            (6, "b", "1,LAB1,x,2020-1-1,1,2"),
            (7, "b", " 1,LAB1,x,never,high"),
            (8, "b", "1,LAB1,x,2021-2-29,high"),
            (9, "b", "1,LAB1,x,2020-2-29,<0.5"),
        ],
        prediction_log=[
            (1, "a", "north", day(1), 1, 1),
            (2, "a", "north", day(1), 1, 0),
            (3, "a", "north", day(1), 0, 0),
            (4, "a", None, day(1), 0, 1),
            (1, "b", "north", day(1), 1, 0),
            (1, "b", "north", day(2), 1, 1),
            (3, "b", "north", day(1), 0, 0),
            (2, "b", None, day(1), 1, 1),
            (4, "b", None, day(1), 0, 1),
            (5, "b", None, day(1), None, 1),
            (1, "never", "north", day(1), 1, 0),
            (6, "never", "north", day(1), 0, 0),
            (7, "one class", "south", day(1), 1, 1),
            (8, "one class", "south", day(1), 0, -1),
        ],
        tree_nodes=[
            (1, 0, 0, 5.0, 1, 4),
            (1, 1, 1, 0.0, 1, 2),
            (1, 2, None, 10.0, None, None),
            (1, 3, None, 20.0, None, None),
            (1, 4, None, 30.0, None, None),
            (2, 0, None, 7.0, None, None),
        ],
        regression_samples=[
            (1, 1, [5.0] + [0.0] * 9, 7.0),
            (2, 1, [4.0] + [0.0] * 9, 11.0),
            (3, 1, [math.nan] + [0.0] * 9, 30.0),
            (4, 1, [0.0] * 9, 1.0),
            (5, 1, [0.0] * 10, None),
        ],
        agent_observations=[
            (1, 1, 1, 0, 0, None, day(1)),
            (1, 2, 1, 1, 0, 1.0, day(5)),
            (1, 2, 1, 1, 0, 1.0, day(5)),
            (1, 3, 1, 100, 0, 50.0, day(2)),
            (1, 7, 1, 2, 3, 10.0, day(3)),
            (1, 8, 2, 3, 0, 99.0, day(5)),
            (1, 9, 2, 4, 0, math.nan, day(6)),
            (1, 10, 2, 5, 0, -2.0, day(6)),
            (2, 1, 1, 0, None, None, day(1)),
        ],
    )


def test_roc_points(spark, data_dir):
    endpoints = [
        (model, *point)
        for model in ("a", "b", "never")
        for point in ((0, 0.0, 0.0), (2, 1.0, 1.0))
    ]
    assert_rows_equal(
        evaluation.roc_points(spark, data_dir),
        [*endpoints, ("a", 1, 1 / 2, 1 / 2), ("b", 1, 1 / 2, 2 / 3)],
    )


def test_best_model_per_site(spark, data_dir):
    assert_rows_equal(
        evaluation.best_model_per_site(spark, data_dir),
        [("north", "a", 0.75, 3, 3), (None, "b", 0.5, 2, 1)],
    )


def test_paired_model_comparison_uses_latest_predictions(spark, data_dir):
    expected = [
        ("a", "b", 4, 2, 0, 1, 1),
        ("a", "never", 1, 0, 1, 0, 0),
        ("b", "never", 1, 0, 1, 0, 0),
    ]
    assert_rows_equal(evaluation.compare_models_paired(spark, data_dir), expected)


def test_window_sweep(spark, data_dir):
    short_window = {7: (4, 2, 1, 1, 2), 30: (3, 2, 1, 1, 2), 90: (2, 1, 0, 1, 1)}
    long_window = {7: (5, 2, 1, 2, 3), 30: (4, 2, 1, 2, 3), 90: (3, 1, 0, 2, 2)}
    expected = [
        (gap, days, *(short_window if days == 365 else long_window)[gap])
        for gap in short_window
        for days in (365, 1000, 2000)
    ]
    assert_rows_equal(cohorts.window_sweep(spark, data_dir), expected)


def test_cohort_attrition(spark, data_dir):
    stages = ["read", "dated", "in_window", "valued", "classed", "mapped"]
    alive = [
        (stage, 0, n_events, 1) for stage, n_events in zip(stages, (8, 7, 6, 5, 4, 3))
    ]
    deceased = [
        (stage, 1, *counts)
        for stage, counts in zip(stages, [(4, 2)] * 2 + [(1, 1)] * 4)
    ]
    assert_rows_equal(cohorts.cohort_attrition(spark, data_dir), alive + deceased)


def test_input_validation(spark, data_dir):
    event_violations = {
        "bad_date": 1,
        "missing_value": 1,
        "unknown_code": 2,
        "no_class": 2,
        "two_classes": 1,
        "after_death": 1,
    }
    mortality_violations = {
        "bad_date": 1,
        "repeated_patient": 1,
        "no_events": 1,
        "label_not_one": 2,
    }
    expected = [
        ("clinical_events", *rule_count, 12) for rule_count in event_violations.items()
    ]
    expected += [
        ("mortality_events", *rule_count, 4)
        for rule_count in mortality_violations.items()
    ]
    assert_rows_equal(ingest.validate_clinical_inputs(spark, data_dir), expected)


def test_delivery_audit(spark, data_dir):
    expected = [
        ("a", "header", 1, 1),
        ("a", "good", 2, 2),
        ("a", "blank", 1, 4),
        ("b", "bad_fields", 2, 5),
    ]
    expected += [
        ("b", "bad_patient_id", 1, 7),
        ("b", "bad_date", 1, 8),
        ("b", "bad_value", 1, 9),
    ]
    assert_rows_equal(ingest.csv_delivery_audit(spark, data_dir), expected)


def test_tree_node_paths(spark, data_dir):
    expected = [
        (1, 0, "", 0, None, 3),
        (1, 1, "L", 1, 0, 2),
        (1, 2, "LL", 2, 1, 1),
        (1, 3, "LR", 2, 1, 1),
    ]
    assert_rows_equal(
        trees.tree_node_paths(spark, data_dir),
        [*expected, (1, 4, "R", 1, 0, 1), (2, 0, "", 0, None, 1)],
    )


def test_tree_leaf_errors(spark, data_dir):
    first_tree_rows = [
        (1, 2, 2, 9.0, math.sqrt((9 + 1) / 2)),
        (1, 3, 0, None, None),
        (1, 4, 1, 30.0, 0.0),
    ]
    assert_rows_equal(
        trees.tree_leaf_errors(spark, data_dir),
        [*first_tree_rows, (2, 0, 3, 16.0, math.sqrt((0 + 16 + 529) / 3))],
    )


def test_log_audit(spark, data_dir):
    assert_rows_equal(
        agents.rl_log_audit(spark, data_dir),
        [(1, 8, 1, 1, 6, 3, 1), (2, 1, 0, 1, 0, 0, 0)],
    )


def test_episode_returns(spark, data_dir):
    expected = [(1, 1, 2, 11.0, 1 + 0.9 * 10, 2), (1, 2, 1, -2.0, -2.0, 5)]
    assert_rows_equal(agents.rl_episode_returns(spark, data_dir), expected)
