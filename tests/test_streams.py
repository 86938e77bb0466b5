"""Streaming jobs must match the batch result regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlearn.catalog import JOBS
from eventlearn.operators.agents.incremental import LATE_STEPS
from eventlearn.plans.models_sql import SVMLIGHT_READ, SVMLIGHT_REJECTS
from eventlearn.sources.folders import Folder
from eventlearn.sources.store import Store
from eventlearn.sources.tables import SCHEMAS
from eventlearn.streaming import scoring
from eventlearn.streaming.runner import TriggerConfig
from tests import brute_force
from tests.brute_force import Agent
from tests.helpers import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    override_limits,
    read_records,
    run_sql,
    to_tuples,
)
from tests.test_jobs_against_sql import get_job_sql


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams tables in three files each and crashes once just after a commit and once just before."""
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    write_marker = Folder.add_empty_file

    def run_until_crash(job, after_publishing):
        def write_marker_with_failure(folder, name):
            if after_publishing or not folder.path.endswith("_commits"):
                write_marker(folder, name)
            if folder.path.endswith("_commits"):
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(Folder, "add_empty_file", write_marker_with_failure)
            job(spark, data_dir, out_dir)

    def run_job(job_name, streamed_tables, order_cols=None):
        batches_by_table = {}
        for table in SCHEMAS:
            rows = read_arrow_table(awkward_dir, table)
            if table not in streamed_tables:
                add_file(data_dir, table, rows)
                continue
            rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
            rows = (
                rows.sort_by([(column, "ascending") for column in order_cols])
                if order_cols
                else rows
            )
            batches_by_table[table] = [
                rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3]
                for batch_index in range(3)
            ]
        for batch_index in range(3):
            for table in streamed_tables:
                add_file(data_dir, table, batches_by_table[table][batch_index])
            if batch_index < 2:
                run_until_crash(JOBS[job_name], after_publishing=batch_index == 0)
        result = JOBS[job_name](spark, data_dir, out_dir)
        assert Store(spark, out_dir).version == 3
        return result

    return run_job


@pytest.mark.parametrize(
    ("name", "streamed", "order"),
    [
        ("stream_csv_ingest", ["event_csv_lines"], None),
        ("stream_index_dates", ["clinical_events", "mortality_events"], None),
        ("stream_query_date_features", ["clinical_events"], None),
        ("stream_training_features", ["clinical_events"], ["event_date"]),
        ("stream_metrics", ["prediction_log"], None),
        ("stream_tree_predict", ["regression_points"], None),
        ("rl_policy_stream", ["agent_observations"], None),
        ("rl_model_stream", ["agent_observations"], ["seq"]),
    ],
)
def test_interrupted_stream_matches_sql(
    run_interrupted, awkward_dir, name, streamed, order
):
    assert_matches_sql(
        run_interrupted(name, streamed, order), awkward_dir, get_job_sql(name)
    )


def compute_expected_actions(data_dir, sweeps=0):
    for agent_id, steps in brute_force.steps(
        read_records(data_dir, "agent_observations")
    ).items():
        learner = Agent()
        transitions = {seq: transition for seq, *transition in brute_force.moves(steps)}
        for step in steps:
            if step["seq"] in transitions:
                learner.learn(*transitions[step["seq"]])
                learner.sweep(sweeps)
            yield agent_id, step["seq"], learner.best_action(
                step["state_no"]
            ), learner.value(step["state_no"])


def test_interrupted_q_stream_emits_each_action_exactly_once(
    run_interrupted, awkward_dir
):
    assert_rows_equal(
        run_interrupted("rl_q_stream", ["agent_observations"], ["seq"]),
        compute_expected_actions(awkward_dir),
    )


def test_q_stream_processes_large_backlog_in_slices(spark, awkward_dir):
    with override_limits(spark, rows_per_task=150, updates_per_task=800):
        assert_rows_equal(
            JOBS["rl_q_stream"](spark, awkward_dir),
            compute_expected_actions(awkward_dir),
        )


def test_interrupted_planning_stream_plans_before_each_action(
    run_interrupted, awkward_dir
):
    actions_df = run_interrupted(
        "rl_plan_and_act_stream", ["agent_observations"], ["seq"]
    )
    assert_rows_equal(actions_df, compute_expected_actions(awkward_dir, sweeps=1))


def test_planning_stream_processes_large_backlog_in_slices_with_custom_sweep_count(
    spark, awkward_dir
):
    with override_limits(spark, updates_per_task=60_000):
        assert_rows_equal(
            JOBS["rl_plan_and_act_stream"](spark, awkward_dir, sweeps=2),
            compute_expected_actions(awkward_dir, 2),
        )


def test_late_steps_are_quarantined_once_and_excluded_from_learning(
    spark, run_interrupted, awkward_dir, tmp_path
):
    expected_q_values, late_steps = [], []
    for agent_id, steps in brute_force.steps(
        read_records(awkward_dir, "agent_observations")
    ).items():
        on_time_steps = []
        for step in sorted(steps, key=lambda step: (step["received_at"], step["seq"])):
            (
                late_steps
                if on_time_steps and step["seq"] < on_time_steps[-1]["seq"]
                else on_time_steps
            ).append(step)
        expected_q_values += Agent(brute_force.moves(on_time_steps)).cells(agent_id)
    assert late_steps
    assert_rows_equal(
        run_interrupted(
            "rl_q_stream_late_rows", ["agent_observations"], ["received_at", "seq"]
        ),
        expected_q_values,
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/out").read(LATE_STEPS),
        [step.values() for step in late_steps],
    )


def test_scoring_stream_reuses_model_across_restarts(
    spark, run_interrupted, awkward_dir, tmp_path
):
    scores = to_tuples(
        run_interrupted("stream_classifier_scoring", ["svmlight_validate"])
    )
    train_rows, validation_rows = (
        run_sql(
            awkward_dir, f"FROM ({SVMLIGHT_READ}) WHERE dataset = '{name}'"
        ).to_pylist()
        for name in ("train", "validate")
    )
    weights = brute_force.fit_logistic(*brute_force.to_dense(train_rows))
    expected_probabilities = brute_force.predict_proba(
        weights, brute_force.to_dense(validation_rows)[0]
    )
    assert_rows_equal(
        [row[:2] for row in scores],
        zip(
            [row["line_id"] for row in validation_rows], expected_probabilities.tolist()
        ),
        tolerance=0.02,
    )
    assert all(
        prediction == (probability > 0.5) for _, probability, prediction in scores
    )
    assert len(list(Path(tmp_path, "out/model").glob("*/metadata"))) == 1
    expected_rejects = run_sql(
        awkward_dir,
        f"SELECT line_id, reason FROM ({SVMLIGHT_REJECTS}) WHERE dataset = 'validate'",
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/out").read(scoring.QUARANTINE).drop("line_text"),
        expected_rejects,
    )


def test_trigger_config_limits_files_per_batch(spark, awkward_dir, tmp_path):
    rows = read_arrow_table(awkward_dir, "prediction_log")
    for batch in (rows[:100], rows[100:]):
        add_file(tmp_path / "in", "prediction_log", batch)
    result = scoring.stream_metrics(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result, awkward_dir, get_job_sql("stream_metrics"))
    assert Store(spark, f"{tmp_path}/out").version == 2
