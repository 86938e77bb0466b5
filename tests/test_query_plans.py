"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from eventlearn.operators.agents import log, replay
from eventlearn.plans import agents, cohorts, evaluation, extraction, trees
from eventlearn.sources.tables import read_table
from tests.helpers import configured, override_limits


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_feature_plan_stays_in_jvm_prunes_descriptions_and_aggregates_once(
    spark, small_dir
):
    plan = get_executed_plan(extraction.build_features(spark, small_dir))
    assert not re.search(
        "Python|Arrow|event_description|Cartesian|NestedLoop|SinglePartition|Window",
        plan,
    )
    assert plan.count("partial_sum(amount") == 1


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (cohorts.index_dates, 1),
        (evaluation.metrics_report, 1),
        (agents.rl_likely_successor, 1),
        (agents.rl_episode_returns, 1),
        (trees.tree_predict, 0),
    ],
)
def test_number_of_shuffles(spark, small_dir, job, expected):
    assert count_shuffles(get_executed_plan(job(spark, small_dir))) == expected


def test_replay_reuses_transitions_shuffle(spark, small_dir):
    transitions_df = log.transitions(read_table(spark, small_dir, "agent_observations"))
    learner_input_plan = get_executed_plan(replay.learn_q_tables(transitions_df)).split(
        "MapInArrow"
    )[1]
    assert count_shuffles(learner_input_plan) == 1


def test_lowered_limits_trigger_skew_handling_on_edge_case_tables(spark, awkward_dir):
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with override_limits(spark, rows_per_task=50, broadcast_rows=8), configured(
        spark, no_auto_broadcast
    ):
        join_plan = get_executed_plan(cohorts.observation_window(spark, awkward_dir))
        window_plan = get_executed_plan(agents.rl_log_audit(spark, awkward_dir))
    assert "SortMergeJoin" in join_plan and "LeftSemi" in join_plan
    assert "_slice" in window_plan
