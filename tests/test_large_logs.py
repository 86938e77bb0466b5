"""Large logs are replayed in more shuffle partitions than the session default, with the same results."""

import pytest

from eventlearn.operators.agents import replay
from eventlearn.plans import agents
from eventlearn.streaming import agents as agent_streams
from tests.helpers import (
    assert_rows_equal,
    configured,
    max_partition_size,
    override_limits,
    to_tuples,
)


def test_replay_results_have_bounded_partition_size(spark):
    transition_exprs = (
        "int(id % 10) AS state_no",
        "0 AS action_no",
        "1D AS reward",
        "int((id + 1) % 10) AS next_state",
    )
    transitions_df = spark.range(12_000).selectExpr(
        "id DIV 10 AS agent_id", "id AS seq", *transition_exprs
    )
    few_partitions = configured(spark, {"spark.sql.shuffle.partitions": 2})
    with few_partitions, override_limits(
        spark, rows_per_task=1000, rows_per_partition=1000
    ):
        for result in (
            replay.learn_greedy_actions(transitions_df),
            replay.learn_q_tables(transitions_df),
            replay.learn_dyna_q_tables(transitions_df, planning_updates=1),
        ):
            assert max_partition_size(result) < 2000


@pytest.mark.parametrize("job", [agent_streams.rl_q_stream, agents.rl_q_resume])
def test_q_values_are_written_by_multiple_tasks(spark, awkward_dir, tmp_path, job):
    expected = to_tuples(job(spark, awkward_dir))
    with override_limits(spark, rows_per_task=100, rows_per_partition=30):
        assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), expected, tolerance=0)
    assert len(list(tmp_path.glob("*/q_values/part-*"))) > 9
