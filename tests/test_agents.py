import datetime
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlearn.operators.agents import learners, log, model, planning, policy, replay
from eventlearn.operators.agents.incremental import LATE_STEPS
from eventlearn.operators.agents.rules import AGENT_KEYS, LearningConfig
from eventlearn.plans import agents
from eventlearn.sources.folders import checkpoint
from eventlearn.sources.store import Store
from eventlearn.sources.tables import read_table
from tests import brute_force
from tests.brute_force import Agent
from tests.helpers import (
    add_file,
    read_arrow_table,
    assert_rows_equal,
    configured,
    override_limits,
    read_records,
    to_tuples,
    write_tables,
)

SMALL_ENV_RULES = LearningConfig(num_states=3, num_actions=2)


def load_transitions_by_agent(data_dir) -> dict[int, list[tuple]]:
    steps_by_agent = brute_force.steps(read_records(data_dir, "agent_observations"))
    return {
        agent_id: transitions
        for agent_id, steps in steps_by_agent.items()
        if (transitions := brute_force.moves(steps))
    }


def load_pooled_transitions(data_dir) -> list[tuple]:
    return [
        transition
        for *_, transition in sorted(
            (t[0], agent_id, t)
            for agent_id, transitions in load_transitions_by_agent(data_dir).items()
            for t in transitions
        )
    ]


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trace(spark):
    states = [0, 1, 0, 1, 2, 1, 2]
    actions = [0, 0, 1, 0, 0, 0]
    rewards = [-1.0, 10.0, 0.0, 5.0, 0.0, 5.0]
    rows = zip(range(6), states, actions, rewards, states[1:])
    transitions_df = spark.createDataFrame(
        rows, "seq bigint, state_no int, action_no int, reward double, next_state int"
    )
    return transitions_df.selectExpr("1L AS agent_id", "*")


def test_q_learning_matches_worked_example(trace):
    q_df = replay.learn_q_tables(trace, SMALL_ENV_RULES)
    assert_rows_equal(
        q_df,
        [
            (1, 0, 0, -0.2, 1),
            (1, 0, 1, 0.36, 1),
            (1, 1, 0, 3.16424, 3),
            (1, 2, 0, 0.468, 1),
        ],
    )
    assert_rows_equal(
        policy.greedy_policy(q_df, AGENT_KEYS, SMALL_ENV_RULES).select(
            "state_no", "best_action"
        ),
        [(0, 1), (1, 0), (2, 0)],
    )


@pytest.mark.parametrize("rows_per_task", [1000, 2], ids=["in one task", "by joins"])
def test_model_and_planning_match_worked_example(spark, trace, rows_per_task):
    model_df = model.summarize_transitions(
        model.successors(trace, [], SMALL_ENV_RULES), []
    )
    assert_rows_equal(model_df.where("state_no = 1"), [(1, 0, 3, 2, 0, 3.08, 20 / 3)])
    with override_limits(spark, rows_per_task=rows_per_task):
        planned_df = planning.run_planning_sweeps(
            model_df.withColumn("q", F.lit(0.0)), [], SMALL_ENV_RULES, sweeps=2
        )
    expected = [(0, 0, 0.03888), (0, 1, 0.11088), (1, 0, 1.1088), (2, 0, 0.11088)]
    assert_rows_equal(planned_df.select("state_no", "action_no", "q"), expected)


def test_join_based_value_iteration_matches_single_task(spark, trace):
    frequencies_df = model.transition_frequencies(trace, AGENT_KEYS)
    single_task_df = planning.run_value_iteration(
        frequencies_df, AGENT_KEYS, SMALL_ENV_RULES, precision=0.7
    )
    with override_limits(spark, rows_per_task=3):
        assert_rows_equal(
            planning.run_value_iteration(
                frequencies_df, AGENT_KEYS, SMALL_ENV_RULES, precision=0.7
            ),
            single_task_df,
        )


def test_replay(spark, data_dir, tmp_path):
    expected = [
        q_row
        for agent_id, transitions in load_transitions_by_agent(data_dir).items()
        for q_row in Agent(transitions).cells(agent_id)
    ]
    assert_rows_equal(agents.rl_q_replay(spark, data_dir, str(tmp_path)), expected)
    rows = read_records(data_dir, "agent_observations")
    n_invalid = sum(
        row["state_no"] not in range(100) or row["action_no"] not in range(4)
        for row in rows
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == n_invalid


def test_replay_colocates_agent_rows_after_union_of_partitioned_dataframes(
    spark, small_dir
):
    transitions_df = log.transitions(read_table(spark, small_dir, "agent_observations"))
    union_df = transitions_df.where("seq % 2 = 0").unionByName(
        checkpoint(transitions_df.where("seq % 2 = 1")).repartition(8, *AGENT_KEYS)
    )
    expected = [
        q_row
        for agent_id, transitions in load_transitions_by_agent(small_dir).items()
        for q_row in Agent(transitions).cells(agent_id)
    ]
    assert_rows_equal(replay.learn_q_tables(union_df), expected)


def expected_rate_sweep(data_dir):
    for agent_id, transitions in load_transitions_by_agent(data_dir).items():
        for alpha in (0.1, 0.2, 0.5):
            for gamma in (0.5, 0.9):
                agent = Agent(transitions, alpha, gamma)
                yield agent_id, alpha, gamma, len(transitions), statistics.fmean(
                    map(abs, agent.errors)
                ), max(agent.q.values())


def test_rate_sweep(spark, small_dir):
    assert_rows_equal(
        agents.rl_rate_sweep(spark, small_dir), expected_rate_sweep(small_dir)
    )


def test_parallel_sliced_replay_matches_sequential_replay(spark, awkward_dir):
    with override_limits(spark, updates_per_task=6 * 150):
        assert_rows_equal(
            agents.rl_rate_sweep(spark, awkward_dir),
            expected_rate_sweep(awkward_dir),
            tolerance=1e-11,
        )


def test_sliced_and_vectorized_replay_match_exactly(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(learners, "LEAST_SIDE_BY_SIDE", 1)
    vectorized_rows = to_tuples(agents.rl_q_replay(spark, awkward_dir))
    monkeypatch.setattr(learners, "LEAST_SIDE_BY_SIDE", 10**6)
    with override_limits(spark, updates_per_task=200):
        assert_rows_equal(
            agents.rl_q_replay(spark, awkward_dir), vectorized_rows, tolerance=0
        )


@pytest.mark.parametrize(
    "learner",
    [
        learners.QTableLearner(SMALL_ENV_RULES, ((0.2, 0.9), (0.5, 0.5))),
        learners.GreedyActionLearner(SMALL_ENV_RULES),
        learners.Dyna(SMALL_ENV_RULES, 5),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_vectorized_and_scalar_updates_match_exactly(learner, monkeypatch):
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 40, 20)
    ranges = {
        "state_no": 3,
        "action_no": 2,
        "next_state": 3,
        "likely_state": 3,
        "seed": 2**60,
        "seq": 100,
    }
    steps = {name: rng.integers(0, end, sizes.sum()) for name, end in ranges.items()}
    logs = learners.Logs(steps | {"reward": rng.normal(size=sizes.sum())}, sizes)
    results = []
    for min_batch_size in (1, 10, 1000):
        monkeypatch.setattr(learners, "LEAST_SIDE_BY_SIDE", min_batch_size)
        learner_state = np.zeros((len(sizes), learner.num_slots))
        output = learner.run(learner_state, logs) | {"end": learner_state}
        results.append({name: column.tolist() for name, column in output.items()})
    assert results[0] == results[1] == results[2]


def load_prior_q_tables(data_dir) -> dict[int, dict]:
    priors = defaultdict(dict)
    for agent_id, state, action, q in to_tuples(read_arrow_table(data_dir, "q_priors")):
        priors[agent_id][state, action] = q
    return priors


def expected_resume(data_dir):
    priors = load_prior_q_tables(data_dir)
    logs = load_transitions_by_agent(data_dir)
    for agent_id in {*priors, *logs}:
        agent = Agent(logs.get(agent_id, ()), start=priors[agent_id])
        for pair, q in agent.q.items():
            status = (
                "inserted"
                if pair not in priors[agent_id]
                else "updated" if pair in agent.rewards else "unchanged"
            )
            yield agent_id, *pair, q, status


def test_sliced_replay_starts_from_priors_and_preserves_them_across_arrow_batches(
    spark, awkward_dir
):
    with override_limits(spark, updates_per_task=150), configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert_rows_equal(
            agents.rl_q_resume(spark, awkward_dir),
            expected_resume(awkward_dir),
            tolerance=1e-11,
        )


def test_resume_processes_appended_steps_exactly_once(spark, small_dir, tmp_path):
    observations = read_arrow_table(small_dir, "agent_observations").sort_by("seq")
    priors = read_arrow_table(small_dir, "q_priors")
    data_dir = write_tables(
        tmp_path / "in", q_priors=priors, agent_observations=observations[:900]
    )
    out_dir = str(tmp_path / "out")
    assert_rows_equal(
        agents.rl_q_resume(spark, data_dir, out_dir), expected_resume(data_dir)
    )
    add_file(data_dir, "agent_observations", observations[900:])
    for _ in range(2):
        assert_rows_equal(
            agents.rl_q_resume(spark, data_dir, out_dir), expected_resume(small_dir)
        )


def test_resume_quarantines_late_arriving_step_once(spark, tmp_path):
    steps = [
        (1, seq, 0, seq, 0, 1.0, datetime.datetime(2024, 1, 1)) for seq in range(4)
    ]
    data_dir = write_tables(tmp_path / "in", q_priors=[], agent_observations=steps[::2])
    out_dir = f"{tmp_path}/out"
    agents.rl_q_resume(spark, data_dir, out_dir)
    add_file(data_dir, "agent_observations", [*steps, steps[1]])
    for _ in range(2):
        assert_rows_equal(
            agents.rl_q_resume(spark, data_dir, out_dir),
            [(1, state, 0, 0.2, "inserted") for state in (0, 2)],
        )
        assert_rows_equal(Store(spark, out_dir).read(LATE_STEPS), [steps[1]])


@pytest.mark.parametrize(
    ("sweeps", "rows_per_task"), [(99, 10_000), (2, 2)], ids=["in one task", "by joins"]
)
def test_planning_from_store_does_not_require_log(
    spark, small_dir, tmp_path, sweeps, rows_per_task
):
    priors = load_prior_q_tables(small_dir)
    logs = load_transitions_by_agent(small_dir)
    expected = []
    for agent_id in {*priors, *logs}:
        agent = Agent(logs.get(agent_id, ()))
        agent.q = priors[agent_id]
        agent.sweep(sweeps)
        expected += [
            (agent_id, *pair, q, agent.best_action(pair[0]))
            for pair, q in agent.q.items()
        ]
    assert_rows_equal(
        agents.rl_plan_from_store(spark, small_dir, str(tmp_path), sweeps=sweeps),
        expected,
    )
    with override_limits(spark, rows_per_task=rows_per_task):
        assert_rows_equal(
            agents.plan_stored_agents(spark, f"{tmp_path}/store", sweeps=sweeps),
            expected,
        )


def test_policy_values_satisfy_per_agent_bellman_equations(spark, data_dir):
    outcomes = defaultdict(list)
    for _, pair, reward, next_state in load_pooled_transitions(data_dir):
        outcomes[pair].append((reward, next_state))
    rows = to_tuples(agents.rl_policy_evaluation(spark, data_dir))
    expected = []
    state_values = {row[:2]: row[-1] for row in rows}
    for agent_id, q_table in load_prior_q_tables(data_dir).items():
        for state, action in enumerate(
            map(Agent(start=q_table).best_action, range(100), [0] * 100)
        ):
            returns = [
                reward + 0.9 * state_values[agent_id, next_state]
                for reward, next_state in outcomes[state, action]
            ]
            expected.append(
                (
                    agent_id,
                    state,
                    action,
                    len(returns),
                    statistics.fmean(returns or [0]),
                )
            )
    assert_rows_equal(rows, expected)


def test_learn_and_plan(spark, data_dir):
    expected = []
    for agent_id, transitions in load_transitions_by_agent(data_dir).items():
        agent = Agent(transitions)
        agent.sweep(99)
        expected += [
            (agent_id, state, agent.best_action(state), agent.value(state))
            for state in {s for s, _ in agent.q}
        ]
    assert_rows_equal(agents.rl_learn_and_plan(spark, data_dir), expected)


def test_planning_on_pooled_transitions(spark, data_dir):
    agent = Agent(load_pooled_transitions(data_dir))
    agent.q = {}
    agent.sweep(99)
    assert_rows_equal(
        agents.rl_plan(spark, data_dir),
        [(*p, agent.likely(p), agent.rewards[p], q) for p, q in agent.q.items()],
    )


def test_converged_values_satisfy_bellman_equation(spark, data_dir):
    rows = to_tuples(agents.rl_plan_converged(spark, data_dir))
    converged_agent = Agent(start={(state, action): q for state, action, q, _ in rows})
    targets_by_pair = defaultdict(list)
    for _, pair, reward, next_state in load_pooled_transitions(data_dir):
        targets_by_pair[pair].append(reward + 0.9 * converged_agent.value(next_state))
    expected = [
        (*pair, statistics.fmean(targets), converged_agent.best_action(pair[0], 1e-6))
        for pair, targets in targets_by_pair.items()
    ]
    assert_rows_equal(rows, expected, tolerance=1e-11)


def expected_dyna(spark, data_dir):
    """Yield reference Dyna-Q rows, planning on the current model after each step with the job's random draws."""
    transitions_df = log.transitions(read_table(spark, data_dir, "agent_observations"))
    seeds = transitions_df.select(
        "agent_id", "seq", F.xxhash64(F.lit(1), "agent_id", "seq")
    ).toArrow()
    draws = dict(
        zip(
            to_tuples(seeds.select([0, 1])),
            learners.random_draws(seeds[2].to_numpy(), 99),
        )
    )
    for agent_id, transitions in load_transitions_by_agent(data_dir).items():
        agent = Agent()
        for seq, *transition in transitions:
            agent.learn(*transition)
            visited_pairs = sorted(agent.rewards)
            for pair in (
                visited_pairs[draw % len(visited_pairs)]
                for draw in draws[agent_id, seq]
            ):
                agent.q[pair] = agent.updated(
                    pair, agent.rewards[pair], agent.likely(pair)
                )
        yield from agent.cells(agent_id)


@pytest.mark.parametrize(
    "updates_per_task", [10**6, 100 * 100], ids=["whole", "in slices"]
)
def test_dyna(spark, awkward_dir, updates_per_task):
    with override_limits(spark, updates_per_task=updates_per_task):
        assert_rows_equal(
            agents.rl_dyna_replay(spark, awkward_dir), expected_dyna(spark, awkward_dir)
        )


def test_dyna_without_planning_matches_q_replay(spark, small_dir):
    assert_rows_equal(
        agents.rl_dyna_replay(spark, small_dir, planning_updates=0),
        agents.rl_q_replay(spark, small_dir),
    )


def test_dyna_propagates_delayed_reward_to_initial_state(spark):
    chain_transitions = [
        (1, seq, seq % 5, 0, float(seq % 5 == 4), seq % 5 + 1) for seq in range(10)
    ]
    schema = "agent_id bigint, seq bigint, state_no int, action_no int, reward double, next_state int"
    transitions_df = spark.createDataFrame(chain_transitions, schema)
    assert replay.learn_q_tables(transitions_df).where("state_no = 0").first().q == 0
    assert (
        replay.learn_dyna_q_tables(transitions_df).where("state_no = 0").first().q > 0.1
    )


@pytest.mark.parametrize(
    "settings", [{"num_states": 0}, {"num_actions": 0}, {"alpha": 1.5}, {"gamma": -0.1}]
)
def test_rejects_invalid_learning_config(settings):
    with pytest.raises(ValueError):
        LearningConfig(**settings)


def test_scalar_fallback_for_long_logs_matches_vectorized_planning(monkeypatch):
    rng = np.random.default_rng(2)
    planner = learners.Planner(SMALL_ENV_RULES, 2)
    sizes = rng.integers(0, 40, 70)
    ranges = {"action_no": 2, "next_state": 3, "likely_state": 3, "seq": 100}
    steps = {name: rng.integers(0, end, sizes.sum()) for name, end in ranges.items()}
    steps |= {
        "state_no": rng.integers(-1, 3, sizes.sum()),
        "reward": rng.normal(size=sizes.sum()),
    }
    results = []
    for min_batch_size in (1, 10, 1000):
        monkeypatch.setattr(learners, "_LEAST_SWEPT_TOGETHER", min_batch_size)
        planner_state = np.zeros((len(sizes), planner.num_slots))
        output = planner.run(planner_state, learners.Logs(steps, sizes)) | {
            "end": planner_state
        }
        results.append({name: column.tolist() for name, column in output.items()})
    assert results[0] == results[1] == results[2]
