"""Learn action values, models and policies from the agents' observation log."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.agents import (
    evaluation,
    incremental,
    log,
    model,
    planning,
    policy,
    replay,
)
from eventlearn.operators.agents.incremental import (
    LATE_STEPS,
    MODEL,
    PROGRESS,
    Q_VALUES,
    SEEN_STEPS,
    Increment,
)
from eventlearn.operators.agents.rules import (
    AGENT_KEYS,
    CELL_KEYS,
    STATE_ACTION_KEYS,
    POOLED_KEYS,
    TIE_TOLERANCE,
    LearningConfig,
)
from eventlearn.sources.folders import JobOutput, Scratch, scratch_scope
from eventlearn.sources.store import Store, Table
from eventlearn.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_observations")


def _materialize_transitions(
    spark: SparkSession, data_dir: str, rules: LearningConfig
) -> DataFrame:
    """Materialize the transitions in scratch storage for jobs that read them more than once."""
    return Scratch(spark).save(
        log.transitions(_read_observations(spark, data_dir), rules)
    )


def _compute_successors(
    spark: SparkSession, data_dir: str, keys: Sequence[str], rules: LearningConfig
) -> DataFrame:
    observations = _read_observations(spark, data_dir)
    return model.successors(
        log.transitions(observations, rules), keys, rules, sample_from=observations
    )


def _init_store_from_priors(
    spark: SparkSession, data_dir: str, root: str | None, *tables: Table
) -> Store:
    """Open a store and, if it is new, initialize its Q tables from the priors."""
    store = Store(spark, root, [Q_VALUES, PROGRESS, SEEN_STEPS, LATE_STEPS, *tables])
    if store.version == 0:
        with store.commit() as commit:
            commit.upsert(
                Q_VALUES,
                read_table(spark, data_dir, "q_priors").withColumn("updates", F.lit(0)),
            )
    return store


@contextmanager
def _commit_new_steps(
    store: Store, data_dir: str, rules: LearningConfig
) -> Iterator[Increment]:
    """Yield an ``Increment`` of the unprocessed steps within a single commit."""
    with store.commit() as commit:
        steps = _read_observations(store.spark, data_dir).where(log.is_step(rules))
        yield Increment(
            store,
            commit,
            incremental.quarantine_missed_steps(store, commit, steps),
            rules,
        )


@scratch_scope()
def rl_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Build the ``transitions`` table from the log. Rows with an invalid state or action go to ``quarantine``."""
    out = JobOutput(spark, out_dir, overwrite)
    observations = _read_observations(spark, data_dir)
    out.save("quarantine", observations.where(~log.is_step(rules)))
    return out.save("transitions", log.transitions(observations, rules))


def rl_log_audit(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Count each agent's duplicate, invalid and late-arriving observations, which would distort learning."""
    return log.audit_observations(_read_observations(spark, data_dir), rules)


def rl_episode_returns(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Compute each episode's total reward and discounted return, to track whether agents improve."""
    observations = _read_observations(spark, data_dir)
    return log.compute_episode_returns(
        log.transitions(observations, rules), rules.gamma, sample_from=observations
    )


def rl_transition_counts(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Count transitions by state, action and next state, pooled across agents."""
    frequencies = model.transition_frequencies(
        log.transitions(_read_observations(spark, data_dir), rules), POOLED_KEYS
    )
    return frequencies.select(*STATE_ACTION_KEYS, "next_state", "n")


def rl_transition_probs(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Estimate smoothed transition probabilities, pooled across agents."""
    return _compute_successors(spark, data_dir, POOLED_KEYS, rules).select(
        *STATE_ACTION_KEYS, "next_state", "n", "prob", "prob_last_seen"
    )


def rl_reward_model(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Estimate each state-action pair's expected reward across agents, as a moving average initialized to 0."""
    state_action_stats = model.summarize_transitions(
        _compute_successors(spark, data_dir, POOLED_KEYS, rules), POOLED_KEYS
    )
    return state_action_stats.select(
        *STATE_ACTION_KEYS, "n", "expected_reward", "mean_reward"
    )


def rl_likely_successor(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Find each agent's most likely next state per visited state-action pair, by count and by last-seen probability."""
    state_action_stats = model.summarize_transitions(
        _compute_successors(spark, data_dir, AGENT_KEYS, rules), AGENT_KEYS
    )
    return state_action_stats.select(*CELL_KEYS, "next_state", "next_state_last_seen")


@scratch_scope()
def rl_q_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Learn each agent's Q table by replaying its transitions in order, and write the result to ``q_values``.

    Rows with an invalid state or action go to ``quarantine``.
    """
    out = JobOutput(spark, out_dir, overwrite)
    observations = _read_observations(spark, data_dir)
    out.save("quarantine", observations.where(~log.is_step(rules)))
    return out.save(
        "q_values",
        replay.learn_q_tables(
            log.transitions(observations, rules), rules, sample_from=observations
        ),
    )


def rl_q_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Resume Q-learning on the unprocessed steps, in a store initialized from the priors.

    ``status`` indicates whether learning has updated a prior, inserted a new Q value or left a prior unchanged.
    A step that arrives after a later step of the same agent was applied goes to the store's ``late_steps``.
    """
    store = _init_store_from_priors(spark, data_dir, out_dir)
    with _commit_new_steps(store, data_dir, rules) as increment:
        increment.learn()
    priors = read_table(spark, data_dir, "q_priors").selectExpr(
        *CELL_KEYS, "q AS prior"
    )
    q_values = store.read(Q_VALUES).join(priors, CELL_KEYS, "left")
    status_expr = "CASE WHEN prior IS NULL THEN 'inserted' WHEN updates > 0 THEN 'updated' ELSE 'unchanged' END"
    return q_values.selectExpr(*CELL_KEYS, "q", f"{status_expr} AS status")


def rl_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.1, 0.2, 0.5),
    gammas: Sequence[float] = (0.5, 0.9),
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Compare learning rates and discount factors by each agent's prediction error on its next transition."""
    observations = _read_observations(spark, data_dir)
    param_grid = sorted(set(product(alphas, gammas)))
    return replay.rate_sweep(
        log.transitions(observations, rules),
        param_grid,
        rules,
        sample_from=observations,
    )


def rl_dyna_replay(
    spark: SparkSession,
    data_dir: str,
    planning_updates: int = 99,
    seed: int = 1,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Replay each agent's log with Dyna-Q, which plans after every transition to propagate rewards faster.

    Returns each visited state-action pair's final ``q`` and its number of real ``updates``. Deterministic for a given seed.
    """
    return replay.learn_dyna_q_tables(
        _materialize_transitions(spark, data_dir, rules), rules, planning_updates, seed
    )


@scratch_scope()
def rl_learn_and_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    sweeps: int = 99,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Learn each agent's Q values and model from its log, run planning sweeps and derive the greedy policy.

    Writes ``transition_model``, ``reward_model``, ``q_values`` and ``policy``, and returns ``policy``.
    """
    out = JobOutput(spark, out_dir, overwrite)
    transitions = _materialize_transitions(spark, data_dir, rules)
    transition_model = out.save(
        "transition_model", model.successors(transitions, AGENT_KEYS, rules)
    )
    reward_model = out.save(
        "reward_model", model.summarize_transitions(transition_model, AGENT_KEYS)
    )
    learned_q = replay.learn_q_tables(transitions, rules).join(
        reward_model.select(*CELL_KEYS, "next_state", "expected_reward"), CELL_KEYS
    )
    planned_q = out.save(
        "q_values",
        planning.run_planning_sweeps(learned_q, AGENT_KEYS, rules, sweeps).select(
            *CELL_KEYS, "q", "updates"
        ),
    )
    return out.save(
        "policy", policy.greedy_policy(planned_q, AGENT_KEYS, rules, TIE_TOLERANCE)
    )


@scratch_scope()
def rl_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    sweeps: int = 99,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Run planning sweeps on the pooled model from a shared, zero-initialized Q table, and write ``q_values``."""
    state_action_stats = model.summarize_transitions(
        _compute_successors(spark, data_dir, POOLED_KEYS, rules), POOLED_KEYS
    )
    initial_q = state_action_stats.selectExpr(
        *STATE_ACTION_KEYS, "next_state", "expected_reward", "0D AS q"
    )
    return JobOutput(spark, out_dir, overwrite).save(
        "q_values", planning.run_planning_sweeps(initial_q, POOLED_KEYS, rules, sweeps)
    )


@scratch_scope()
def plan_stored_agents(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    sweeps: int = 99,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Run planning sweeps on stored models and Q tables, without reading the log, and write ``q_values`` and ``policy``.

    State-action pairs missing from an agent's model keep their value. Returns every Q value with its state's best action.
    """
    store = Store(spark, store_dir)
    out = JobOutput(spark, out_dir, overwrite)
    if store.version == 0:
        raise ValueError(f"{store_dir} holds no stored agents")
    state_action_stats = store.read(MODEL).select(
        *CELL_KEYS, "next_state", "expected_reward"
    )
    initial_q = (
        store.read(Q_VALUES)
        .drop("updates")
        .join(state_action_stats, CELL_KEYS, "full")
        .fillna({"q": 0.0})
    )
    planned_q = out.save(
        "q_values",
        planning.run_planning_sweeps(initial_q, AGENT_KEYS, rules, sweeps).select(
            *CELL_KEYS, "q"
        ),
    )
    greedy_policy = out.save(
        "policy", policy.greedy_policy(planned_q, AGENT_KEYS, rules, TIE_TOLERANCE)
    )
    return planned_q.join(greedy_policy.drop("state_value"), [*AGENT_KEYS, "state_no"])


def rl_plan_from_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    sweeps: int = 99,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Incrementally update each agent's model in ``store`` from the log, then run planning sweeps on its prior Q table.

    Use ``plan_stored_agents`` to run only the planning step.
    """
    out = JobOutput(spark, out_dir)
    store = _init_store_from_priors(spark, data_dir, out.path("store"), MODEL)
    with _commit_new_steps(store, data_dir, rules) as increment:
        increment.update_model()
    return plan_stored_agents(spark, store.root, out.root, overwrite, sweeps, rules)


def rl_policy_evaluation(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Estimate the discounted return of each agent's stored greedy policy from every state, using the pooled logs.

    ``n_transitions`` is the sample size behind the estimate of the first step.
    """
    frequencies = model.transition_frequencies(
        log.transitions(_read_observations(spark, data_dir), rules), POOLED_KEYS
    )
    return evaluation.policy_values(
        rl_greedy_policy(spark, data_dir, rules), frequencies, rules
    )


def rl_plan_converged(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1e-6,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Compute Q values by value iteration over the full transition distribution, pooled across agents.

    ``best_action`` is the lowest-numbered action, observed or not, within ``tolerance`` of the state's maximum Q value.
    """
    frequencies = model.transition_frequencies(
        log.transitions(_read_observations(spark, data_dir), rules), POOLED_KEYS
    )
    q_values = Scratch(spark).save(
        planning.run_value_iteration(frequencies, POOLED_KEYS, rules)
    )
    return q_values.join(
        policy.greedy_policy(q_values, POOLED_KEYS, rules, tolerance), "state_no"
    ).drop("state_value")


def rl_greedy_policy(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Derive each agent's greedy policy and state values from its stored Q table, breaking ties by lowest action number."""
    return policy.greedy_policy(
        read_table(spark, data_dir, "q_priors"), AGENT_KEYS, rules
    )


def rl_apply_policy(
    spark: SparkSession, data_dir: str, rules: LearningConfig = LearningConfig()
) -> DataFrame:
    """Recommend an action for each distinct observation with a valid state from the agent's stored Q table, without learning."""
    observations = (
        _read_observations(spark, data_dir)
        .where(log.has_valid_state(rules))
        .select(*CELL_KEYS, "seq")
    )
    recommendations = policy.recommend_actions(
        observations.distinct(),
        rl_greedy_policy(spark, data_dir, rules),
        sample_from=observations,
    )
    return recommendations.select("agent_id", "seq", "best_action", "followed")
