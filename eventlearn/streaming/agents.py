"""Streaming jobs for online learning and action recommendation from agent observations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.agents import incremental, log, policy
from eventlearn.operators.agents.incremental import (
    ACTIONS,
    LATE_STEPS,
    MODEL,
    PLANNED_ACTIONS,
    PROGRESS,
    Q_VALUES,
    Increment,
)
from eventlearn.operators.agents.rules import CELL_KEYS, LearningConfig
from eventlearn.plans.agents import rl_greedy_policy
from eventlearn.sources.folders import Scratch
from eventlearn.sources.store import Commit, Store, Table
from eventlearn.sources.tables import stream_table
from eventlearn.streaming.runner import TriggerConfig, run_stream

RECOMMENDATIONS = Table(
    "recommendations",
    "agent_id bigint, seq bigint, received_on date, best_action int, followed boolean",
)


def _run_step_stream(
    store: Store,
    data_dir: str,
    pace: TriggerConfig,
    rules: LearningConfig,
    apply_batch: Callable[[DataFrame, Commit], None],
) -> None:
    observations_df = stream_table(
        store.spark, data_dir, "agent_observations", pace.files_per_batch
    )
    run_stream(observations_df.where(log.is_step(rules)), store, apply_batch, pace)


def rl_q_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """For each incoming step, update the agent's Q-table and emit its greedy action and state value.

    Each agent's rows must arrive in ``seq`` order across micro-batches; order within a micro-batch
    does not matter. Updates use the logged action, not the emitted one.
    """
    store = Store(spark, out_dir, [PROGRESS, Q_VALUES, ACTIONS])

    def learn_and_recommend(steps_df: DataFrame, commit: Commit) -> None:
        Increment(store, commit, steps_df, rules).learn_and_advise()

    _run_step_stream(store, data_dir, pace, rules, learn_and_recommend)
    return store.read(ACTIONS).select("agent_id", "seq", "best_action", "state_value")


def rl_plan_and_act_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    sweeps: int = 1,
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """For each incoming step, update the agent's Q-table and model, run planning sweeps, then emit its action.

    After each transition, ``sweeps`` passes over all observed state-action pairs propagate its reward.
    Each agent's rows must arrive in ``seq`` order across micro-batches.
    """
    store = Store(spark, out_dir, [PROGRESS, Q_VALUES, MODEL, PLANNED_ACTIONS])

    def plan_and_recommend(steps_df: DataFrame, commit: Commit) -> None:
        Increment(store, commit, steps_df, rules).plan_and_advise(sweeps)

    _run_step_stream(store, data_dir, pace, rules, plan_and_recommend)
    return store.read(PLANNED_ACTIONS)


def rl_q_stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Learn Q-tables from steps arriving in ``received_at`` order, and quarantine late steps.

    A step is late if one with a higher ``seq`` has already been received from the same agent.
    """
    store = Store(spark, out_dir, [PROGRESS, Q_VALUES, LATE_STEPS])

    def update_q_values(steps_df: DataFrame, commit: Commit) -> None:
        Increment(
            store,
            commit,
            incremental.quarantine_late_steps(store, commit, steps_df),
            rules,
        ).learn()

    _run_step_stream(store, data_dir, pace, rules, update_q_values)
    return store.read(Q_VALUES)


def rl_model_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Incrementally update each agent's most frequent next state and expected reward per state-action pair.

    Each agent's rows must arrive in ``seq`` order across micro-batches.
    """
    store = Store(spark, out_dir, [PROGRESS, MODEL])

    def update_model(steps_df: DataFrame, commit: Commit) -> None:
        Increment(store, commit, steps_df, rules).update_model()

    _run_step_stream(store, data_dir, pace, rules, update_model)
    return store.read(MODEL).drop("counts")


def rl_policy_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rules: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Append one recommendation per distinct observation, using the stored Q-tables.

    Redelivered rows are deduplicated against the stored recommendations, so the stream itself is stateless.
    Returns the number of recommendations made and followed per day and recommended action.
    """
    store = Store(spark, out_dir, [RECOMMENDATIONS])
    scratch = Scratch(spark)
    policies_df = scratch.save(rl_greedy_policy(spark, data_dir, rules))

    def append_recommendations(batch_df: DataFrame, commit: Commit) -> None:
        new_steps_df = incremental.find_new_steps(store, RECOMMENDATIONS, batch_df)
        commit.append(
            RECOMMENDATIONS,
            policy.recommend_actions(new_steps_df, policies_df, sample_from=batch_df),
        )

    observations_df = stream_table(
        spark, data_dir, "agent_observations", pace.files_per_batch
    )
    valid_df = observations_df.where(log.has_valid_state(rules)).selectExpr(
        *CELL_KEYS, "seq", "date(received_at) AS received_on"
    )
    run_stream(valid_df, store, append_recommendations, pace)
    scratch.release(policies_df)
    return (
        store.read(RECOMMENDATIONS)
        .groupBy("received_on", "best_action")
        .agg(
            F.count("*").alias("n_recommended"),
            F.count_if("followed").alias("n_followed"),
        )
    )
