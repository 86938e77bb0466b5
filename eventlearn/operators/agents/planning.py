"""Improve action values by sweeping over a learned model instead of replaying experience."""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.agents import policy
from eventlearn.operators.agents.rules import STATE_ACTION_KEYS, LearningConfig
from eventlearn.operators.skew import skew_aware_join
from eventlearn.settings import ROWS_PER_TASK
from eventlearn.sources.folders import Scratch


def _sweep_in_task(edges: pa.Table, config: LearningConfig, sweeps: int) -> pa.Table:
    state, action, next_state, prob, reward = (
        edges[name].to_numpy()
        for name in (*STATE_ACTION_KEYS, "next_state", "prob", "reward")
    )
    pair_idx = state * config.num_actions + action
    q = np.zeros((config.num_actions, config.num_states))
    q_values = edges["q"].to_numpy()
    for _ in range(sweeps):
        q[action, state] = q_values
        expected_next_values = np.bincount(pair_idx, prob * q.max(axis=0)[next_state])[
            pair_idx
        ]
        q_values = np.where(
            prob > 0,
            q_values
            + config.alpha * (reward + config.gamma * expected_next_values - q_values),
            q_values,
        )
    return edges.set_column(edges.column_names.index("q"), "q", pa.array(q_values))


def _sweep_by_joins(
    edges: DataFrame, keys: Sequence[str], config: LearningConfig, sweeps: int
) -> DataFrame:
    scratch = Scratch(edges.sparkSession)
    pair_keys = [*keys, *STATE_ACTION_KEYS]
    q_values = edges.groupBy(*pair_keys).agg(
        F.expr("max(IF(prob > 0, reward, NULL)) AS reward"), F.expr("max(q) AS q")
    )
    for _ in range(sweeps):
        state_values = policy.greedy_policy(q_values, keys, config).selectExpr(
            *keys, "state_no AS next_state", "state_value"
        )
        joined = skew_aware_join(edges, state_values, [*keys, "next_state"], "left")
        expected_next_values = joined.groupBy(*pair_keys).agg(
            F.expr("sum(prob * coalesce(state_value, 0)) AS ahead")
        )
        update_expr = f"coalesce(q + {config.alpha}D * (reward + {config.gamma}D * ahead - q), q) AS q"
        previous_q = q_values
        q_values = scratch.save(
            q_values.join(expected_next_values, pair_keys).selectExpr(
                *pair_keys, "reward", update_expr
            )
        )
        scratch.release(previous_q)
    return (
        edges.drop("q").join(q_values.drop("reward"), pair_keys).select(edges.columns)
    )


def _sweep(
    edges: DataFrame,
    keys: Sequence[str],
    config: LearningConfig,
    sweeps: int,
    max_model_rows: int,
) -> DataFrame:
    """Apply ``sweeps`` synchronous updates to ``q`` for all pairs in ``edges`` that have a positive ``prob``.

    Each model is an aggregate of at most ``max_model_rows`` rows, regardless of log length. If the largest
    model fits in one task, all sweeps share a single shuffle. Otherwise each sweep is a distributed join.
    """
    rows_per_task = ROWS_PER_TASK.get(edges.sparkSession)
    if max_model_rows > rows_per_task:
        edges = Scratch(edges.sparkSession).save(edges)
        if not edges.groupBy(*keys).count().where(f"count > {rows_per_task}").isEmpty():
            return _sweep_by_joins(edges, keys, config, sweeps)
    return edges.groupBy(*keys).applyInArrow(
        lambda group: _sweep_in_task(group, config, sweeps), edges.schema.toNullable()
    )


def run_planning_sweeps(
    pairs: DataFrame,
    keys: Sequence[str],
    config: LearningConfig = LearningConfig(),
    sweeps: int = 99,
) -> DataFrame:
    """Run sweeps on a deterministic model in which each pair yields ``expected_reward`` and leads to ``next_state``.

    Returns ``pairs`` with the initial ``q`` replaced by the final value. Pairs without a
    ``next_state`` keep their value, and missing pairs default to 0.
    """
    edges = pairs.selectExpr(
        "*", "double(isnotnull(next_state)) AS prob", "expected_reward AS reward"
    )
    updated_edges = _sweep(
        edges.fillna({"next_state": 0}), keys, config, sweeps, config.num_pairs
    )
    return updated_edges.withColumn(
        "next_state", F.expr("IF(prob > 0, next_state, NULL)")
    ).select(pairs.columns)


def run_value_iteration(
    edges: DataFrame,
    keys: Sequence[str],
    config: LearningConfig = LearningConfig(),
    precision: float = 1e-15,
) -> DataFrame:
    """Compute each pair's fixed-point ``q`` from its full successor distribution ``prob`` and mean ``reward``.

    Value iteration reduces the error by a factor of gamma per sweep, so the number of sweeps needed
    to reach ``precision`` relative to the largest value is known in advance.
    """
    if config.gamma >= 1:
        raise ValueError("Action values converge only with a discount below 1")
    sweeps = math.ceil(math.log(precision, config.gamma)) if config.gamma else 1
    initial_edges = edges.selectExpr(
        *keys, *STATE_ACTION_KEYS, "next_state", "prob", "reward", "0D AS q"
    )
    updated_edges = _sweep(
        initial_edges,
        keys,
        replace(config, alpha=1.0),
        sweeps,
        config.num_pairs * config.num_states,
    )
    return updated_edges.groupBy(*keys, *STATE_ACTION_KEYS).agg(F.expr("max(q) AS q"))
