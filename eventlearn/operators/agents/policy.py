"""Derive greedy policies from Q values and use them to recommend actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.agents.rules import AGENT_KEYS, LearningConfig
from eventlearn.operators.skew import skew_aware_join


def greedy_policy(
    q_values: DataFrame,
    keys: Sequence[str],
    config: LearningConfig = LearningConfig(),
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``state_value`` and ``best_action`` for each state that has a stored Q value.

    ``best_action`` is the lowest-numbered action whose value is within ``tolerance`` of ``state_value``.
    Missing Q values default to 0, so an untried action ranks above one with a negative value.
    """
    actions = range(config.num_actions)
    pivoted = q_values.groupBy(*keys, "state_no").agg(
        *[
            F.expr(f"coalesce(max(q) FILTER (WHERE action_no = {a}), 0D) AS q{a}")
            for a in actions
        ]
    )
    state_values = pivoted.selectExpr(
        "*", f"array_max(array({', '.join(f'q{a}' for a in actions)})) AS state_value"
    )
    when_clauses = " ".join(
        f"WHEN state_value - q{a} <= {tolerance}D THEN {a}" for a in actions
    )
    return state_values.selectExpr(
        *keys, "state_no", f"CASE {when_clauses} END AS best_action", "state_value"
    )


def recommend_actions(
    observations: DataFrame, policies: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add the agent's ``best_action`` for each row's state, and whether the logged action ``followed`` it.

    Unknown agents and states default to action 0 because all their Q values are 0.
    """
    join_keys = [*AGENT_KEYS, "state_no"]
    joined = skew_aware_join(
        observations,
        policies.select(*join_keys, "best_action"),
        join_keys,
        "left",
        sample_from=sample_from,
    )
    return joined.fillna({"best_action": 0}).withColumn(
        "followed", F.expr("action_no <=> best_action")
    )
