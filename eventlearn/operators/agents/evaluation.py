"""Policy evaluation for each agent on the MDP estimated from the pooled log."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.agents.rules import (
    AGENT_KEYS,
    STATE_ACTION_KEYS,
    LearningConfig,
)

# Maximum number of entries in the broadcast transition matrices, and in the matrices a task solves at once.
_MAX_ENTRIES = 1 << 22


def policy_values(
    policies: DataFrame,
    transitions: DataFrame,
    config: LearningConfig = LearningConfig(),
) -> DataFrame:
    """Return the ``best_action``, its observed ``n_transitions`` and the ``policy_value`` for every agent and state.

    ``transitions`` holds the pooled transition frequencies. States missing from a policy default to action 0, and
    states whose action was never observed have value 0. Each agent's values are the exact solution of the linear
    Bellman equations, one per state.
    """
    n_states = config.num_states
    if config.gamma >= 1 or config.num_pairs * n_states > _MAX_ENTRIES:
        raise ValueError(
            f"Evaluation needs a discount below 1 and at most {_MAX_ENTRIES} possible transitions"
        )
    table = transitions.toArrow()
    state, action, next_state, n, prob, reward = (
        table[c].to_numpy()
        for c in (*STATE_ACTION_KEYS, "next_state", "n", "prob", "reward")
    )
    transition_probs = np.zeros((n_states, config.num_actions, n_states))
    rewards = np.zeros(transition_probs.shape[:2])
    counts = np.zeros(transition_probs.shape[:2], np.int64)
    transition_probs[state, action, next_state], rewards[state, action] = prob, reward
    np.add.at(counts, (state, action), n)
    broadcast_mdp = policies.sparkSession.sparkContext.broadcast(
        (transition_probs, rewards, counts)
    )

    def evaluate_policies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transition_probs, rewards, counts = broadcast_mdp.value
        for agents in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_MAX_ENTRIES // n_states**2)
        ):
            agent_idx, states = np.indices((len(agents), n_states), np.int32)
            actions, (policy_states, best_actions) = (
                np.zeros_like(states),
                agents["choices"].flatten().flatten(),
            )
            actions[agents["choices"].value_parent_indices(), policy_states] = (
                best_actions
            )
            system = np.eye(n_states) - config.gamma * transition_probs[states, actions]
            values = np.linalg.solve(system, rewards[states, actions, None])[..., 0]
            visits = counts[states, actions]
            columns = (
                agents["agent_id"].to_numpy()[agent_idx],
                states,
                actions,
                visits,
                np.where(visits > 0, values, 0.0),
            )
            yield pa.record_batch(
                [column.ravel() for column in columns],
                names=[field.split()[0] for field in fields],
            )

    fields = [
        "agent_id bigint",
        "state_no int",
        "best_action int",
        "n_transitions bigint",
        "policy_value double",
    ]
    by_agent = policies.groupBy(*AGENT_KEYS).agg(
        F.collect_list(F.struct("state_no", "best_action")).alias("choices")
    )
    return by_agent.mapInArrow(evaluate_policies, ", ".join(fields))
