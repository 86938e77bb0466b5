"""Estimate an environment model (next-state probabilities and rewards) from transitions.

``keys`` is ``AGENT_KEYS`` for one model per agent, or ``POOLED_KEYS`` for a single model across all
agents. Pooled transitions are ordered by ``seq``, then by agent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.operators.agents.rules import (
    CELL_KEYS,
    STATE_ACTION_KEYS,
    LearningConfig,
)
from eventlearn.operators.ordered import (
    running_count,
    running_max,
    with_running_aggregates,
)
from eventlearn.operators.skew import skew_aware_join

# Additive smoothing pseudocount for every possible next state.
PRIOR_COUNT = 1e-9


def successors(
    transitions: DataFrame,
    keys: Sequence[str],
    config: LearningConfig = LearningConfig(),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per observed state-action pair and ``next_state``, with its count ``n`` and smoothed ``prob``.

    ``prob_last_seen`` is that probability as of the last transition to the state. It matches the
    estimate of a learner that updates only the successor it has just observed.

    The exponential moving average of a pair's rewards weights a reward with j later transitions by
    alpha * (1 - alpha)^j. It can therefore be computed as a sum, to which each row contributes ``reward_share``.
    """
    pair_keys = [*keys, *STATE_ACTION_KEYS]
    order_by = [name for name in ("seq", "agent_id") if name not in keys]
    ranked = with_running_aggregates(
        transitions,
        pair_keys,
        order_by,
        {"j": running_count().backwards()},
        sample_from=sample_from,
    )
    edges = ranked.groupBy(*pair_keys, "next_state").agg(
        F.expr("count(*) AS n"),
        F.expr("min(j) AS n_since"),
        F.expr("sum(reward) AS reward_sum"),
        F.expr(
            f"sum({config.alpha}D * pow({1 - config.alpha}D, j) * reward) AS reward_share"
        ),
    )

    def build_smoothed_prob(visits: str) -> str:
        return f"(n + {PRIOR_COUNT}) / ({visits} + {config.num_states} * {PRIOR_COUNT})"

    return edges.withColumn(
        "visits", F.sum("n").over(Window.partitionBy(*pair_keys))
    ).selectExpr(
        "* EXCEPT (n_since, visits)",
        f"{build_smoothed_prob('visits')} AS prob",
        f"{build_smoothed_prob('visits - n_since')} AS prob_last_seen",
    )


def summarize_transitions(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``successors`` output into each pair's rewards and most likely next state, breaking ties by lowest state."""
    return edges.groupBy(*keys, *STATE_ACTION_KEYS).agg(
        F.expr("sum(n) AS n"),
        F.expr("max_by(next_state, struct(n, -next_state)) AS next_state"),
        F.expr(
            "max_by(next_state, struct(prob_last_seen, -next_state)) AS next_state_last_seen"
        ),
        F.expr("sum(reward_share) AS expected_reward"),
        F.expr("sum(reward_sum) / sum(n) AS mean_reward"),
    )


def transition_frequencies(transitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the order-independent model statistics: ``n``, the unsmoothed ``prob`` and the pair's mean ``reward``."""
    pair_window = Window.partitionBy(*keys, *STATE_ACTION_KEYS)
    edges = transitions.groupBy(*keys, *STATE_ACTION_KEYS, "next_state").agg(
        F.expr("count(*) AS n"), F.expr("sum(reward) AS reward")
    )
    visits = F.sum("n").over(pair_window)
    return edges.withColumns(
        {
            "prob": F.col("n") / visits,
            "reward": F.sum("reward").over(pair_window) / visits,
        }
    )


def with_likely_state(
    transitions: DataFrame, prior_model: DataFrame | None = None
) -> DataFrame:
    """Add ``likely_state``: the agent's most frequent next state for the pair, up to and including each transition.

    Counts only increase, so the mode at any point follows from the running maximum of the counts so far.
    Counting resumes from the ``counts`` in ``prior_model``, whose ``next_state`` is the previous mode.
    """
    with_counts = with_running_aggregates(
        transitions, [*CELL_KEYS, "next_state"], ["seq"], {"seen": running_count()}
    )
    candidate = "struct(seen, -next_state AS negated)"
    if prior_model is not None:
        prior_mode_expr = (
            "struct(counts[next_state] - 1 AS seen, -next_state AS negated) AS held"
        )
        prior_counts = prior_model.selectExpr(*CELL_KEYS, "counts", prior_mode_expr)
        with_counts = skew_aware_join(
            with_counts, prior_counts, CELL_KEYS, "left", sample_from=transitions
        )
        with_counts = with_counts.withColumn(
            "seen", F.expr("seen + zeroifnull(counts[next_state])")
        ).drop("counts")
        candidate = f"greatest(held, {candidate})"
    with_mode = with_running_aggregates(
        with_counts,
        CELL_KEYS,
        ["seq"],
        {"leader": running_max(F.expr(candidate))},
        sample_from=transitions,
    )
    return with_mode.selectExpr(
        *transitions.columns, f"-greatest(leader, {candidate}).negated AS likely_state"
    )
