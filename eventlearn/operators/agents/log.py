"""Derive steps and transitions from the raw observation log.

A step is a deduplicated observation with a valid state and action. Two consecutive steps of an agent
form a transition if they share an episode and the second has a finite reward. Invalid rows are
filtered out first, so neither they nor gaps in ``seq`` break an episode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.values import is_finite
from eventlearn.operators.agents.rules import AGENT_KEYS, LearningConfig
from eventlearn.operators.ordered import (
    Running,
    with_running_aggregates,
    running_count,
    running_max,
    running_min,
)

TRANSITION_COLUMNS = [
    "agent_id",
    "seq",
    "episode",
    "state_no",
    "action_no",
    "reward",
    "next_state",
]


def has_valid_state(config: LearningConfig) -> Column:
    return F.expr(
        f"state_no IS NOT NULL AND state_no BETWEEN 0 AND {config.num_states - 1}"
    )


def is_step(config: LearningConfig) -> Column:
    return has_valid_state(config) & F.expr(
        f"action_no IS NOT NULL AND action_no BETWEEN 0 AND {config.num_actions - 1}"
    )


def _previous_step(condition: Column | None = None) -> Running:
    step = F.expr("struct(seq, episode, state_no, action_no)")
    return running_max(step if condition is None else F.when(condition, step))


def _ends_transition() -> Column:
    return F.expr("previous.episode = episode") & is_finite("reward")


def link_steps(steps: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Deduplicate steps and link each to its predecessor, moving its own state to ``next_state``.

    ``state_no`` and ``action_no`` are taken from the previous step, or are null if the two steps do
    not form a transition. Other columns are preserved.
    """
    linked = with_running_aggregates(
        steps,
        AGENT_KEYS,
        ["seq"],
        {"previous": _previous_step()},
        distinct=True,
        sample_from=sample_from,
    )
    previous = F.when(_ends_transition(), F.col("previous"))
    transition_exprs = {
        "state_no": previous["state_no"],
        "action_no": previous["action_no"],
        "next_state": F.col("state_no"),
    }
    return linked.withColumns(transition_exprs).drop("previous")


def transitions(
    observations: DataFrame, config: LearningConfig = LearningConfig()
) -> DataFrame:
    """Return one row per transition, with the ``seq`` and ``reward`` of the step that ends it."""
    linked = link_steps(observations.where(is_step(config)).drop("received_at"))
    return linked.where("state_no IS NOT NULL").select(TRANSITION_COLUMNS)


def mark_late(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and set ``is_late`` where a step with a higher ``seq`` was received earlier."""
    aggregates = {"overtaken_at": running_min("received_at").backwards()}
    annotated = with_running_aggregates(
        steps, AGENT_KEYS, ["seq"], aggregates, distinct=True
    )
    return annotated.selectExpr(
        *steps.columns, "coalesce(overtaken_at < received_at, false) AS is_late"
    )


def audit_observations(
    observations: DataFrame, config: LearningConfig = LearningConfig()
) -> DataFrame:
    """Count each agent's rows (split into duplicates, invalid rows and steps), transitions and late steps."""
    deduplicated = observations.groupBy(observations.columns).agg(
        F.expr("count(*) AS copies")
    )
    annotated = deduplicated.withColumn("is_step", is_step(config))
    aggregates = {
        "previous": _previous_step(F.col("is_step")),
        "overtaken_at": running_min(
            F.expr("IF(is_step, received_at, NULL)")
        ).backwards(),
    }
    annotated = with_running_aggregates(
        annotated, AGENT_KEYS, ["seq"], aggregates, sample_from=observations
    )
    return annotated.groupBy(*AGENT_KEYS).agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - 1) AS n_repeats"),
        F.expr("count_if(NOT is_step) AS n_invalid"),
        F.expr("count_if(is_step) AS n_steps"),
        F.count_if(F.col("is_step") & _ends_transition()).alias("n_transitions"),
        F.expr("count_if(is_step AND overtaken_at < received_at) AS n_late"),
    )


def compute_episode_returns(
    transitions_df: DataFrame, gamma: float, sample_from: DataFrame | None = None
) -> DataFrame:
    """Compute the total reward, discounted return and final state of each episode that has a transition."""
    episode_keys = [*AGENT_KEYS, "episode"]
    numbered = with_running_aggregates(
        transitions_df,
        episode_keys,
        ["seq"],
        {"k": running_count()},
        sample_from=sample_from,
    )
    return numbered.groupBy(*episode_keys).agg(
        F.expr("count(*) AS n_transitions"),
        F.expr("sum(reward) AS total_reward"),
        F.expr(f"sum(reward * pow({gamma}D, k)) AS discounted_return"),
        F.expr("max_by(next_state, seq) AS final_state"),
    )
