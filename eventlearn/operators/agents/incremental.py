"""Incremental learning from stored state, shared by batch runs and micro-batches.

Agent state is kept in the store's tables rather than in a streaming state store. A large backlog
for one agent can therefore be split like any long log, and other jobs can read the learned values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.agents import log, model, replay
from eventlearn.operators.agents.rules import AGENT_KEYS, CELL_KEYS, LearningConfig
from eventlearn.operators.skew import (
    count_if_large,
    skew_aware_join,
    repartition_if_large,
)
from eventlearn.sources.folders import Scratch
from eventlearn.sources.store import Commit, Store, Table
from eventlearn.sources.tables import SCHEMAS

_STEP_SCHEMA = SCHEMAS["agent_observations"]
_CELL_SCHEMA = "agent_id bigint, state_no int, action_no int"

# Each agent's last applied step: the high-water mark of its log and the start of its next transition.
PROGRESS = Table("progress", _STEP_SCHEMA, key=("agent_id",))
LATE_STEPS = Table("late_steps", _STEP_SCHEMA, key=("agent_id", "seq"))
SEEN_STEPS = Table("seen_steps", "agent_id bigint, seq bigint")
Q_VALUES = Table(
    "q_values", f"{_CELL_SCHEMA}, q double, updates bigint", key=tuple(CELL_KEYS)
)

# The greedy action after each step. Steps that end a transition also record the updated pair and its new Q value.
ACTIONS = Table(
    "actions",
    f"{_CELL_SCHEMA}, seq bigint, q double, best_action int, state_value double",
)
PLANNED_ACTIONS = Table(
    "actions", "agent_id bigint, seq bigint, best_action int, state_value double"
)
MODEL = Table(
    "model",
    f"{_CELL_SCHEMA}, n bigint, next_state int, expected_reward double, counts map<int, bigint>",
    key=tuple(CELL_KEYS),
)


class Increment:
    """The steps in one commit that are past each agent's high-water mark in ``PROGRESS``.

    Creating an instance advances the mark to the last new step. Steps at or before the stored mark
    were already applied and are skipped.
    """

    def __init__(
        self, store: Store, commit: Commit, steps: DataFrame, config: LearningConfig
    ):
        self._store = store
        self._commit = commit
        self._steps = steps
        self._rules = config
        self._near_agents = store.around(steps, "agent_id")
        progress = store.read(PROGRESS, self._near_agents)
        with_progress = skew_aware_join(
            steps, progress.selectExpr("agent_id", "seq AS applied"), AGENT_KEYS, "left"
        )
        new_steps = with_progress.where("applied IS NULL OR seq > applied").select(
            progress.columns
        )
        latest_steps = new_steps.groupBy(*AGENT_KEYS).agg(
            *[
                F.max_by(name, "seq").alias(name)
                for name in new_steps.drop(*AGENT_KEYS).columns
            ]
        )
        self._agents = commit.upsert(PROGRESS, latest_steps)

        combined_steps = new_steps.withColumn("is_new", F.lit(True)).unionByName(
            self._stored(PROGRESS), allowMissingColumns=True
        )
        self._linked = log.link_steps(
            combined_steps.drop("received_at"), sample_from=steps
        ).where("is_new")

    @property
    def _moves(self) -> DataFrame:
        return self._linked.where("state_no IS NOT NULL")

    def learn(self) -> None:
        """Apply the new transitions to ``Q_VALUES``."""
        stored_q = self._stored(Q_VALUES)
        self._upsert_cells(
            replay.learn_q_tables(self._moves, self._rules, stored_q, self._steps),
            stored_q,
        )

    def learn_and_advise(self) -> None:
        """Update ``Q_VALUES`` as ``learn`` does, and append the greedy action after each new step to ``ACTIONS``."""
        stored_q = self._stored(Q_VALUES)
        actions = self._commit.append(
            ACTIONS,
            replay.learn_greedy_actions(
                self._linked, self._rules, stored_q, self._steps
            ),
        )
        by_cell = repartition_if_large(
            actions.where("state_no IS NOT NULL"), CELL_KEYS, count_if_large(actions)
        ).groupBy(*CELL_KEYS)
        self._upsert_cells(
            by_cell.agg(F.expr("max_by(q, seq) AS q"), F.expr("count(*) AS updates")),
            stored_q,
        )

    def plan_and_advise(self, sweeps: int) -> None:
        """Learn and plan after every new transition, and append each step's greedy action to ``PLANNED_ACTIONS``."""
        self._linked, stored_q = Scratch(self._store.spark).save(
            self._linked
        ), self._stored(Q_VALUES)
        actions, updated_q = replay.plan_and_advise(
            self._linked, stored_q, self._stored(MODEL), self._rules, sweeps
        )
        self._commit.append(PLANNED_ACTIONS, actions)
        self._upsert_cells(updated_q, stored_q)
        self.update_model()

    def update_model(self) -> None:
        """Merge the new transitions into the successor counts and moving average rewards in ``MODEL``."""
        new_stats = (
            model.successors(self._moves, AGENT_KEYS, self._rules, self._steps)
            .groupBy(*CELL_KEYS)
            .agg(
                F.expr("sum(n) AS n_new"),
                F.expr("sum(reward_share) AS reward_new"),
                F.expr(
                    "map_from_entries(collect_list(struct(next_state, n))) AS counts_new"
                ),
            )
        )
        merged = new_stats.join(self._stored(MODEL), CELL_KEYS, "left").selectExpr(
            *CELL_KEYS,
            "zeroifnull(n) + n_new AS n",
            f"zeroifnull(expected_reward) * pow({1 - self._rules.alpha}D, n_new) + reward_new AS expected_reward",
            """coalesce(map_zip_with(counts, counts_new, (t, old, new) -> zeroifnull(old) + zeroifnull(new)),
                        counts_new) AS counts""",
        )
        most_frequent_state = "array_min(transform(map_entries(counts), e -> struct(-e.value AS rarity, e.key AS state))).state"
        self._commit.upsert(
            MODEL, merged.withColumn("next_state", F.expr(most_frequent_state))
        )

    def _stored(self, table: Table) -> DataFrame:
        """Read the rows of ``table`` for agents that have new steps."""
        return self._store.read(table, self._near_agents).join(
            self._agents, AGENT_KEYS, "left_semi"
        )

    def _upsert_cells(self, updated_q: DataFrame, stored_q: DataFrame) -> None:
        joined = updated_q.join(
            stored_q.selectExpr(*CELL_KEYS, "updates AS earlier"), CELL_KEYS, "left"
        )
        self._commit.upsert(
            Q_VALUES,
            joined.withColumn("updates", F.expr("updates + zeroifnull(earlier)")),
        )


def find_new_steps(store: Store, table: Table, steps: DataFrame) -> DataFrame:
    """Return the deduplicated steps whose agent and ``seq`` are not in ``table``.

    Only recent rows for the relevant agents are read from the store.
    """
    deduplicated = repartition_if_large(
        steps, [*AGENT_KEYS, "seq"], count_if_large(steps)
    ).distinct()
    if store.version == 0:
        return deduplicated
    recent_filter = store.around(steps, "agent_id") & (
        F.col("seq") >= F.lit(steps.agg(F.min("seq")).first()[0])
    )
    return deduplicated.join(
        store.read(table, recent_filter), [*AGENT_KEYS, "seq"], "left_anti"
    )


def quarantine_missed_steps(
    store: Store, commit: Commit, steps: DataFrame
) -> DataFrame:
    """Return the steps of a fully reloaded log that no earlier commit has seen.

    Steps at or below their agent's high-water mark are too late to learn from and are also upserted into ``LATE_STEPS``.
    """
    unseen_steps = Scratch(store.spark).save(find_new_steps(store, SEEN_STEPS, steps))
    commit.append(SEEN_STEPS, unseen_steps)
    progress = store.read(PROGRESS, store.around(unseen_steps, "agent_id")).selectExpr(
        "agent_id", "seq AS applied"
    )
    commit.upsert(
        LATE_STEPS,
        skew_aware_join(unseen_steps, progress, AGENT_KEYS).where("seq <= applied"),
    )
    return unseen_steps


def quarantine_late_steps(store: Store, commit: Commit, steps: DataFrame) -> DataFrame:
    """Upsert late-arriving steps into ``LATE_STEPS`` and return the rest.

    A step is late if it was received after a step of the same agent with a higher ``seq``. The
    agent's last applied step represents all earlier commits in this comparison.
    """
    flagged = log.mark_late(
        steps.unionByName(store.read(PROGRESS, store.around(steps, "agent_id")))
    )
    late_steps = commit.upsert(LATE_STEPS, flagged.where("is_late"))
    return skew_aware_join(steps, late_steps, LATE_STEPS.key, "left_anti")
