"""Replay each agent's log in order while bounding the number of steps per task.

Agents are independent. Spark groups and sorts their steps, and each task streams through them in
batches of agents. Very long logs are also split into slices that run in parallel, although each
slice depends on the previous slice's final Q table. The initial tables are found iteratively, as in
parallel-in-time solvers (Lions, Maday and Turinici, 2001): run the slices from an initial guess,
propagate each final table to the next slice, and rerun the slices whose initial table changed.
Iteration stops when every initial table exactly equals the previous slice's final table, so the
result matches a sequential replay. The influence of the initial values decays geometrically in
Q-learning, so long slices converge within a few passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlearn.operators.agents import model
from eventlearn.operators.agents.learners import (
    GreedyActionLearner,
    Columns,
    Dyna,
    Learner,
    Logs,
    Planner,
    QTableLearner,
)
from eventlearn.operators.agents.rules import (
    AGENT_KEYS,
    CELL_KEYS,
    STATE_ACTION_KEYS,
    LearningConfig,
)
from eventlearn.operators.ordered import SLICE, slice_hot_groups
from eventlearn.operators.skew import (
    count_if_large,
    estimate_key_counts,
    estimate_num_partitions,
    repartition_if_large,
)
from eventlearn.settings import UPDATES_PER_TASK, get_shuffle_partitions
from eventlearn.sources.folders import Scratch

_AGENT_SLICE = [*AGENT_KEYS, SLICE]

# Batch size limits within a task: the number of rows, and the total number of slots across agents.
_ROWS_AT_ONCE, _SLOTS_AT_ONCE = 250_000, 2_000_000


def _partition_and_sort(
    steps: DataFrame,
    initial_values: DataFrame | None,
    group_keys: Sequence[str],
    n_steps: int,
) -> DataFrame:
    """Colocate each group's rows in one partition, with initial values first and then steps sorted by ``seq``."""
    # Rows are small but expensive to process, so an explicit count prevents size-based partition coalescing.
    n_partitions = max(
        get_shuffle_partitions(steps.sparkSession),
        estimate_num_partitions(steps.sparkSession, n_steps),
    )
    rows = steps.repartition(n_partitions, *group_keys).withColumn("is_step", F.lit(1))
    if initial_values is not None:
        placeholders = [
            F.lit(0).alias(name) for name in rows.columns if name not in group_keys
        ]
        initial_rows = initial_values.repartition(n_partitions, *group_keys).select(
            *group_keys, "slot", "value", *placeholders
        )
        rows = rows.selectExpr("*", "0 AS slot", "0D AS value").unionByName(
            initial_rows
        )
    # The window guarantees that a group stays in one partition. Spark may drop a repartition that looks
    # redundant, and adaptive execution may then split the group, since mapInArrow requires no distribution.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("is_step", "seq")
    )
    return rows.withColumn("opens_group", row_number == 1).sortWithinPartitions(
        *group_keys, "is_step", "seq"
    )


def _rebatch_groups(
    batches: Iterator[pa.RecordBatch], max_groups: int
) -> Iterator[Columns]:
    """Rebatch sorted rows into bounded chunks, adding ``log`` as the zero-based group index within each chunk."""
    while True:
        buffered = []
        while (
            sum(map(len, buffered)) < _ROWS_AT_ONCE
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        if not buffered:
            return
        table = pa.Table.from_batches(buffered)
        columns = {name: table[name].to_numpy() for name in table.column_names}
        log_ids = np.cumsum(columns["opens_group"]) - columns["opens_group"][0]
        for first_id in range(0, log_ids[-1] + 1, max_groups):
            row_range = slice(
                *np.searchsorted(log_ids, [first_id, first_id + max_groups])
            )
            yield {name: values[row_range] for name, values in columns.items()} | {
                "log": log_ids[row_range] - first_id
            }


def _run_groups(
    steps: DataFrame,
    initial_values: DataFrame | None,
    group_keys: Sequence[str],
    learner: Learner,
    n_steps: int,
) -> DataFrame:
    """Run the learner over each group's steps in chunks, initializing its slots from ``initial_values``.

    Output rows also include the group keys and the group's ``last_seq`` in that chunk.
    """
    output_fields = StructType.fromDDL(f"last_seq bigint, {learner.schema}").fields
    schema = StructType(
        [*steps.select(*group_keys).schema, *output_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches):
        memory = None
        for chunk in _rebatch_groups(
            iter(batches), max(_SLOTS_AT_ONCE // learner.num_slots, 1)
        ):
            log_ids, is_step = chunk["log"], chunk["is_step"] == 1
            previous_memory = memory
            memory = np.zeros((log_ids[-1] + 1, learner.num_slots))
            if not chunk["opens_group"][0]:
                memory[0] = previous_memory[-1]
            if not is_step.all():
                memory[log_ids[~is_step], chunk["slot"][~is_step]] = chunk["value"][
                    ~is_step
                ]
            step_counts = np.bincount(log_ids[is_step], minlength=len(memory))
            columns = learner.run(
                memory,
                Logs(
                    {name: chunk[name][is_step] for name in ("seq", *learner.inputs)},
                    step_counts,
                ),
            )
            last_indices = (np.cumsum(np.bincount(log_ids)) - 1)[columns["log"]]
            columns |= {name: chunk[name][last_indices] for name in group_keys} | {
                "last_seq": chunk["seq"][last_indices]
            }
            output = pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
            yield output.filter(is_step[last_indices])

    return _partition_and_sort(steps, initial_values, group_keys, n_steps).mapInArrow(
        replay_partition, schema
    )


class _MemoryDeltaLearner:
    """Wraps a learner to output how each chunk changes its memory, discarding its regular output."""

    schema = "slot int, start double, end double, retention double"

    def __init__(self, learner: Learner):
        self._learner = learner
        self.inputs = learner.inputs
        self.num_slots = learner.num_slots

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        (log_ids, slots), initial_memory = np.indices(memory.shape), memory.copy()
        self._learner.run(memory, logs)
        arrays = {
            "log": log_ids,
            "slot": slots,
            "start": initial_memory,
            "end": memory,
            "retention": self._learner.retention(logs),
        }
        return {name: array.ravel() for name, array in arrays.items()}


def _propagate_slice_values(slot_rows: pa.Table) -> pa.Table:
    """Add ``value``, the updated initial value, for a subset of slots across one agent's slices.

    A slice whose initial value is unchanged propagates its final value as is. Otherwise the final value
    is adjusted by the retained fraction of the change, so a value crosses any number of slices that
    never update its slot in a single pass.
    """
    sorted_rows = slot_rows.sort_by([(SLICE, "ascending"), ("slot", "ascending")])
    shape = -1, len(sorted_rows["slot"].unique())
    starts, ends, retentions = (
        sorted_rows[name].to_numpy().reshape(shape)
        for name in ("start", "end", "retention")
    )
    new_starts = [starts[0]]
    for start, end, retention in zip(starts[:-1], ends, retentions):
        is_unchanged = (new_starts[-1] == start) | (
            np.isnan(new_starts[-1]) & np.isnan(start)
        )
        new_starts.append(
            np.where(
                is_unchanged,
                end,
                retention * new_starts[-1] + (end - retention * start),
            )
        )
    return sorted_rows.append_column("value", pa.array(np.ravel(new_starts)))


def _compute_slice_starts(
    sliced_steps: DataFrame,
    initial_values: DataFrame | None,
    learner: Learner,
    n_steps: int,
) -> DataFrame:
    """Compute each slice's initial memory by fixed-point iteration."""
    scratch = Scratch(sliced_steps.sparkSession)
    # Safe to broadcast: the number of slices is bounded by the number of split points.
    pending_slices = F.broadcast(sliced_steps.select(*_AGENT_SLICE).distinct())
    checkpoint = None
    estimated_starts = (
        None
        if initial_values is None
        else initial_values.join(pending_slices, AGENT_KEYS)
    )
    while True:
        chunk_results = _run_groups(
            sliced_steps.join(pending_slices, _AGENT_SLICE),
            estimated_starts,
            _AGENT_SLICE,
            _MemoryDeltaLearner(learner),
            n_steps,
        )
        slice_results = chunk_results.groupBy(*_AGENT_SLICE, "slot").agg(
            F.min_by("start", "last_seq").alias("start"),
            F.max_by("end", "last_seq").alias("end"),
            F.product("retention").alias("retention"),
        )
        if checkpoint is not None:
            slice_results = slice_results.unionByName(
                checkpoint.drop("value").join(pending_slices, _AGENT_SLICE, "left_anti")
            )
        schema = slice_results.withColumn("value", F.col("end")).schema.toNullable()
        propagated = slice_results.groupBy(
            *AGENT_KEYS, F.expr("slot DIV 8")
        ).applyInArrow(_propagate_slice_values, schema)
        previous_checkpoint = checkpoint
        checkpoint = scratch.save(propagated)
        scratch.release(previous_checkpoint)
        pending_slices = F.broadcast(
            checkpoint.where("value != start").select(*_AGENT_SLICE).distinct()
        )
        if pending_slices.isEmpty():
            return checkpoint
        estimated_starts = checkpoint.join(pending_slices, _AGENT_SLICE)


def replay(
    steps: DataFrame,
    learner: Learner,
    initial_values: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a learner over each agent's steps in ``seq`` order and return the output of every chunk.

    ``initial_values`` holds the initial ``value`` per agent and ``slot``. Missing slots default to 0.
    """
    steps = steps.select(*AGENT_KEYS, "seq", *learner.inputs)
    sample_from = steps if sample_from is None else sample_from
    steps_per_task = (
        UPDATES_PER_TASK.get(steps.sparkSession) // learner.updates_per_step or 1
    )
    key_counts = estimate_key_counts(sample_from, AGENT_KEYS, steps_per_task)
    hot_keys = key_counts.hot(
        steps.sparkSession, get_shuffle_partitions(steps.sparkSession)
    )
    if hot_keys is None:
        return _run_groups(
            steps, initial_values, AGENT_KEYS, learner, key_counts.n_rows
        )
    sliced_steps = slice_hot_groups(
        hot_keys.within(steps), hot_keys, ["seq"], steps_per_task, sample_from
    )
    slice_starts = _compute_slice_starts(
        sliced_steps, initial_values, learner, hot_keys.n_rows
    )
    hot_results = _run_groups(
        sliced_steps, slice_starts, _AGENT_SLICE, learner, hot_keys.n_rows
    )
    return _run_groups(
        hot_keys.outside(steps), initial_values, AGENT_KEYS, learner, key_counts.n_rows
    ).unionByName(hot_results.drop(SLICE))


def _as_slots(
    cells: DataFrame | None,
    config: LearningConfig,
    value_expr: str = "q",
    table_index: int = 0,
) -> DataFrame | None:
    if cells is None:
        return None
    slot_expr = f"{table_index * config.num_pairs} + state_no * {config.num_actions} + action_no"
    return cells.selectExpr(
        "agent_id", f"{slot_expr} AS slot", f"{value_expr} AS value"
    )


def _partition_by_cell(
    chunk_results: DataFrame,
    transitions: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Repartition large results by cell, sized by ``transitions`` since short logs have nearly one cell per transition."""
    return repartition_if_large(
        chunk_results,
        CELL_KEYS,
        count_if_large(transitions if sample_from is None else sample_from),
    )


def _get_latest_cells(chunk_results: DataFrame) -> DataFrame:
    return chunk_results.groupBy(*CELL_KEYS).agg(
        F.expr("max_by(q, last_seq) AS q"), F.expr("sum(updates) AS updates")
    )


def learn_q_tables(
    transitions: DataFrame,
    config: LearningConfig = LearningConfig(),
    initial_q: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return each agent's final ``q`` and number of ``updates`` for every visited state-action pair.

    Each transition moves its pair's value by alpha towards the reward plus gamma times the maximum
    value of the next state. Values are initialized from ``q`` in ``initial_q`` and default to 0.
    """
    learner = QTableLearner(config, ((config.alpha, config.gamma),))
    return _get_latest_cells(
        _partition_by_cell(
            replay(transitions, learner, _as_slots(initial_q, config), sample_from),
            transitions,
            sample_from,
        )
    )


def rate_sweep(
    transitions: DataFrame,
    rates: Sequence[tuple[float, float]],
    config: LearningConfig = LearningConfig(),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the mean absolute update error and maximum final Q value per agent, alpha and gamma.

    All hyperparameter settings share one shuffle of the transitions.
    """
    chunk_results = replay(
        transitions, QTableLearner(config, tuple(rates)), sample_from=sample_from
    )
    cells = (
        _partition_by_cell(chunk_results, transitions, sample_from)
        .groupBy(*CELL_KEYS, "alpha", "gamma")
        .agg(
            F.expr("max_by(q, last_seq) AS q"),
            F.expr("sum(updates) AS updates"),
            F.expr("sum(abs_error) AS abs_error"),
        )
    )
    return cells.groupBy(*AGENT_KEYS, "alpha", "gamma").agg(
        F.expr("sum(updates) AS updates"),
        F.expr("sum(abs_error) / sum(updates) AS mean_abs_error"),
        F.expr("max(q) AS max_q"),
    )


def learn_greedy_actions(
    linked_steps: DataFrame,
    config: LearningConfig = LearningConfig(),
    initial_q: DataFrame | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the ``best_action`` and ``state_value`` immediately after learning from each step.

    Steps that complete a transition also include the updated state-action pair and its new ``q``.
    """
    steps = linked_steps.fillna({"state_no": -1, "action_no": -1, "reward": 0.0})
    greedy_actions = replay(
        steps, GreedyActionLearner(config), _as_slots(initial_q, config), sample_from
    ).drop("last_seq")
    return greedy_actions.withColumns(
        {
            name: F.expr(f"IF(state_no < 0, NULL, {name})")
            for name in (*STATE_ACTION_KEYS, "q")
        }
    )


def plan_and_advise(
    linked_steps: DataFrame,
    q_values: DataFrame,
    pair_stats: DataFrame,
    config: LearningConfig = LearningConfig(),
    n_sweeps: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Like ``learn_greedy_actions``, but sweep the agent's full current model ``n_sweeps`` times after each transition.

    Agents are initialized from ``q_values`` and ``pair_stats``, which holds ``expected_reward``,
    ``next_state`` and successor ``counts``. Returns the greedy actions and the final cells of the agents' models.
    """
    transitions = model.with_likely_state(
        linked_steps.where("state_no IS NOT NULL"), pair_stats
    )
    steps = transitions.unionByName(
        linked_steps.where("state_no IS NULL"), allowMissingColumns=True
    )
    steps = steps.fillna(
        {"state_no": -1, "action_no": -1, "reward": 0.0, "likely_state": -1}
    )
    initial_values = _as_slots(q_values, config)
    for table_index, value_expr in enumerate(
        ("expected_reward", "double(next_state + 1)"), 1
    ):
        initial_values = initial_values.union(
            _as_slots(pair_stats, config, value_expr, table_index)
        )
    output = Scratch(steps.sparkSession).save(
        replay(steps, Planner(config, n_sweeps), initial_values, linked_steps)
    )
    state_action_exprs = (
        f"int(pair DIV {config.num_actions}) AS state_no",
        f"pair % {config.num_actions} AS action_no",
    )
    greedy_actions = output.where("pair < 0").select(
        *AGENT_KEYS, "seq", "best_action", "state_value"
    )
    cells = output.where("pair >= 0").selectExpr("*", *state_action_exprs)
    return greedy_actions, _get_latest_cells(
        repartition_if_large(cells, CELL_KEYS, count_if_large(cells))
    )


def learn_dyna_q_tables(
    transitions: DataFrame,
    config: LearningConfig = LearningConfig(),
    planning_updates: int = 99,
    seed: int = 1,
) -> DataFrame:
    """Like ``learn_q_tables``, but run planning updates on randomly sampled visited pairs after each transition.

    Planning uses the current model: the pair's moving average reward and most frequent next state.
    Sampling depends only on the seed, the agent and ``seq``, so task retries are deterministic.
    """
    seeded = model.with_likely_state(transitions).withColumn(
        "seed", F.xxhash64(F.lit(seed), "agent_id", "seq")
    )
    return _get_latest_cells(
        _partition_by_cell(
            replay(seeded, Dyna(config, planning_updates), sample_from=transitions),
            transitions,
        )
    )
