"""Sequential Q-learning updates over log segments from many agents within one task.

Order matters only within an agent, so updates are vectorized across logs: one array operation applies
every log's first step, then every second step, and so on. When too few logs remain for vectorization
to be worthwhile, each finishes in a scalar loop with the same arithmetic.

A learner's entire state for an agent is one row of ``memory``: ``num_slots`` numbers initialized to zero.
A Q table uses one slot per state-action pair, at index ``state_no * num_actions + action_no``.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Protocol

import numpy as np

from eventlearn.operators.agents.rules import TIE_TOLERANCE, LearningConfig

Columns = dict[str, np.ndarray]

# Vectorization threshold: an array operation costs about as much as this many scalar updates.
LEAST_SIDE_BY_SIDE = 32

# Logs per sweep batch. The maximum keeps the tables in a core's cache; below the minimum, logs are swept individually.
_MOST_SWEPT_TOGETHER = 64
_LEAST_SWEPT_TOGETHER = 6

_MOVE = ("state_no", "action_no", "reward", "next_state")


@dataclass(frozen=True)
class Logs:
    """A batch of logs: their concatenated ``steps``, with each log's length in ``sizes``."""

    steps: Columns
    sizes: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes)

    def moves(self, rows: np.ndarray | slice) -> list[np.ndarray]:
        return [self.steps[name][rows] for name in _MOVE]

    def side_by_side(self, min_logs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active log indices and their row indices for each step that at least ``min_logs`` logs reach."""
        active = np.arange(len(self.sizes))
        starts = self.ends - self.sizes
        for step_idx in range(self._shared_steps(min_logs)):
            active = active[self.sizes[active] > step_idx]
            yield active, starts[active] + step_idx

    def tails(self, min_logs: int) -> Iterator[tuple[int, slice]]:
        """Yield the index and remaining rows of each log that ``side_by_side`` does not finish."""
        remaining = self.sizes - self._shared_steps(min_logs)
        return (
            (log, slice(self.ends[log] - remaining[log], self.ends[log]))
            for log in np.flatnonzero(remaining > 0)
        )

    def updates_per_pair(self, config: LearningConfig) -> np.ndarray:
        pairs = self.steps["state_no"] * config.num_actions + self.steps["action_no"]
        cells = (self.owners * config.num_pairs + pairs)[pairs >= 0]
        return np.bincount(cells, minlength=len(self.sizes) * config.num_pairs).reshape(
            -1, config.num_pairs
        )

    def _shared_steps(self, min_logs: int) -> int:
        return np.sort(self.sizes)[-min_logs] if len(self.sizes) >= min_logs else 0


class Learner(Protocol):
    inputs: tuple[str, ...]
    schema: str
    num_slots: int
    updates_per_step: int

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        """Update each log's row of ``memory`` in place and return output rows tagged with their ``log`` index."""

    def retention(self, logs: Logs) -> np.ndarray:
        """Estimate the fraction of each slot's initial value that remains after processing a log."""


def _q_update(config: LearningConfig, old_q, reward, max_next_q):
    return old_q + config.alpha * (reward + config.gamma * max_next_q - old_q)


def _select_greedy_actions(action_values: np.ndarray) -> Columns:
    state_values = action_values.max(axis=1)
    return {
        "best_action": (state_values[:, None] - action_values <= TIE_TOLERANCE).argmax(
            axis=1
        ),
        "state_value": state_values,
    }


@dataclass(frozen=True)
class QTableLearner:
    """Learns one Q table per ``(alpha, gamma)`` setting in ``rates`` and outputs the updated cells."""

    rules: LearningConfig
    rates: tuple[tuple[float, float], ...]

    inputs = _MOVE
    schema = "alpha double, gamma double, state_no int, action_no int, q double, updates bigint, abs_error double"

    @property
    def updates_per_step(self) -> int:
        return len(self.rates)

    @property
    def num_slots(self) -> int:
        return len(self.rates) * self.rules.num_pairs

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        q = memory.reshape(
            len(memory), self.rules.num_states, self.rules.num_actions, len(self.rates)
        )
        abs_errors, (alphas, gammas) = np.zeros_like(q), np.array(self.rates).T
        min_logs = max(LEAST_SIDE_BY_SIDE // len(self.rates), 1)
        for active, rows in logs.side_by_side(min_logs):
            state, action, reward, next_state = logs.moves(rows)
            td_error = (
                reward[:, None]
                + gammas * q[active, next_state].max(axis=1)
                - q[active, state, action]
            )
            q[active, state, action] += alphas * td_error
            abs_errors[active, state, action] += np.abs(td_error)
        for log, rows in logs.tails(min_logs):
            transitions = list(zip(*(column.tolist() for column in logs.moves(rows))))
            for setting, (alpha, gamma) in enumerate(self.rates):
                q_table = q[log, ..., setting].tolist()
                errors = abs_errors[log, ..., setting].tolist()
                for state, action, reward, next_state in transitions:
                    td_error = (
                        reward
                        + gamma * max(q_table[next_state])
                        - q_table[state][action]
                    )
                    q_table[state][action] += alpha * td_error
                    errors[state][action] += abs(td_error)
                q[log, ..., setting], abs_errors[log, ..., setting] = q_table, errors

        updates = np.broadcast_to(
            logs.updates_per_pair(self.rules).reshape(*q.shape[:3], 1), q.shape
        )
        cells = log, state, action, setting = np.nonzero(updates)
        key_columns = {
            "log": log,
            "alpha": alphas[setting],
            "gamma": gammas[setting],
            "state_no": state,
            "action_no": action,
        }
        return key_columns | {
            "q": q[cells],
            "updates": updates[cells],
            "abs_error": abs_errors[cells],
        }

    def retention(self, logs: Logs) -> np.ndarray:
        return (1 - np.array(self.rates)[:, 0]) ** logs.updates_per_pair(self.rules)[
            ..., None
        ]


@dataclass(frozen=True)
class GreedyActionLearner:
    """Outputs one row per step: the updated ``q``, if the step ends a transition, and the resulting greedy action.

    ``state_no`` and ``action_no`` are -1 for steps that do not end a transition.
    """

    rules: LearningConfig

    inputs = _MOVE
    schema = "seq bigint, state_no int, action_no int, q double, best_action int, state_value double"
    updates_per_step = 4

    @property
    def num_slots(self) -> int:
        return self.rules.num_pairs

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        q = memory.reshape(len(memory), self.rules.num_states, -1)
        updated_q = np.zeros(len(logs.owners))
        action_values = np.zeros((len(logs.owners), self.rules.num_actions))
        for active, rows in logs.side_by_side(LEAST_SIDE_BY_SIDE):
            state, action, reward, next_state = logs.moves(rows)
            old_q = q[active, state, action]
            new_q = np.where(
                state >= 0,
                _q_update(self.rules, old_q, reward, q[active, next_state].max(axis=1)),
                old_q,
            )
            q[active, state, action] = updated_q[rows] = new_q
            action_values[rows] = q[active, next_state]
        for log, rows in logs.tails(LEAST_SIDE_BY_SIDE):
            q_table = q[log].tolist()
            new_q = []
            tail_values = []
            for state, action, reward, next_state in zip(
                *(column.tolist() for column in logs.moves(rows))
            ):
                if state >= 0:
                    q_table[state][action] = _q_update(
                        self.rules,
                        q_table[state][action],
                        reward,
                        max(q_table[next_state]),
                    )
                new_q.append(q_table[state][action])
                tail_values.extend(q_table[next_state])
            q[log], updated_q[rows], action_values[rows] = (
                q_table,
                new_q,
                np.reshape(tail_values, (len(new_q), -1)),
            )
        key_columns = {
            name: logs.steps[name] for name in ("seq", "state_no", "action_no")
        }
        return (
            key_columns
            | {"log": logs.owners, "q": updated_q}
            | _select_greedy_actions(action_values)
        )

    def retention(self, logs: Logs) -> np.ndarray:
        return (1 - self.rules.alpha) ** logs.updates_per_pair(self.rules)


@dataclass(frozen=True)
class _ModelLearner:
    """Base class for model-based learners.

    Stores three tables: Q values, expected rewards, and each pair's most likely next state plus 1
    (0 if unseen). Each input step provides the ``likely_state`` of its pair as of that step.
    """

    rules: LearningConfig

    @property
    def num_slots(self) -> int:
        return 3 * self.rules.num_pairs

    def retention(self, logs: Logs) -> np.ndarray:
        updates = logs.updates_per_pair(self.rules)
        return np.hstack(
            [np.zeros(updates.shape), (1 - self.rules.alpha) ** updates, updates == 0]
        )

    def _tables(self, memory: np.ndarray) -> np.ndarray:
        return memory.reshape(len(memory), 3, self.rules.num_states, -1).swapaxes(0, 1)

    def _observe(
        self, memory: np.ndarray, logs: Logs, active: np.ndarray, rows: np.ndarray
    ) -> None:
        (q, expected_rewards, successors), (state, action, reward, next_state) = (
            self._tables(memory),
            logs.moves(rows),
        )
        cell = active, state, action
        q[cell] = _q_update(
            self.rules, q[cell], reward, q[active, next_state].max(axis=-1)
        )
        expected_rewards[cell] += self.rules.alpha * (reward - expected_rewards[cell])
        successors[cell] = logs.steps["likely_state"][rows] + 1

    def _seen(
        self, memory: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat ``memory`` indices of the ``active`` logs' Q values for observed pairs, and the count per log."""
        log, pair = np.nonzero(memory[active, 2 * self.rules.num_pairs :] > 0)
        return active[log] * self.num_slots + pair, np.bincount(
            log, minlength=len(active)
        )

    def _model_of(
        self, flat_memory: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's expected reward and the flat index of the first Q value of its most likely next state."""
        next_state = (
            flat_memory.take(cells + 2 * self.rules.num_pairs).astype(np.int64) - 1
        )
        next_offsets = (
            cells - cells % self.num_slots + next_state * self.rules.num_actions
        )
        return flat_memory.take(cells + self.rules.num_pairs), next_offsets


def random_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` deterministic pseudorandom 30-bit integers for each 64-bit seed.

    Uses the SplitMix64 generator (Steele, Lea and Flood, 2014).
    """
    bits = seeds.astype(np.uint64)[..., None] + np.arange(
        1, count + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits >> 34).view(np.int64)


@dataclass(frozen=True)
class Dyna(_ModelLearner):
    """Runs ``planning_updates`` simulated updates after each real one, on pairs sampled using the step's ``seed``."""

    planning_updates: int

    inputs = (*_MOVE, "likely_state", "seed")
    schema = "state_no int, action_no int, q double, updates bigint"

    @property
    def updates_per_step(self) -> int:
        return 1 + self.planning_updates

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        flat_memory = memory.ravel()
        actions = np.arange(self.rules.num_actions)[:, None]
        for active, rows in logs.side_by_side(LEAST_SIDE_BY_SIDE):
            self._observe(memory, logs, active, rows)
            seen_cells, n_seen = self._seen(memory, active)
            draws = random_draws(logs.steps["seed"][rows], self.planning_updates).T
            sampled_cells = seen_cells.take(np.cumsum(n_seen) - n_seen + draws % n_seen)
            for cells, reward, next_offsets in zip(
                sampled_cells, *self._model_of(flat_memory, sampled_cells)
            ):
                flat_memory[cells] = _q_update(
                    self.rules,
                    flat_memory.take(cells),
                    reward,
                    flat_memory.take(next_offsets + actions).max(axis=0),
                )
        for log, rows in logs.tails(LEAST_SIDE_BY_SIDE):
            self._finish(self._tables(memory)[:, log], logs, rows)

        q, _, successors = self._tables(memory)
        cells = log, state, action = np.nonzero(successors)
        updates = logs.updates_per_pair(self.rules).reshape(q.shape)
        return {
            "log": log,
            "state_no": state,
            "action_no": action,
            "q": q[cells],
            "updates": updates[cells],
        }

    def _finish(self, tables: np.ndarray, logs: Logs, rows: slice) -> None:
        alpha, gamma, (q, expected_rewards, successors) = (
            self.rules.alpha,
            self.rules.gamma,
            tables.tolist(),
        )

        def build_model_entry(state, action):
            return (
                q[state],
                action,
                expected_rewards[state][action],
                q[int(successors[state][action]) - 1],
            )

        seen_pairs = [tuple(pair) for pair in np.argwhere(tables[2]).tolist()]
        model_entries = [build_model_entry(*pair) for pair in seen_pairs]
        seeds = logs.steps["seed"][rows]
        draw_batches = (
            random_draws(seeds[start : start + 1000], self.planning_updates)
            for start in range(0, len(seeds), 1000)
        )
        steps = zip(
            *(logs.steps[name][rows].tolist() for name in (*_MOVE, "likely_state"))
        )
        for (state, action, reward, next_state, likely_state), draws in zip(
            steps, chain.from_iterable(draw_batches)
        ):
            q[state][action] = _q_update(
                self.rules, q[state][action], reward, max(q[next_state])
            )
            pair_idx = bisect_left(seen_pairs, (state, action))
            if not successors[state][action]:
                seen_pairs.insert(pair_idx, (state, action))
                model_entries.insert(pair_idx, None)
            expected_rewards[state][action] += alpha * (
                reward - expected_rewards[state][action]
            )
            successors[state][action] = likely_state + 1
            model_entries[pair_idx] = build_model_entry(state, action)
            for draw in (draws % len(seen_pairs)).tolist():
                q_row, sampled_action, sampled_reward, next_q_row = model_entries[draw]
                q_row[sampled_action] += alpha * (
                    sampled_reward + gamma * max(next_q_row) - q_row[sampled_action]
                )
        tables[:] = q, expected_rewards, successors


@dataclass(frozen=True)
class Planner(_ModelLearner):
    """Runs ``sweeps`` synchronous updates of all observed pairs after each real update, then selects the greedy action.

    Steps follow the same convention as in ``GreedyActionLearner``. Outputs the greedy action for every step, with
    ``pair`` set to -1, followed by the final ``q`` and the number of real ``updates`` for each observed pair.
    """

    sweeps: int

    inputs = (*_MOVE, "likely_state")
    schema = "seq bigint, best_action int, state_value double, pair int, q double, updates bigint"

    @property
    def updates_per_step(self) -> int:
        # A sweep over one log's tables costs about as much as 12 scalar updates.
        return GreedyActionLearner.updates_per_step + 12 * self.sweeps

    def run(self, memory: np.ndarray, logs: Logs) -> Columns:
        tables = self._tables(memory)
        action_values = np.zeros((len(logs.owners), self.rules.num_actions))
        longest_first = np.argsort(-logs.sizes)
        for start in range(0, len(longest_first), _MOST_SWEPT_TOGETHER):
            batch = longest_first[start : start + _MOST_SWEPT_TOGETHER]
            tables[:, batch] = self._plan(tables[:, batch], logs, batch, action_values)

        log, pair = np.divmod(
            self._seen(memory, np.flatnonzero(logs.sizes))[0], self.num_slots
        )
        greedy_actions = {
            "log": logs.owners,
            "seq": logs.steps["seq"],
        } | _select_greedy_actions(action_values)
        updates = logs.updates_per_pair(self.rules)
        cells = {
            "log": log,
            "pair": pair,
            "q": memory[log, pair],
            "updates": updates[log, pair],
        }
        return {
            name: np.concatenate(
                [
                    part.get(name, np.full(len(part["log"]), -1))
                    for part in (greedy_actions, cells)
                ]
            )
            for name in greedy_actions | cells
        }

    def _plan(
        self,
        tables: np.ndarray,
        logs: Logs,
        batch: np.ndarray,
        action_values: np.ndarray,
    ) -> np.ndarray:
        """Apply all steps of the logs in ``batch``, fill in their ``action_values`` and return the updated tables.

        ``batch`` must be sorted by descending log length. A sweep updates whole tables in place, so unseen
        pairs have a learning rate of 0 and point to a sentinel next-state value that stays 0.
        """
        config = self.rules
        sizes = logs.sizes[batch]
        ends = logs.ends[batch]
        q, expected_rewards, successors = np.ascontiguousarray(tables.swapaxes(2, 3))
        state_values = np.zeros((len(batch), 1 + config.num_states))
        offsets = state_values.shape[1] * np.arange(len(batch))
        next_indices = successors.astype(np.intp) + offsets[:, None, None]
        alphas = np.where(successors > 0, config.alpha, 0.0)
        sweep_arrays = (
            q,
            expected_rewards,
            next_indices,
            alphas,
            state_values[:, 1:],
            np.empty_like(q),
        )

        def apply_transition(cell, reward, max_next_q, likely_state):
            q[cell] = _q_update(config, q[cell], reward, max_next_q)
            expected_rewards[cell] += config.alpha * (reward - expected_rewards[cell])
            next_indices[cell], alphas[cell] = (
                offsets[cell[0]] + likely_state + 1,
                config.alpha,
            )

        def run_sweeps(
            q, expected_rewards, next_indices, alphas, discounted_values, delta
        ):
            for _ in range(self.sweeps):
                np.maximum.reduce(q, axis=-2, out=discounted_values)
                discounted_values *= config.gamma
                state_values.take(next_indices, out=delta, mode="clip")
                delta += expected_rewards
                delta -= q
                delta *= alphas
                q += delta

        n_vectorized = (
            sizes[_LEAST_SWEPT_TOGETHER - 1]
            if len(batch) >= _LEAST_SWEPT_TOGETHER
            else 0
        )
        for step_idx in range(n_vectorized):
            active = np.flatnonzero(sizes > step_idx)
            rows = (ends - sizes)[active] + step_idx
            is_transition = logs.steps["state_no"][rows] >= 0
            transition_logs, skipped_logs, transition_rows = (
                active[is_transition],
                active[~is_transition],
                rows[is_transition],
            )
            state, action, reward, next_state, likely_state = (
                logs.steps[name][transition_rows] for name in self.inputs
            )
            apply_transition(
                (transition_logs, action, state),
                reward,
                q[transition_logs, :, next_state].max(axis=1),
                likely_state,
            )
            saved_q = q[skipped_logs]
            run_sweeps(*(array[: len(active)] for array in sweep_arrays))
            q[skipped_logs] = saved_q
            action_values[rows] = q[active, :, logs.steps["next_state"][rows]]
        for log in np.flatnonzero(sizes > n_vectorized).tolist():
            log_arrays = [array[log] for array in sweep_arrays]
            q_by_state = list(q[log].T)
            rows = slice(ends[log] - sizes[log] + n_vectorized, ends[log])
            steps = zip(*(logs.steps[name][rows].tolist() for name in self.inputs))
            for row, (state, action, reward, next_state, likely_state) in enumerate(
                steps, rows.start
            ):
                if state >= 0:
                    apply_transition(
                        (log, action, state),
                        reward,
                        max(q_by_state[next_state].tolist()),
                        likely_state,
                    )
                    run_sweeps(*log_arrays)
                action_values[row] = q_by_state[next_state]
        return np.stack(
            [q, expected_rewards, next_indices - offsets[:, None, None]]
        ).swapaxes(2, 3)
