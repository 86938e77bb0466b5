"""Naive single-machine reference implementations used to verify the distributed learners."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def filter_valid_samples(samples: list[dict]) -> list[dict]:
    return [
        s
        for s in samples
        if finite(s["y"]) and s["features"] is not None and len(s["features"]) == 10
    ]


def best_feature(samples: list[dict]) -> int | None:
    """Return the splittable feature most correlated with the target, or None if there is none or the target is constant."""
    targets = [s["y"] for s in samples]
    abs_corr = {
        feature: abs(statistics.correlation(column, targets))
        for feature, column in enumerate(zip(*(s["features"] for s in samples)))
        if len(set(targets)) > 1
        and all(map(finite, column))
        and statistics.median(column) < max(column)
    }
    return min(
        (f for f in abs_corr if max(abs_corr.values()) - abs_corr[f] <= 1e-10),
        default=None,
    )


def tree(
    samples: list[dict], leaf_size: int = 10, max_depth: float = math.inf
) -> dict[str, tuple]:
    """Fit a regression tree and return (sample count, mean target, feature, threshold) keyed by node path."""
    nodes, stack = {}, [("", samples)]
    while stack:
        path, rows = stack.pop()
        feature = (
            best_feature(rows)
            if len(rows) > leaf_size and len(path) < max_depth
            else None
        )
        threshold = (
            None
            if feature is None
            else statistics.median(row["features"][feature] for row in rows)
        )
        nodes[path] = (
            len(rows),
            statistics.fmean(row["y"] for row in rows),
            feature,
            threshold,
        )
        if feature is not None:
            stack.append(
                (
                    path + "L",
                    [row for row in rows if row["features"][feature] <= threshold],
                )
            )
            stack.append(
                (
                    path + "R",
                    [row for row in rows if row["features"][feature] > threshold],
                )
            )
    return nodes


def to_preorder_rows(nodes: dict[str, tuple]) -> list[tuple]:
    rows = []
    for row_no, path in enumerate(sorted(nodes)):
        n, mean, feature, threshold = nodes[path]
        if feature is None:
            rows.append((path, row_no, n, None, mean, None, None))
        else:
            rows.append(
                (
                    path,
                    row_no,
                    n,
                    feature,
                    threshold,
                    1,
                    1 + sum(p.startswith(path + "L") for p in nodes),
                )
            )
    return rows


def predict(nodes: dict[str, tuple], features: list | None) -> float:
    path = ""
    while (feature := nodes[path][2]) is not None:
        value = features[feature] if features and feature < len(features) else None
        path += "L" if value is not None and value <= nodes[path][3] else "R"
    return nodes[path][1]


def steps(observations: list[dict]) -> dict[int, list[dict]]:
    """Return each agent's deduplicated valid observations, sorted by ``seq``."""
    deduplicated = {(o["agent_id"], o["seq"]): o for o in observations}
    by_agent = defaultdict(list)
    for key in sorted(deduplicated):
        if deduplicated[key]["state_no"] in range(100) and deduplicated[key][
            "action_no"
        ] in range(4):
            by_agent[key[0]].append(deduplicated[key])
    return by_agent


def moves(agent_steps: list[dict]) -> list[tuple]:
    """Return one agent's transitions as (seq, state-action pair, reward, next state) tuples."""
    return [
        (
            next_step["seq"],
            (step["state_no"], step["action_no"]),
            next_step["reward"],
            next_step["state_no"],
        )
        for step, next_step in zip(agent_steps, agent_steps[1:])
        if step["episode"] == next_step["episode"] and finite(next_step["reward"])
    ]


class Agent:
    """A Q-learning agent that stores its Q-table and transition model in dictionaries."""

    def __init__(self, transitions=(), alpha=0.2, gamma=0.9, start=None):
        self.alpha, self.gamma = alpha, gamma
        self.q = dict(start or {})
        self.rewards = {}
        self.successors = defaultdict(Counter)
        self.errors = []
        for _, *transition in transitions:
            self.learn(*transition)

    def value(self, state):
        return max(self.q.get((state, action), 0.0) for action in range(4))

    def best_action(self, state, tolerance=1e-9):
        return min(
            a
            for a in range(4)
            if self.value(state) - self.q.get((state, a), 0.0) <= tolerance
        )

    def updated(self, state_action, reward, next_state):
        return (1 - self.alpha) * self.q.get(state_action, 0.0) + self.alpha * (
            reward + self.gamma * self.value(next_state)
        )

    def learn(self, state_action, reward, next_state):
        self.errors.append(
            reward + self.gamma * self.value(next_state) - self.q.get(state_action, 0.0)
        )
        self.q[state_action] = self.updated(state_action, reward, next_state)
        self.rewards[state_action] = (1 - self.alpha) * self.rewards.get(
            state_action, 0.0
        ) + self.alpha * reward
        self.successors[state_action][next_state] += 1

    def likely(self, state_action):
        return min(
            self.successors[state_action],
            key=lambda state: (-self.successors[state_action][state], state),
        )

    def sweep(self, n_sweeps):
        for _ in range(n_sweeps):
            self.q |= {
                state_action: self.updated(
                    state_action, reward, self.likely(state_action)
                )
                for state_action, reward in self.rewards.items()
            }

    def cells(self, agent_id):
        return [
            (agent_id, *state_action, self.q[state_action], counts.total())
            for state_action, counts in self.successors.items()
        ]


def to_dense(
    examples: list[dict], n_features: int = 3190
) -> tuple[np.ndarray, np.ndarray]:
    """Convert examples with ``positions``, ``feature_values`` and ``label`` to a dense matrix and a label vector."""
    x = np.zeros((len(examples), n_features))
    for row, example in zip(x, examples):
        row[example["positions"]] = example["feature_values"]
    return x, np.array([example["label"] for example in examples])


def predict_proba(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the logistic model's positive-class probabilities. The first weight is the intercept."""
    return 1 / (1 + np.exp(-(weights[0] + x @ weights[1:])))


def logistic_objective(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    margin = weights[0] + x @ weights[1:]
    return (
        np.logaddexp(0, np.where(y == 1, -margin, margin)).sum()
        + weights[1:] @ weights[1:] / 2
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Return the exact minimizer of C times the logistic loss plus half the squared weights, using Newton's method."""
    # The minimizer lies in the span of the examples, which often has fewer dimensions than the feature space.
    basis = np.linalg.qr(x.T).Q
    design = np.column_stack([np.ones(len(x)), x @ basis])
    penalty = np.r_[0.0, np.ones(basis.shape[1])]
    weights = np.zeros(len(penalty))
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = c * design.T @ (p - y) + penalty * weights
        if np.abs(gradient).max() < 1e-8:
            return np.r_[weights[0], basis @ weights[1:]]
        weights -= np.linalg.solve(
            c * (design.T * p * (1 - p)) @ design + np.diag(penalty), gradient
        )
    raise ArithmeticError("Newton's method did not converge")


def fit_squared_hinge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the exact minimizer of the L2-regularized squared hinge loss, intercept first.

    Repeats ridge regression on the active set (the examples within the margin) until it stops changing.
    """
    design = np.column_stack([np.ones(len(x)), x])
    sign = 2.0 * y - 1
    penalty = np.diag(np.r_[0.0, np.ones(x.shape[1])])
    active = np.ones(len(x), bool)
    for _ in range(50):
        weights = np.linalg.solve(
            2 * design[active].T @ design[active] + penalty,
            2 * design[active].T @ sign[active],
        )
        if np.array_equal(active, active := sign * (design @ weights) < 1):
            return weights
    raise ArithmeticError("The set of examples within the margin did not settle")


def balanced_accuracy(labels, predictions) -> float:
    labels = np.array(labels)
    predictions = np.array(predictions)
    return (
        (predictions[labels == 1] == 1).mean() + (predictions[labels == 0] == 0).mean()
    ) / 2
