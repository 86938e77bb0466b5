"""Environment dimensions, learning hyperparameters and key columns for agents."""

from dataclasses import dataclass

# Grouping keys for a model or Q table: per agent, or pooled across all agents.
AGENT_KEYS = ["agent_id"]
POOLED_KEYS: list[str] = []

STATE_ACTION_KEYS = ["state_no", "action_no"]
CELL_KEYS = [*AGENT_KEYS, *STATE_ACTION_KEYS]

# Learned action values within this tolerance of the maximum are tied. Ties go to the lowest action number.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LearningConfig:
    """Q-learning settings. States and actions are zero-indexed; ``alpha`` is the learning rate and ``gamma`` the discount factor."""

    num_states: int = 100
    num_actions: int = 4
    alpha: float = 0.2
    gamma: float = 0.9

    def __post_init__(self):
        if self.num_states < 1 or self.num_actions < 1:
            raise ValueError("There must be at least one state and one action")
        if not (0 <= self.alpha <= 1 and 0 <= self.gamma <= 1):
            raise ValueError("alpha and gamma must lie between 0 and 1")

    @property
    def num_pairs(self) -> int:
        return self.num_states * self.num_actions
