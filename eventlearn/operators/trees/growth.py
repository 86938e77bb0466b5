"""Tree hyperparameters and the node schema."""

from dataclasses import dataclass

NODE_KEYS = ["tree", "path"]
NODE_SCHEMA = (
    "tree string, path string, n bigint, mean_y double, feature int, threshold double"
)

# Correlations within this tolerance of the strongest are tied. Ties are broken by the lowest feature index.
TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class TreeParams:
    """Stopping criteria and split threshold precision.

    A node is a leaf if it has at most ``leaf_size`` rows, is at ``max_depth``, has a constant
    target, or has no candidate feature. A feature is a candidate if all its values in the node are
    finite and its median is below its maximum, i.e. at most half the rows equal the maximum.

    With ``approximate``, the threshold is a feature value whose rank is within 1% of the median's.
    """

    leaf_size: int = 10
    max_depth: int | None = None
    approximate: bool = False

    def __post_init__(self):
        if self.leaf_size < 1 or (self.max_depth or 0) < 0:
            raise ValueError(
                "leaf_size must be positive and max_depth cannot be negative"
            )

    def allows_split_at(self, depth: int) -> bool:
        return self.max_depth is None or depth < self.max_depth
