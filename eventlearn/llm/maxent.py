"""A hashed maximum-entropy model that predicts the next word's group, one block of texts at a time.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models" (2011). A two-level softmax predicts a class, then a group within that class.
Groups are lexicographic ranges, so any word maps to a group without a vocabulary lookup, and words in a group share
their script and stem. The most frequent words get dedicated groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from eventlearn.llm.ragged import Ragged
from eventlearn.llm.words import GOLDEN_GAMMA, split_words

# Number of classes, and number of groups per class.
WIDTH = 32
N_GROUPS = WIDTH * WIDTH

# The end-of-text token is encoded as a newline, which cannot occur in a word.
END_HASH = np.uint64(0)
END_PREFIX = np.uint64(ord("\n") << 56)

N_FEATURES = 4

# Inverse initial learning rate per feature. Word bigrams are the most likely to be unseen, so they get the lowest rate.
_DAMPING = np.array([[2], [4], [2], [2]])

_BATCH_TOKENS = 2048
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class Tokens:
    """Each text's words followed by an end-of-text token. A token is identified by its hash and 8-byte prefix."""

    hashes: Ragged
    prefixes: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Tokens":
        words = split_words(texts)
        return cls(
            words.hashes.ended(END_HASH),
            words.hashes.like(words.prefixes).ended(END_PREFIX).values,
        )


def group_bounds(prefixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute group boundaries that isolate the most frequent tokens and split the rest about evenly by frequency."""
    distinct, inverse = np.unique(prefixes, return_inverse=True)
    freqs = np.bincount(inverse, counts, len(distinct))
    top_idx = np.argsort(-freqs, kind="stable")[: N_GROUPS // 8]
    freqs[top_idx] = 0
    n_ranges = N_GROUPS - 2 * len(top_idx)
    is_range_start = (
        np.diff((np.cumsum(freqs) - freqs) * n_ranges // (freqs.sum() + 1), prepend=0)
        > 0
    )
    return np.unique(
        np.concatenate(
            [
                distinct[is_range_start],
                distinct[top_idx],
                distinct[top_idx] + np.uint64(1),
            ]
        )
    )


def assign_groups(bounds: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, prefixes, "right")


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model in which each feature hashes to a row of ``weights``, with one weight per outcome.

    ``seen`` counts training examples per row. The fixed ``biases`` have one row per class, plus a final row for
    predicting the class. With zero weights, the model predicts each group's relative frequency in the corpus.
    """

    bounds: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def untrained(
        cls, bounds: np.ndarray, group_freqs: np.ndarray, hash_bits: int
    ) -> "MaxEnt":
        freqs = group_freqs.reshape(WIDTH, WIDTH)
        freqs = np.vstack([freqs, freqs.sum(1)])
        biases = np.log(freqs / freqs.sum(1, keepdims=True)).astype(np.float32)
        n_rows = 2 * N_FEATURES << hash_bits
        return cls(
            bounds,
            biases,
            np.zeros((n_rows, WIDTH), np.float32),
            np.zeros(n_rows, np.int64),
        )

    def log_chances(self, tokens: Tokens, groups: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's group, given the preceding tokens in its text."""
        log_probs = np.zeros(len(groups))
        for batch, _, exp_logits, totals, target_idx in self._predictions(
            tokens, groups
        ):
            log_probs[batch] += np.log(exp_logits.take(target_idx) / totals)
        return log_probs

    def learn(self, tokens: Tokens) -> None:
        """Run mini-batch gradient descent on log loss in place. A row's learning rate decays with its example count."""
        # View weight pairs as complex numbers to halve the number of scatter-add updates.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.tile(np.arange(WIDTH // 2), _BATCH_TOKENS)
        for _, rows, errors, totals, target_idx in self._predictions(
            tokens, assign_groups(self.bounds, tokens.prefixes)
        ):
            errors.ravel()[target_idx] -= totals
            n_seen = self.seen.take(rows)
            np.add.at(self.seen, rows.ravel(), 1)
            # The last term prevents overshooting when a row occurs many times in one batch.
            rates = (
                -1
                / (_DAMPING + np.sqrt(n_seen) / 2 + (self.seen.take(rows) - n_seen) / 4)
            ).astype(np.float32)
            for row_offsets, rate in zip(rows * (WIDTH // 2), rates / totals):
                flat_idx = np.repeat(row_offsets, WIDTH // 2)
                flat_idx += columns[: len(flat_idx)]
                np.add.at(
                    weight_pairs,
                    flat_idx,
                    (errors * rate[:, None]).view(np.complex64).ravel(),
                )

    def _predictions(self, tokens: Tokens, groups: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, weight rows, exp(logits), their sums, flat target indices) per batch and softmax level."""
        features = _context_features(tokens, groups)
        ones = np.ones(WIDTH, np.float32)
        table_size = len(self.weights) // (2 * N_FEATURES)
        table_offsets = table_size * np.arange(2 * N_FEATURES).reshape(2, N_FEATURES, 1)
        for start in range(0, len(groups), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, members = np.divmod(groups[batch], WIDTH)
            for offsets, parents, targets in zip(
                table_offsets,
                (np.full_like(classes, WIDTH), classes),
                (classes, members),
            ):
                hashes = (
                    features[:, batch] * WIDTH + parents.view(np.uint64)
                ) * GOLDEN_GAMMA
                rows = offsets + (hashes >> 65 - table_size.bit_length()).view(np.int64)
                logits = self.biases.take(parents, 0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, 0)
                exp_logits = np.exp(
                    np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
                )
                yield batch, rows, exp_logits, exp_logits @ ones, WIDTH * np.arange(
                    len(targets)
                ) + targets


def _context_features(tokens: Tokens, groups: np.ndarray) -> np.ndarray:
    """Return each token's context features: the lag-1 group, the preceding word bigram, and the lag-2 and 3 groups."""
    lag1_groups = tokens.hashes.like(groups.view(np.uint64)).previous(N_GROUPS)
    lag2_groups = lag1_groups.previous(N_GROUPS)
    prev_word = tokens.hashes.previous(END_HASH)
    prev_bigram = prev_word.values * GOLDEN_GAMMA + prev_word.previous(END_HASH).values
    return np.stack(
        [
            lag1_groups.values,
            prev_bigram,
            lag2_groups.values,
            lag2_groups.previous(N_GROUPS).values,
        ]
    )
