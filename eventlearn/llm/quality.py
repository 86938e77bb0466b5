"""A quality classifier: a linear SVM on n-gram indicators scaled by their naive Bayes log-count ratios (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012), and trained as in Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.fitting import fit_sigmoid, sample_examples, sigmoid
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tasks import map_blocks
from eventlearn.llm.words import GOLDEN_GAMMA, mix64, split_words
from eventlearn.operators.sharing import share

_FEATURE_BITS = 20
_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 200, 0.05

# Word shape lookup by byte: letters map to their case, digits to a single value, and symbols to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def ngram_indicators(texts: Ragged) -> Ragged:
    """Extract each text's distinct hashed features: word unigrams and bigrams, and word shape 1-, 2- and 4-grams.

    A shape encodes a word's first and last byte classes and whether it repeats the previous word. Shapes generalize
    across languages.
    """
    words = split_words(texts)
    is_repeat = words.hashes.values == words.hashes.previous(0).values
    first = _BYTE_SHAPES[texts.values[words.firsts]]
    last = _BYTE_SHAPES[texts.values[words.lasts]]
    shapes = words.hashes.like(mix64(first << 16 | last << 8 | is_repeat))
    columns = []
    for tokens, ngram_sizes in ((words.hashes, (1, 2)), (shapes, (1, 2, 4))):
        ngram_hashes = np.zeros_like(tokens.values)
        for n in range(1, max(ngram_sizes) + 1):
            ngram_hashes = (ngram_hashes + tokens.values) * GOLDEN_GAMMA
            tokens = tokens.previous(0)
            if n in ngram_sizes:
                columns.append((ngram_hashes >> 64 - _FEATURE_BITS).astype(np.int32))
    return Ragged(
        np.column_stack(columns).ravel(), words.hashes.offsets * len(columns)
    ).distinct()


@dataclass(frozen=True)
class QualityModel:
    """Linear model over a text's L2-normalized feature ``ratios``. Scores are sigmoid-calibrated margins."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, features: Ragged) -> np.ndarray:
        ratios = self.ratios.take(features.values)
        norms = np.sqrt(features.like(ratios * ratios).sums())
        dot_products = features.like(ratios * self.weights.take(features.values)).sums()
        return dot_products / np.maximum(norms, 1e-12) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = ngram_indicators(Ragged.of_texts(texts))
        return np.where(
            features.sizes > 0,
            sigmoid(self.slope * self.margins(features) + self.offset),
            0.0,
        )


def fit_svm(
    features: Sequence[np.ndarray],
    is_positive: np.ndarray,
    train_rows: np.ndarray,
    cost: float,
) -> QualityModel:
    """Fit an SVM on ``train_rows``, minimizing ``(||weights||^2 + bias^2) / 2 + cost * sum(hinge loss)``."""
    counts = np.ones((2, 1 << _FEATURE_BITS), np.float32)
    for row in train_rows:
        counts[int(is_positive[row]), features[row]] += 1
    # Ignore features that occur in fewer than two examples, since they do not generalize.
    is_frequent = counts.sum(0) >= 4
    freqs = counts / np.maximum(counts[:, is_frequent].sum(1, keepdims=True), 1)
    ratios = np.where(is_frequent, np.log(freqs[1] / freqs[0]), np.float32(0))

    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = np.zeros(len(features))
    rng = np.random.default_rng(1)
    active_rows = train_rows
    for _ in range(_MAX_EPOCHS):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            feature_idx = features[row].astype(np.intp)
            sign = 1.0 if is_positive[row] else -1.0
            vector = ratios[feature_idx]
            norm = float(vector @ vector) ** 0.5
            gradient = (
                sign * (float(weights[feature_idx] @ vector) / (norm or 1) + bias) - 1
            )
            step = (
                min(max(duals[row] - gradient / (1 + (norm > 0)), 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[feature_idx] += vector * np.float32(step * sign / (norm or 1))
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient < _TOLERANCE and len(active_rows) == len(train_rows):
            break
        # Shrinking heuristic: skip examples whose dual variable stays at a bound until the others converge.
        active_rows = (
            train_rows if max_gradient < _TOLERANCE else np.array(updated_rows)
        )
    return QualityModel(ratios, weights, float(bias))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text (1 = good, 0 = bad).

    Ids are used only as the join key and for sampling. Other label values and null ids are ignored, and a document
    with both labels counts toward both classes. The sigmoid is calibrated on cross-validated margins. If either class
    is missing, the model predicts a constant: the smoothed positive rate, or 0.5 if there are no examples.
    """
    valid_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(id_col, label_col)
        .toDF("id", "label")
        .distinct()
    )
    sample = sample_examples(
        docs.select(id_col, text_col).toDF("id", "text").join(valid_labels, "id"),
        max_rows,
        max_bytes,
    )
    indicators = map_blocks(
        "text",
        lambda texts: ngram_indicators(Ragged.of_texts(texts)).to_lists(),
        "array<int>",
    )
    sample = sample.select("label", "turn", indicators.alias("features")).toArrow()
    is_positive = sample["label"].to_numpy() == 1
    rows = np.argsort(sample["turn"].to_numpy())
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(1 << _FEATURE_BITS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )

    batches = [Ragged.of_lists(batch) for batch in sample["features"].chunks]
    features = [batch[row] for batch in batches for row in range(len(batch))]
    margins = np.zeros(len(rows))
    for fold in (slice(start, None, _FOLDS) for start in range(_FOLDS)):
        model = fit_svm(features, is_positive, np.delete(rows, fold), cost)
        for row in rows[fold]:
            (margins[row],) = model.margins(
                Ragged(features[row], np.array([0, len(features[row])]))
            )
    slope, offset = fit_sigmoid(margins[rows], is_positive[rows], np.ones(len(rows)))
    model = fit_svm(features, is_positive, rows, cost)
    # Very small folds can produce a non-positive slope. Skip calibration in that case to preserve the ranking.
    return replace(model, slope=slope, offset=offset) if slope > 0 else model


def quality_score(
    spark: SparkSession, text: Column | str, model: QualityModel
) -> Column:
    """Return the probability that the full text would be labelled good. Null, empty and blank texts score 0."""
    shared_model = share(spark, model)
    return map_blocks(
        text, lambda texts: pa.array(shared_model.value.scores(texts)), "double"
    )
