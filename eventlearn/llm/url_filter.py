"""Rule-based URL filtering, with a fallback to two character-level models trained on the rule-labeled URLs.

One variable-order Markov model is trained on the allowed URLs and another on the blocked URLs. A URL that matches no
rule is classified by its per-character log-likelihood ratio under the two models.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.columns import unique_column_name
from eventlearn.llm.fitting import fit_sigmoid, select_most_frequent
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tasks import blocks, map_blocks
from eventlearn.llm.web import url_host, url_path
from eventlearn.llm.words import lower_ascii
from eventlearn.operators.sharing import share
from eventlearn.sources.folders import Scratch

ALLOW, BLOCK = "allow", "block"

# An n-gram packs its symbol in the low bits and its context above. Bytes are offset by 1; _EDGE marks start and end.
_SYMBOL_BITS, _EDGE, _MAX_ORDER = 9, 257, 6

# Example categories, by verdict and by whether the example is held out for calibration.
_KINDS = ("allowed", "blocked", "allowed_back", "blocked_back")
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict}")


def character_ngrams(urls: pa.Array, order: int) -> Iterator[Ragged]:
    """Yield the packed n-grams ending at each URL byte and end marker, for context lengths 0 through ``order``."""
    text = Ragged.of_texts(urls)
    ngrams = context = text.like(lower_ascii(text.values).astype(np.int64) + 1).ended(
        _EDGE
    )
    yield ngrams
    for length in range(1, order + 1):
        context = context.previous(_EDGE)
        ngrams = ngrams.like(ngrams.values | context.values << _SYMBOL_BITS * length)
        yield ngrams


class MarkovPair:
    """Two character-level models with Witten-Bell smoothing, built from per-class ``counts`` of URL ``ngrams``.

    A prediction interpolates all contexts up to the longest one seen in the class, so the order varies by position.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        context_ids, contexts = pd.factorize(ngrams >> _SYMBOL_BITS)
        self._grams = pd.Index(ngrams)
        self._contexts = pd.Index(contexts)
        self._order = order
        # Each table ends with a row of zeros, because looking up an unknown key returns index -1.
        self._counts = np.vstack([counts, [0, 0]]).astype(np.float64)
        self._totals, self._types = np.zeros((2, len(contexts) + 1, 2))
        np.add.at(self._totals, context_ids, counts)
        np.add.at(self._types, context_ids, counts > 0)
        self._types = np.maximum(self._types, 1)

    def log_ratios(self, urls: pa.Array) -> pa.Array:
        """Return each URL's mean per-symbol log-likelihood ratio of the second class to the first."""
        probs = 1 / _EDGE
        for ngrams in character_ngrams(urls, self._order):
            context = self._contexts.get_indexer(ngrams.values >> _SYMBOL_BITS)
            counts = self._counts.take(self._grams.get_indexer(ngrams.values), 0)
            types = self._types.take(context, 0)
            probs = (counts + types * probs) / (self._totals.take(context, 0) + types)
        return pa.array(
            ngrams.like(np.log(probs[:, 1] / probs[:, 0])).sums() / ngrams.sizes
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    url_col: str = "url",
    order: int = 5,
    max_grams: int = 500_000,
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null), the predicted ``block_chance`` and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first listed. A URL that matches no rule is
    blocked if its probability exceeds ``block_above``. The models are trained on all URLs that match a rule and keep
    the ``max_grams`` most frequent n-grams. Probabilities are calibrated on a 20% holdout with balanced class weights.
    If the holdout does not contain both classes, every probability is 0.5, which the default threshold allows.

    A null URL is treated as empty. Without ``://``, the host and path are empty but the models still score the text.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be 0 to {_MAX_ORDER}, not {order}")
    tmp_url_col = unique_column_name(pages, "url")
    match_col = unique_column_name(pages, "match")
    labeled = pages.withColumns(
        {
            tmp_url_col: F.col(url_col),
            "host": url_host(url_col),
            "path": url_path(url_col),
        }
    )
    labeled = labeled.withColumn(match_col, _longest_matching_rule(rules))
    rule = F.col(match_col)["rule"]
    rule_verdict = F.col(match_col)["verdict"]
    examples = labeled.select(
        F.col(tmp_url_col).alias("url"), (rule_verdict == BLOCK).alias("blocked")
    )
    models, slope, intercept = _fit_calibrated_models(examples, order, max_grams)

    prob = 0.5 + 0.5 * F.tanh(
        (slope * _log_ratio(pages, tmp_url_col, models) + intercept) / 2
    )
    verdict = F.coalesce(
        rule_verdict,
        F.when(F.col("block_chance") > block_above, BLOCK).otherwise(ALLOW),
    )
    return (
        labeled.withColumns({"rule": rule, "block_chance": prob})
        .withColumn("verdict", verdict)
        .drop(tmp_url_col, match_col)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, matches = F.concat(F.lit("."), "host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(
            F.when(
                host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
                rule_struct,
            )
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _log_ratio(df: DataFrame, url_col: str, models: MarkovPair) -> Column:
    shared_models = share(df.sparkSession, models)
    return map_blocks(
        url_col, lambda urls: shared_models.value.log_ratios(urls), "double"
    )


def _fit_calibrated_models(
    examples: DataFrame, order: int, max_grams: int
) -> tuple[MarkovPair, float, float]:
    """Fit the models on all ``url, blocked`` examples and return them with the calibration slope and intercept."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in range(len(_KINDS)):
                for urls in blocks(
                    batch["url"].filter(batch["kind"].to_numpy() == kind)
                ):
                    ngrams = np.concatenate(
                        [ngrams.values for ngrams in character_ngrams(urls, order)]
                    )
                    ngrams, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"gram": ngrams, "kind": np.full(len(n), kind), "n": n}
                    )

    scratch = Scratch(examples.sparkSession)
    kind = F.col("blocked").cast("int") + F.when(
        F.pmod(F.xxhash64("url"), _HOLDOUT_MODULUS) == 0, 2
    ).otherwise(0)
    examples = scratch.save(examples.withColumn("kind", kind)).where("kind IS NOT NULL")
    counts = (
        examples.select("url", "kind")
        .mapInArrow(count_ngrams, "gram long, kind long, n long")
        .groupBy("gram")
    )
    sums_by_kind = [
        F.expr(f"sum(IF(kind = {kind}, n, 0)) AS {name}")
        for kind, name in enumerate(_KINDS)
    ]
    counts = scratch.save(counts.agg(*sums_by_kind))
    top_ngrams = select_most_frequent(counts, F.expr(" + ".join(_KINDS)), max_grams)
    ngrams = top_ngrams["gram"].to_numpy()
    n = np.column_stack([top_ngrams[name].to_numpy() for name in _KINDS])

    ratio = _log_ratio(examples, "url", MarkovPair(ngrams, n[:, :2], order))
    histogram = examples.where("kind >= 2").select(
        F.round(ratio, 2).alias("ratio"), "blocked"
    )
    histogram = (
        histogram.groupBy("ratio", "blocked")
        .count()
        .toPandas()
        .sort_values(["ratio", "blocked"])
    )
    scratch.release_all()
    slope, intercept = 0.0, 0.0
    if histogram["blocked"].nunique() == 2:
        class_sizes = histogram.groupby("blocked")["count"].transform("sum")
        weights = histogram["count"] / class_sizes * class_sizes.min()
        slope, intercept = fit_sigmoid(
            histogram["ratio"].to_numpy(),
            histogram["blocked"].to_numpy(),
            weights.to_numpy(),
        )
    return MarkovPair(ngrams, n[:, :2] + n[:, 2:], order), slope, intercept
