"""Bayesian language identification from a text and its metadata.

    P(language | row)  is proportional to  P(text | language) * P(declared | language) * P(language | host)

Only the text model needs labels. The reliability of declared languages and the language priors of each suffix, domain
and host are estimated from the input rows by summing the text model's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.sizes import estimate_broadcast_size
from eventlearn.llm.columns import as_column, unique_column_name
from eventlearn.llm.fitting import sample_examples
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tasks import blocks, map_blocks
from eventlearn.llm.words import lower_ascii
from eventlearn.operators.sharing import share
from eventlearn.operators.skew import skew_aware_join
from eventlearn.sources.folders import Scratch

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

MAX_LANGUAGES = 256

_NGRAM_BITS = 17
_NGRAM_BYTES = 3

# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01

# Log-likelihood that every known language assigns to a text without letters; too low for other evidence to outweigh.
_MIN_LOG_PROB = -700.0

# Prior probability that a declared language is correct, before updating on the corpus.
_DECLARED_LANGUAGE_ACCURACY = 0.9


def letter_ngrams(texts: Ragged) -> Ragged:
    """Hash the byte trigram ending at each letter byte. All non-ASCII bytes are treated as letters."""
    lowered = lower_ascii(texts.values)
    is_letter = (lowered - ord("a") < 26) | (lowered >= 0x80)
    shifted = texts.like(lowered * is_letter)
    ngrams = shifted.values.astype(np.uint32)
    for _ in range(_NGRAM_BYTES - 1):
        shifted = shifted.previous(0)
        ngrams = ngrams << 8 | shifted.values
    # Knuth's multiplicative hash.
    return texts.like(ngrams * np.uint32(2654435761) >> 32 - _NGRAM_BITS).where(
        is_letter
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram log-likelihood ratios against a uniform baseline, which represents all unknown languages."""

    known: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def languages(self) -> tuple[str, ...]:
        return (*self.known, UNDETERMINED)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihoods over ``languages``, normalized to sum to 1."""
        ngrams = letter_ngrams(Ragged.of_texts(texts))
        ngram_ids = ngrams.values.astype(np.intp)
        scores = np.zeros((len(ngrams), len(self.languages)))
        for lang_idx, log_ratios in enumerate(self.log_ratios):
            # N-grams overlap, so divide to avoid counting each byte several times.
            text_scores = ngrams.like(log_ratios.take(ngram_ids)).sums() / _NGRAM_BYTES
            scores[:, lang_idx] = np.where(ngrams.sizes > 0, text_scores, _MIN_LOG_PROB)
        likelihoods = np.exp(scores - scores.max(1, keepdims=True))
        return likelihoods / likelihoods.sum(1, keepdims=True)


def fit_language_profiles(
    docs: DataFrame,
    *,
    max_rows: int = 10_000,
    max_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageProfiles:
    """Fit n-gram profiles on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Null, empty and ``UNDETERMINED`` labels are ignored. If no labels remain, every text is classified as undetermined.
    """
    examples = docs.select(id_col, label_col, text_col).toDF("id", "label", "text")
    sample = sample_examples(
        examples.where(~F.col("label").isin("", UNDETERMINED)), max_rows, max_bytes
    )
    languages = sorted(
        label for (label,) in sample.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx, language in enumerate(languages):
                for texts in blocks(
                    batch["text"].filter(pc.equal(batch["label"], language))
                ):
                    ngrams, n = np.unique(
                        letter_ngrams(Ragged.of_texts(texts)).values, return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "cell": ngrams.astype(np.int64) + (lang_idx << _NGRAM_BITS),
                            "n": n,
                        }
                    )

    flat_indices, n = (
        sample.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), 1 << _NGRAM_BITS), np.float32)
    counts.flat[flat_indices.to_numpy()] = n.to_numpy()
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return LanguageProfiles(
        tuple(languages),
        np.log((1 - _SMOOTHING) * frequencies * (1 << _NGRAM_BITS) + _SMOOTHING),
    )


def predict_language_probabilities(
    spark: SparkSession, text: Column | str, profiles: LanguageProfiles
) -> Column:
    """Predict probabilities over ``profiles.languages`` from the full text. Null or letterless text is undetermined."""
    shared_profiles = share(spark, profiles)

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = shared_profiles.value.chances(texts)
        return Ragged(
            probs.ravel(), probs.shape[1] * np.arange(len(probs) + 1)
        ).to_lists()

    return map_blocks(text, predict_batch, "array<double>")


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    text_probs: Column | str,
    *,
    declared: Column | str | None = None,
    host: Column | str | None = None,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Add the most likely ``language``, its posterior ``confidence``, and the text-only prediction ``text_language``.

    ``text_probs`` comes from ``predict_language_probabilities`` and is evaluated twice: for the priors and for the
    result. Priors are smoothed hierarchically (host towards domain, domain towards suffix, suffix towards the whole
    table), each with a pseudo-count of ``prior_strength`` rows. All of them exclude the row's own text (leave-one-out).

    A null declared language is ignored, and an unknown one is evidence for ``UNDETERMINED``. Null hosts are grouped as
    one host. A host without a dot, such as a source name, has an empty domain and suffix. Ties go to the first language.
    """
    languages = profiles.languages
    declared, host = (
        F.lit(None).cast("string") if col is None else as_column(col)
        for col in (declared, host)
    )
    probs_col, declared_idx_col, host_col, counts_col, posterior_col = (
        unique_column_name(df, prefix)
        for prefix in ("own", "said", "site", "counts", "fused")
    )
    declared_pos = F.coalesce(
        F.nullif(F.array_position(F.lit(list(languages)), declared), F.lit(0)),
        F.lit(len(languages)),
    )
    hostname = F.regexp_replace(F.coalesce(host, F.lit("")), r"^.*@|:\d*$", "")
    df = df.withColumns(
        {
            declared_idx_col: F.when(declared.isNotNull(), declared_pos - 1),
            host_col: hostname,
        }
    )
    with_probs = df.withColumn(probs_col, as_column(text_probs))

    scratch = Scratch(df.sparkSession)
    features = with_probs.select(host_col, declared_idx_col, probs_col).toDF(
        "host", "said", "n"
    )
    totals = scratch.save(_sum_arrays_by_key(features, len(languages), "host", "said"))
    host_counts = scratch.save(
        _host_counts(scratch, totals, len(languages)).toDF(host_col, counts_col)
    )
    counts_by_declared = dict(
        _sum_arrays_by_key(totals, len(languages), "said").collect()
    )
    zeros = [0.0] * len(languages)
    global_counts = F.lit(
        np.sum([zeros, *counts_by_declared.values()], axis=0).tolist()
    )
    declared_counts = F.lit(
        [counts_by_declared.get(i, zeros) for i in range(len(languages))]
    )[F.col(declared_idx_col)]

    def unnormalized_posterior(likelihood: Column, lang_idx: Column) -> Column:
        def leave_one_out(counts: Column) -> Column:
            return F.greatest(counts[lang_idx] - likelihood, F.lit(0.0))

        prior = F.lit(1 / len(languages))
        for counts in (
            global_counts,
            *(F.col(counts_col)[level] for level in ("suffix", "domain", "host")),
        ):
            prior = (leave_one_out(counts) + prior_strength * prior) / (
                _array_sum(counts) - 1 + prior_strength
            )
        declared_prior = F.when(
            lang_idx == F.col(declared_idx_col), _DECLARED_LANGUAGE_ACCURACY
        ).otherwise((1 - _DECLARED_LANGUAGE_ACCURACY) / len(languages))
        declared_likelihood = (
            leave_one_out(declared_counts) + prior_strength * declared_prior
        ) / (leave_one_out(global_counts) + prior_strength)
        return (
            likelihood
            * prior
            * F.when(F.isnull(declared_idx_col), 1.0).otherwise(declared_likelihood)
        )

    def argmax_language(scores_col: str) -> Column:
        return F.get(
            F.lit(list(languages)),
            (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int"),
        )

    joined = skew_aware_join(
        with_probs,
        host_counts,
        [host_col],
        table_rows=estimate_broadcast_size(host_counts),
        sample_from=df,
    )
    predictions = {
        "language": argmax_language(posterior_col),
        "confidence": F.array_max(posterior_col) / _array_sum(F.col(posterior_col)),
        "text_language": argmax_language(probs_col),
    }
    joined = joined.withColumn(
        posterior_col, F.transform(probs_col, unnormalized_posterior)
    )
    return joined.withColumns(predictions).drop(
        probs_col, declared_idx_col, host_col, counts_col, posterior_col
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sum_arrays_by_key(df: DataFrame, n_languages: int, *keys: str) -> DataFrame:
    """Sum the array column ``n`` element-wise within each group."""
    return df.groupBy(*keys).agg(
        F.array(*[F.sum(F.col("n")[i]) for i in range(n_languages)]).alias("n")
    )


def _host_counts(scratch: Scratch, totals: DataFrame, n_languages: int) -> DataFrame:
    """Return each host's expected row counts per language at the suffix, domain and host levels."""
    parent_patterns = {"suffix": r"\.([^.]*)$", "domain": r"(?:^|\.)([^.]*\.[^.]*)$"}
    parent_cols = {
        level: F.regexp_extract("host", pattern, 1)
        for level, pattern in parent_patterns.items()
    }
    joined = hosts = scratch.save(
        _sum_arrays_by_key(totals, n_languages, "host").withColumns(parent_cols)
    )
    for level in parent_patterns:
        joined = joined.join(
            scratch.save(
                _sum_arrays_by_key(hosts, n_languages, level).toDF(level, f"n_{level}")
            ),
            level,
        )
    return joined.selectExpr(
        "host", "struct(n_suffix AS suffix, n_domain AS domain, n AS host)"
    )
