"""Build a tokenized training corpus: language and quality filters, near deduplication, source mixing, tokenization.

Each stage consumes the output of the previous stage. Models are trained on the labels in the data directory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.bpe import BpeCodec
from eventlearn.llm.jobs import MIN_QUALITY, MIX_CONFIG
from eventlearn.llm.language_id import (
    UNDETERMINED,
    fit_language_profiles,
    identify_languages,
    predict_language_probabilities,
)
from eventlearn.llm.mixing import mix_sources, word_count
from eventlearn.llm.near_dedup import find_near_duplicates
from eventlearn.llm.quality import fit_quality_model, quality_score
from eventlearn.llm.tables import read_table
from eventlearn.llm.vocabulary import Vocabulary
from eventlearn.session import get_session
from eventlearn.sources.folders import JobOutput, scratch_scope

# Columns passed between stages; all others are dropped.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_CONFIDENCE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a corpus language. Null texts and texts without letters are dropped.

    ``lang`` is treated as the declared language, which may be wrong or null, and ``source`` as the document's host.
    """
    profiles = fit_language_profiles(read_table(spark, sf_dir, "documents"))
    probabilities = predict_language_probabilities(spark, "text", profiles)
    scored = identify_languages(
        docs.select(COLUMNS), profiles, probabilities, declared="lang", host="source"
    )
    return scored.where(
        (F.col("language") != UNDETERMINED) & (F.col("confidence") >= MIN_CONFIDENCE)
    ).select(COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least ``MIN_QUALITY``. Null and blank texts are dropped."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.select(COLUMNS).where(
        quality_score(spark, "text", model) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster and all texts without words."""
    return find_near_duplicates(
        docs.select(COLUMNS), shingle_words=5, similarity=0.8
    ).survivors()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs.select(COLUMNS), MIX_CONFIG, word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether it round-trips. Null text is treated as empty."""
    encoded = docs.select(
        *COLUMNS, BpeCodec(docs, Vocabulary.load()).round_trip("text").alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS decodes_exactly",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``out_dir`` by stage name."""
    docs = read_table(spark, sf_dir, "documents")
    output = JobOutput(spark, out_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = output.save(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.out_dir)
