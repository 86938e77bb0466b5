"""Jobs that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.bpe import BpeCodec
from eventlearn.llm.embedding_dedup import find_similar_vectors
from eventlearn.llm.fingerprints import match_fingerprints
from eventlearn.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    predict_language_probabilities,
)
from eventlearn.llm.language_model import score_texts, train_language_model
from eventlearn.llm.mixing import MixConfig, plan_mix, word_count
from eventlearn.llm.near_dedup import find_near_duplicates
from eventlearn.llm.quality import fit_quality_model, quality_score
from eventlearn.llm.tables import read_table
from eventlearn.llm.token_counts import count_tokens
from eventlearn.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from eventlearn.llm.vocabulary import Vocabulary
from eventlearn.llm.web import declared_language, url_host, visible_text
from eventlearn.sources.folders import Scratch

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
MIN_QUALITY = 0.7
MIX_CONFIG = MixConfig(weights=(3, 1, 2), share=1.5, max_copies=2)


def _is_held_out(n_folds: int) -> Column:
    """Flag holdout documents using a CRC32 split that other tools can reproduce. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share an LSH band and have at least 0.8 Jaccard similarity on five-word shingles."""
    return match_fingerprints(read_table(spark, data_dir, "documents")).classes()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back on its similarity to the URLs they match."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out(4))
    )
    scored = docs.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        quality_score(spark, "text", model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= min_quality).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six sevenths of the documents, then compute every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7).alias("held_out"), "text"
    )
    model = train_language_model(docs.where("NOT held_out"))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity, and count each embedding's neighbours."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine, label_col="label"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context window of ``limit`` tokens."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(spark, "text", Vocabulary.load(tokenizer_file)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums for verifying a tokenized copy."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec(docs, Vocabulary.load(tokenizer_file))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the ``MIX_CONFIG`` mix, including repeated copies."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = plan_mix(Scratch(spark).save(sizes), MIX_CONFIG, "size")
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each output row has either a ``page_id`` or a ``doc_id``.

    Pages are classified by visible text, declared language and URL host; documents by text and source. The documents'
    ``lang`` column is used only to fit the language profiles.
    """
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(docs)
    features = {
        "host": url_host("url"),
        "declared": declared_language("html"),
        "text": visible_text("html"),
    }
    pages = (
        read_table(spark, data_dir, "pages")
        .withColumns(features)
        .select("page_id", *features)
    )
    combined = docs.selectExpr("doc_id", "source AS host", "text").unionByName(
        pages, allowMissingColumns=True
    )
    combined = Scratch(spark).save(
        combined.withColumn(
            "evidence", predict_language_probabilities(spark, "text", profiles)
        ).drop("text")
    )
    identified = identify_languages(
        combined, profiles, "evidence", declared="declared", host="host"
    )
    return identified.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "host",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by word-shingle similarity, and flag the one to keep in each cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, shingle_words=shingle_words, similarity=similarity
    ).classes()
