"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventlearn.llm import jobs, jobs_sql
from eventlearn.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovPair,
    Rule,
    character_ngrams,
    classify_urls,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_random_text,
    run_sql,
    table,
    with_clashing_columns,
)


def witten_bell_log_prob(train_urls, url, order):
    def extract_ngrams(text):
        padded = "\0" * order + text + "\0"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    log_prob = 0.0
    for context, char in (
        ngram for text in train_urls for ngram in extract_ngrams(text)
    ):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][char] += 1
    for context, char in extract_ngrams(url):
        prob = 1 / 257
        for counts in filter(
            None,
            (
                counts_by_context[context[order - length :]]
                for length in range(order + 1)
            ),
        ):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        log_prob += math.log(prob)
    return log_prob / (len(url) + 1)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_log_ratios_match_witten_bell_reference(order):
    urls_by_class = (
        ["news.a/one", "news.b/two", "blog.a/"],
        ["bet.x/win", "bet.y/win2"],
    )
    test_urls = ["news.x/win", "", "zzz"]
    counts = [
        Counter(
            np.concatenate([g.values for g in character_ngrams(pa.array(urls), order)])
        )
        for urls in urls_by_class
    ]
    ngrams = sorted(counts[0] + counts[1])
    model_pair = MarkovPair(
        np.array(ngrams),
        np.array(
            [[class_counts[ngram] for class_counts in counts] for ngram in ngrams]
        ),
        order,
    )
    allow_log_probs, block_log_probs = (
        np.array([witten_bell_log_prob(urls, url, order) for url in test_urls])
        for urls in urls_by_class
    )
    assert model_pair.log_ratios(pa.array(test_urls)).to_numpy() == pytest.approx(
        block_log_probs - allow_log_probs
    )


@pytest.mark.parametrize("max_grams", [100_000, 500], ids=["all grams", "pruned"])
def test_classifier_generalizes_to_urls_with_no_matching_rule(spark, max_grams):
    rng = random.Random(1)
    words_by_label = {ALLOW: "news wiki doc learn book", BLOCK: "bet win 777 pill xxx"}
    rows = [
        (
            f"http://{make_random_text(rng, 1, words)}.{domain}/{make_random_text(rng, 3, words).replace(' ', '/')}",
            label,
        )
        for label, words in words_by_label.items()
        for domain in (label[0], "c")
        for _ in range(150)
    ]
    rules = [Rule(ALLOW, "a"), Rule(BLOCK, "b")]
    classified_rows = classify_urls(
        table(spark, rows, "url string, truth string"), rules, max_grams=max_grams
    ).collect()
    assert sum(row.rule is None for row in classified_rows) == 300
    assert (
        np.mean(
            [row.verdict == row.truth for row in classified_rows if row.rule is None]
        )
        >= 0.98
    )


def test_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/x?q=/de/#f",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("a://net/b://org/fr/", "net", "/b://org/fr/", "net/", BLOCK),
        ("http://a.net?x=/", "a.net", "", None, ALLOW),
        (
            "http://É.subnet/\n" + "x" * 100_000,
            "É.subnet",
            "/\n" + "x" * 100_000,
            None,
            ALLOW,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages_df = with_clashing_columns(
        table(spark, [(row[0], 5) for row in expected], "url string, rule int")
    )
    classified_df = classify_urls(pages_df, jobs.URL_RULES, block_above=1.0)
    assert set(CONFLICTING_COLUMN_NAMES) < set(
        classified_df.columns
    ) and classified_df.where("block_chance BETWEEN 0 AND 1").count() == len(expected)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_first_rule_breaks_ties_and_single_class_gives_neutral_probability(spark):
    pages_df = table(spark, [("x://a/1",), ("x://b/1",)], "url string")
    classified_df = classify_urls(pages_df, [Rule(BLOCK, "a"), Rule(ALLOW, "a")])
    assert_rows_equal(
        classified_df.select("host", "block_chance", "verdict"),
        [("a", 0.5, BLOCK), ("b", 0.5, ALLOW)],
    )
    assert classify_urls(pages_df.limit(0), []).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    classified_df = jobs.url_verdicts(spark, medium_dir)
    assert_rows_equal(
        classified_df.select("page_id", "host", "path", "rule"),
        run_sql(medium_dir, jobs_sql.MATCHING_URL_RULES),
    )
