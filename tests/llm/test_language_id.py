"""Test language identification with two synthetic languages that share syllables, so texts can be ambiguous."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlearn.llm import jobs
from eventlearn.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    predict_language_probabilities,
)
from eventlearn.llm.tables import read_table
from eventlearn.llm.web import declared_language, visible_text
from tests.helpers import assert_rows_equal, override_limits, read_records, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_random_text,
    table,
    with_clashing_columns,
)

SYLLABLES = {"aa": "ka ki ku ro mo", "bb": "sch ün eß ro mo"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
UNSURE = [0.55, 0.45, 0.0]
SURELY_AA = [1.0, 0.0, 0.0]
SURELY_BB = [0.0, 1.0, 0.0]


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (n, make_random_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [(None, None, "aa"), (50, "x", None), (51, "x", "")]
    return fit_language_profiles(
        table(spark, [*rows, *rows, *edge_cases], LABELLED_SCHEMA)
    )


def run_language_fusion(spark, profiles, rows):
    signals_df = table(
        spark, rows, "name string, evidence array<double>, declared string, host string"
    )
    predictions_df = identify_languages(
        signals_df, profiles, "evidence", declared="declared", host="host"
    )
    return {row.name: row for row in predictions_df.collect()}


def test_held_out_accuracy_using_text_only(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    profiles = fit_language_profiles(docs.where("doc_id % 3 > 0"), max_rows=300)
    predictions_df = identify_languages(
        docs.where("doc_id % 3 = 0"),
        profiles,
        predict_language_probabilities(spark, "text", profiles),
    )
    assert predictions_df.agg(F.expr("avg(int(language = lang))")).first()[0] >= 0.98


def test_job_predicts_language_for_every_page_and_document(spark, medium_dir):
    rows = jobs.languages(spark, medium_dir).collect()
    by_page_id, by_doc_id = (
        {row[key]: row for row in rows} for key in ("page_id", "doc_id")
    )
    pages = [by_page_id[page["page_id"]] for page in read_records(medium_dir, "pages")]
    docs = read_records(medium_dir, "documents")
    assert len(rows) == len(pages) + len(docs)
    assert np.mean([page.language == page.declared for page in pages]) >= 0.98
    assert (
        np.mean([by_doc_id[doc["doc_id"]].language == doc["lang"] for doc in docs])
        >= 0.98
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 1], ids=["hosts broadcast", "hosts joined"]
)
def test_metadata_signals_override_only_low_confidence_predictions(
    spark, profiles, broadcast_rows
):
    prior_rows = [("", SURELY_AA, "aa", "www.big.com")] * 300 + [
        ("", SURELY_BB, "bb", "www.site.bb")
    ] * 40
    prior_rows += [("", SURELY_BB, None, "island.big.com")] * 40 + [
        ("", SURELY_BB, None, "a.other.com")
    ] * 40
    cases = {
        ("nothing", None, "new.com"): "aa",
        ("declaration", "bb", "new.com"): "bb",
        ("suffix", None, "new.bb:8080"): "bb",
        ("domain", None, "new.other.com"): "bb",
        ("host", None, "island.big.com"): "bb",
    }
    rows = [(name, UNSURE, *signals) for name, *signals in cases] + [
        ("sure", [1 - 1e-9, 1e-9, 0.0], "bb", "www.site.bb")
    ]
    with override_limits(spark, broadcast_rows=broadcast_rows, rows_per_task=50):
        predictions = run_language_fusion(spark, profiles, prior_rows + rows)
    assert [predictions[name].language for name, *_ in cases] == [*cases.values()]
    assert predictions["sure"].language == predictions["host"].text_language == "aa"


def test_posterior_uses_leave_one_out_priors(spark, profiles):
    predictions = run_language_fusion(
        spark,
        profiles,
        [("it", UNSURE, "bb", "h.d.s"), *[("", SURELY_BB, "bb", "h.d.s")] * 10],
    )
    # With 10 other rows and a prior strength of 10, each of the 4 levels moves the prior halfway to their distribution.
    prior = np.array([1 / 48, 46 / 48, 1 / 48])
    declared_likelihood = np.array([0.1 / 3, (10 + 9) / 20, 0.1 / 3])
    posterior = UNSURE * prior * declared_likelihood
    assert predictions["it"].confidence == pytest.approx(posterior[1] / posterior.sum())


def test_constant_declared_language_is_discounted_and_ties_resolve_to_first_language(
    spark, profiles
):
    same_declaration_rows = [
        ("", evidence, "bb", None) for evidence in (SURELY_AA, SURELY_BB)
    ] * 200
    assert (
        run_language_fusion(
            spark, profiles, [*same_declaration_rows, ("it", UNSURE, "bb", None)]
        )["it"].language
        == "aa"
    )
    assert (
        run_language_fusion(spark, profiles, [("tie", [0.5, 0.5, 0.0], None, None)])[
            "tie"
        ].language
        == "aa"
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, profiles
):
    cases = {
        None: "und",
        "": "und",
        "12 34 !!": "und",
        "совсем другой язык": "und",
        "Kaki KURO kuka.": "aa",
    }
    cases[make_random_text(random.Random(2), 100_000, SYLLABLES["bb"])] = "bb"
    docs = with_clashing_columns(documents(spark, [*cases] * 2)).withColumn(
        "language", F.lit("aa")
    )
    predictions_df = identify_languages(
        docs,
        profiles,
        predict_language_probabilities(spark, "text", profiles),
        declared="language",
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "language",
        "confidence",
        "text_language",
    ]
    assert_rows_equal(predictions_df.select("text", "language"), [*cases.items()] * 2)


def test_handles_empty_input(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    profiles = fit_language_profiles(empty_df)
    probabilities = predict_language_probabilities(spark, "text", profiles)
    assert identify_languages(empty_df, profiles, probabilities).isEmpty()
    assert (
        identify_languages(documents(spark, ["words"]), profiles, probabilities)
        .first()
        .language
        == "und"
    )


def test_html_parsing_tolerates_malformed_markup(spark):
    cases = {
        '<HTML dir=ltr LANG="De-AT"><script>a="</p>"</script ><p>x&amp;y<!-- <b>z -->': (
            "de",
            ["x", "y"],
        ),
        "<html xml:lang='fr'>1 < 2<style>never closed": ("fr", ["1", "<", "2"]),
        '<html data-lang="en"><p lang="es">': (None, []),
    }
    pages_df = table(spark, [(html,) for html in cases], "html string")
    parsed_df = pages_df.select("html", declared_language("html"), visible_text("html"))
    assert {
        html: (declared, text.split()) for html, declared, text in to_tuples(parsed_df)
    } == cases
