import random
from collections import Counter

import pytest

import corpus_pipeline
from eventlearn.llm.tables import SCHEMAS, read_table
from tests.helpers import read_records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expected_duplicate_clusters,
    apply_random_edits,
    table,
    with_clashing_columns,
    words,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def clean(small_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_records(small_dir, "labels")
        if label["quality"] == 1
    }
    return [
        doc
        for doc in read_records(small_dir, "documents")
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 500
    ]


@pytest.fixture(scope="module")
def results(spark, small_dir, clean, tmp_path_factory):
    """Return each stage's output for the sample documents plus synthetic ones that specific stages must reject."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    original = max(clean, key=lambda doc: doc["n_chars"])
    injected_rows = [
        (9001, "Это совсем другой язык. " * 20, None, "src1", None),
        (9002, None, "en", None, None),
        (
            9003,
            " ".join(f"{word.upper()}!!" for word in original["text"].split()),
            original["lang"],
            "src1",
            None,
        ),
        (
            9004,
            apply_random_edits(random.Random(1), original["text"], 3),
            original["lang"],
            None,
            None,
        ),
    ]
    docs = read_table(spark, small_dir, "documents").union(
        table(spark, injected_rows, SCHEMAS["documents"])
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    read_table(spark, small_dir, "labels").write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}").sort("doc_id").collect()
        for name in STAGE_NAMES
    }


def test_filters_drop_injected_documents_and_keep_clean_documents(results, clean):
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in results.items()
    }
    assert [
        sorted(i for i in ids_by_stage[name] if i > 9000) for name in STAGE_NAMES[:3]
    ] == [[9003, 9004], [9004], []]
    assert {doc["doc_id"] for doc in clean} <= ids_by_stage["quality"]
    assert all(
        set(results[downstream]) <= set(results[upstream])
        for upstream, downstream in zip(STAGE_NAMES, STAGE_NAMES[1:-1])
    )


def test_near_dedup_keeps_only_first_document_per_cluster(results):
    clusters = expected_duplicate_clusters(
        [row.text for row in results["quality"]], 5, 80
    )
    assert results["near_dedup"] == [
        row
        for row, (*_, is_canonical) in zip(results["quality"], clusters)
        if is_canonical
    ]


def test_mix_meets_target_word_count_and_all_rows_are_tokenized(results, library_ids):
    words_before, words_after = (
        sum(len(words(row.text)) for row in results[name])
        for name in ("near_dedup", "mix")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and max(Counter(results["mix"]).values()) == 2
    )
    encoded = [(row.doc_id, row.ids, row.decodes_exactly) for row in results["bpe"]]
    assert encoded == [
        (row.doc_id, library_ids(row.text), True) for row in results["mix"]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, small_dir, clean, name, stage
):
    clean_row = tuple(clean[0].values())
    long_row = (
        None,
        " ".join(doc["text"] for doc in clean if doc["lang"] == "en") * 5,
        None,
        None,
        None,
    )
    rows = [
        clean_row,
        clean_row,
        long_row,
        *((None, text, None, None, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_clashing_columns(table(spark, rows, SCHEMAS["documents"])).selectExpr(
        "*", "1 language", "2 coded"
    )
    result_df = stage(spark, docs, small_dir)
    assert stage(spark, docs.limit(0), small_dir).isEmpty()
    if name == "bpe":
        assert [row.decodes_exactly for row in result_df.collect()] == [True] * len(
            rows
        )
        return
    row_counts = Counter(to_tuples(result_df))
    assert (
        result_df.columns == corpus_pipeline.COLUMNS
        and set(row_counts) <= set(rows)
        and row_counts[long_row] >= 1
    )
    assert row_counts[clean_row] == {"near_dedup": 1, "mix": 4}.get(name, 2)
    assert (row_counts[(None,) * 5] > 0) == (name in ("near_dedup", "mix"))
