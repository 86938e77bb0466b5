import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlearn.llm import jobs
from eventlearn.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from tests.helpers import (
    assert_rows_equal,
    configured,
    override_limits,
    read_records,
    to_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_clashing_columns,
    words,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def expected_target_sizes(sizes, config):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[index % len(config.weights)]
        for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = config.share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source in targets
            if targets[source] > config.max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {
            source: config.max_copies * sizes[source]
            for source in over_cap
            if weights.pop(source)
        }


def assert_meets_targets(plan_rows, config):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_target_sizes(sizes, config).items():
        rows, sampling_rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows)
        assert (
            abs(sum(row.copies * row["size"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_job_meets_all_targets_without_python_udfs(spark, medium_dir):
    mixed_df = jobs.source_mix(spark, medium_dir)
    rows = mixed_df.collect()
    sizes = [
        (doc["doc_id"], len(words(doc["text"])))
        for doc in read_records(medium_dir, "documents")
    ]
    assert_rows_equal([row[:2] for row in rows], sizes)
    assert all(row.taken == row.copies * row["size"] for row in rows)
    assert_meets_targets(rows, jobs.MIX_CONFIG)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_sources_and_duplicate_rows_regardless_of_partitioning(spark):
    rng = random.Random(1)
    counts = {"B": 400, "a": 30, "": 5, "é": 200, "😀": 3, "～": 60, None: 90}
    sources = Counter(counts).elements()
    rows = [
        (rng.randrange(10**9), source, int(rng.paretovariate(1.5) * 20))
        for source in sources
    ]
    rows += [(7, "B", 25)] * 400 + [(None, "é", size) for size in range(50)]
    rows += [(8, "empty", 0), (9, "a", None), (10, "a", -4)]
    baseline = plan_mix(
        table(spark, rows, SIZED_DOCS_SCHEMA, 1), jobs.MIX_CONFIG, "size"
    ).collect()
    assert len(baseline) == len(rows)
    assert_meets_targets(baseline, jobs.MIX_CONFIG)
    with override_limits(spark, broadcast_rows=2):
        assert_rows_equal(
            plan_mix(
                table(spark, rows[::-1], SIZED_DOCS_SCHEMA, 7), jobs.MIX_CONFIG, "size"
            ),
            baseline,
        )


def test_sample_has_fixed_size_and_inclusion_probability_proportional_to_preference(
    spark,
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one' AS source", "array(1, 4, 64)[int(id % 3)] AS merit"
    )
    plan_df = plan_mix(docs, MixConfig([1], share=0.5), F.lit(1), preference="merit")
    copies_by_merit = dict(to_tuples(plan_df.groupBy("merit").sum("copies")))
    assert sum(copies_by_merit.values()) == 15_000 and copies_by_merit[64] == 10_000
    assert (copies_by_merit[1], copies_by_merit[4]) == pytest.approx(
        (1_000, 4_000), abs=80
    )


def test_skewed_sources_span_partitions_when_source_count_exceeds_broadcast_limit(
    spark,
):
    source_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END AS source"
    docs = spark.range(0, 9000, 1, 8).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 70 AS size"
    )
    expected = plan_mix(docs, jobs.MIX_CONFIG, "size").collect()
    auto_broadcast_disabled = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with auto_broadcast_disabled, override_limits(
        spark, broadcast_rows=10, rows_per_task=1000
    ):
        plan_rows = (
            plan_mix(docs, jobs.MIX_CONFIG, "size")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_rows_equal([row[:-1] for row in plan_rows], expected)
    assert [
        len({row.task for row in plan_rows if row.source == hot_key})
        for hot_key in ("hot", None)
    ] == [8, 8]


@pytest.mark.parametrize("n_unwanted", [1, 3000])
def test_zero_preference_rows_are_not_sampled_even_when_below_target(spark, n_unwanted):
    docs = spark.range(20 + n_unwanted).selectExpr(
        "id AS doc_id", "'one' AS source", "int(id < 20) AS merit"
    )
    plan_df = plan_mix(docs, MixConfig([1], share=0.9999), F.lit(5), preference="merit")
    assert_rows_equal(plan_df.groupBy("merit").sum("copies"), [(0, 0), (1, 20)])


def test_named_weights_resample_rows_and_preserve_conflicting_columns(spark):
    rows = [
        (n, source, 10) for n, source in enumerate(["up", "down", "unnamed", None] * 20)
    ]
    docs = with_clashing_columns(table(spark, rows, SIZED_DOCS_SCHEMA)).withColumn(
        "copies", F.lit("kept")
    )
    mixed_df = mix_sources(
        docs, MixConfig({"up": 6, "down": 1, None: 1}, max_copies=3), "size"
    )
    assert mixed_df.schema.simpleString() == docs.schema.simpleString() and set(
        to_tuples(mixed_df)
    ) <= set(to_tuples(docs))
    assert Counter(row[1] for row in to_tuples(mixed_df)) == {
        "up": 60,
        "down": 10,
        None: 10,
    }


def test_upsampling_is_capped_at_max_copies_and_empty_input_returns_no_rows(spark):
    docs = table(spark, [(1, "a", 3), (2, "b", 5)], SIZED_DOCS_SCHEMA)
    config = MixConfig([1, 9], share=5, max_copies=2)
    assert_rows_equal(
        plan_mix(docs, config, "size").select("target", "copies"), [(6.0, 2), (10.0, 2)]
    )
    assert mix_sources(table(spark, [], SIZED_DOCS_SCHEMA), config, "size").isEmpty()


def test_word_count_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 300_000]
    counts_df = documents(spark, texts).select("text", word_count("text"))
    assert_rows_equal(counts_df, [(text, len(words(text))) for text in texts])


@pytest.mark.parametrize(
    "settings",
    [{"weights": []}, {"weights": [1, -1]}, {"weights": [1], "max_copies": 0}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
