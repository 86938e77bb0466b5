"""Tests for the output, validation and rerun behavior of the clinical jobs. All records are synthetic."""

import datetime
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from eventlearn.operators.cohort import Horizon
from eventlearn.plans import export, extraction, extraction_sql, ingest, profiling
from eventlearn.plans.inputs_sql import CLINICAL_CTES, WITH_FEATURES
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    run_sql,
    to_tuples,
    write_tables,
)

# The event_description column names the case that each row covers.
EVENTS_CSV = """patient_id,event_id,event_description,timestamp,value
1,DIAG1,summed,2014-01-01,1
1,DIAG1,summed,2014-02-01,1
1,LAB1,counted not summed,2014-03-01,7.5
1,LAB1,missing value still sets the index date,2014-06-30,NA
1,DRUG1,one day before the window,2009-01-06,1
2,DIAG1,first day of the window,2009-07-11,1
2,DIAG1,one day before the window,2009-07-10,1
2,DRUG1,on the index date,2015-01-01,3
2,DRUG1,one day after the index date,2015-01-02,5
10,LAB1,zero counts,2013-05-01,0
10,LAB1,"a repeat counts, and ""quotes""
may span lines\\",2013-05-01,0
10,LAB1,unpadded date,2013-5-2,9
10,DRUG1,summed,2013-05-03,2
10,PROC1,in no class,2013-05-03,1
10,DIAG9,not in the dictionary,2013-05-03,1
10,XLAB2,marker inside the code,2013-05-04,4
10,DIAG1,no such day,2013-13-01,1
4,DIAG1,only event falls in the gap,2012-02-15,1
"""
NOTICES_CSV = "patient_id,timestamp,label\n2,2015-01-31,0\n2,2016-01-31,1\n4,2012-03-01,1\n9,unknown,1\n"
DICTIONARY_CSV = "idx,event_id\n1,DIAG1\n2,DRUG1\n3,LAB1\n4,PROC1\n5,XLAB2\n"
EXPECTED_SVMLIGHT_LINES = {
    1: "0 1:1.000000 3:0.333333 ",
    2: "1 1:0.500000 2:1.000000 ",
    10: "0 2:0.666667 3:1.000000 5:1.000000 ",
}


@pytest.fixture
def extract(tmp_path):
    (tmp_path / "events.csv").write_text(EVENTS_CSV)
    (tmp_path / "mortality_events.csv").write_text(NOTICES_CSV)
    (tmp_path / "event_feature_map.csv").write_text(DICTIONARY_CSV)
    return tmp_path


def run_feature_job(spark, data_dir, **options):
    return export.feature_job(
        spark,
        str(data_dir),
        f"{data_dir}/lines",
        f"{data_dir}/keyed",
        f"{data_dir}/bad",
        **options,
    )


def read_text_output(out_dir: Path) -> str:
    return "".join(
        part_file.read_text() for part_file in sorted(out_dir.glob("part-*"))
    )


def read_quarantined_rows(spark, data_dir: Path, table_name: str) -> list[tuple]:
    rows = to_tuples(spark.read.parquet(f"{data_dir}/bad/{table_name}"))
    assert all(file_name.endswith("events.csv") for file_name, *_ in rows)
    return sorted(row[1:] for row in rows)


def test_feature_job_overwrites_previous_run_with_exact_expected_output(spark, extract):
    assert run_feature_job(spark, extract, horizon=Horizon(gap_days=0)).count() == 4
    result = run_feature_job(spark, extract)
    assert_rows_equal(
        result,
        [
            (patient_id, line_no, line, f"{patient_id} {line}")
            for line_no, (patient_id, line) in enumerate(
                EXPECTED_SVMLIGHT_LINES.items(), 1
            )
        ],
    )
    assert read_text_output(extract / "lines") == "".join(
        f"{line}\n" for line in EXPECTED_SVMLIGHT_LINES.values()
    )
    assert read_text_output(extract / "keyed") == "".join(
        f"{patient_id} {line}\n" for patient_id, line in EXPECTED_SVMLIGHT_LINES.items()
    )
    assert read_quarantined_rows(spark, extract, "events") == [
        ("10,DIAG1,no such day,2013-13-01,1", "bad_date")
    ]
    assert read_quarantined_rows(spark, extract, "notices") == [
        ("9,unknown,1", "bad_date")
    ]


def test_malformed_records_are_quarantined_with_raw_text_without_losing_valid_rows(
    spark, extract
):
    malformed_lines = {
        '7,DIAG1,"cut off': "bad_fields",
        "7,DIAG1,x,2014-01-01,1,5": "bad_fields",
        "x7,,,,": "bad_patient_id",
    }
    valid_lines = [
        f"{patient_id},DIAG1,fine,2014-01-01,1" for patient_id in range(100, 1100)
    ]
    (extract / "events.csv").write_text(
        "\n".join(
            [
                EVENTS_CSV.splitlines()[0],
                *valid_lines[:10],
                *malformed_lines,
                *valid_lines[10:],
            ]
        )
    )
    assert sorted(
        row.patient_id for row in run_feature_job(spark, extract).collect()
    ) == list(range(100, 1100))
    assert read_quarantined_rows(spark, extract, "events") == sorted(
        malformed_lines.items()
    )


@pytest.mark.parametrize(
    ("file_name", "text", "message"),
    [
        (
            "mortality_events.csv",
            f'{NOTICES_CSV}1,"2014\n10,2014-01-01,1\n',
            "unreadable record",
        ),
        (
            "event_feature_map.csv",
            f'{DICTIONARY_CSV}6,"DIAG\n7,DIAG7\n',
            "unreadable record",
        ),
        (
            "events.csv",
            EVENTS_CSV.replace("timestamp,value", "value,timestamp"),
            "header",
        ),
    ],
)
def test_job_fails_on_malformed_input_that_would_corrupt_other_rows(
    spark, extract, file_name, text, message
):
    (extract / file_name).write_text(text)
    with pytest.raises(ValueError, match=message):
        run_feature_job(spark, extract)


@pytest.mark.parametrize("entry", ["6,DIAG1", "1,DIAG6", "6,"])
def test_job_fails_on_ambiguous_feature_map_before_writing_output(
    spark, extract, entry
):
    (extract / "event_feature_map.csv").write_text(f"{DICTIONARY_CSV}{entry}\n")
    with pytest.raises(ValueError, match="one to one"):
        run_feature_job(spark, extract)
    assert not (extract / "lines").exists()


def test_lines_are_sorted_by_patient_id_across_part_files(spark, awkward_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        export.svmlight_write_keyed(spark, awkward_dir, str(tmp_path))
    patient_ids = [
        int(line.split()[0])
        for line in read_text_output(tmp_path / "keyed_lines").splitlines()
    ]
    assert len(list(tmp_path.glob("keyed_lines/part-*"))) > 1 and patient_ids == sorted(
        patient_ids
    )


def test_gap_and_window_are_configurable(spark, tmp_path):
    events = [(1, f"DIAG{day}", None, f"2020-1-{day}", 1.0) for day in range(1, 11)]
    feature_map = [(day, f"DIAG{day}") for day in range(1, 11)]
    data_dir = write_tables(
        tmp_path,
        clinical_events=events,
        mortality_events=[(1, "2020-1-10", 1)],
        event_feature_map=feature_map,
    )
    assert_rows_equal(
        extraction.build_features(spark, data_dir, Horizon(3, 2)),
        [(1, 1, [5, 6, 7], [1.0] * 3)],
    )


def test_scoring_uses_stored_maxima_without_recomputing(spark, awkward_dir, tmp_path):
    doubled_maxima_df = extraction.feature_maxima(spark, awkward_dir).selectExpr(
        "feature_id", "2 * max_value AS max_value"
    )
    doubled_maxima_df.write.parquet(f"{tmp_path}/maxima")
    expected_sql = f"SELECT * REPLACE (feature_value / 2 AS feature_value) FROM ({extraction_sql.SCORING_FEATURES})"
    features_df = extraction.scoring_features(
        spark, awkward_dir, maxima_path=f"{tmp_path}/maxima"
    )
    assert_matches_sql(features_df, awkward_dir, expected_sql)


def test_backfill_rerun_overwrites_only_requested_dates(spark, tmp_path):
    jan_1, feb_1, mar_1 = (datetime.date(2020, month, 1) for month in (1, 2, 3))
    events = [
        (1, "DIAG1", None, "2019-12-31", 1.0),
        (1, "DIAG1", None, "2020-2-1", 2.0),
    ]
    data_dir = write_tables(
        tmp_path,
        clinical_events=events,
        mortality_events=[],
        event_feature_map=[(1, "DIAG1")],
    )
    extraction.feature_backfill(
        spark, data_dir, f"{tmp_path}/out", [jan_1, feb_1, mar_1]
    )
    extraction.feature_backfill(
        spark, data_dir, f"{tmp_path}/out", [feb_1, mar_1], Horizon(window_days=5)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out/examples")
    assert_rows_equal(
        stored_df.select("query_date", "raw_values"), [(jan_1, [1.0]), (feb_1, [2.0])]
    )


def test_ingest_row_counts_reconcile_with_source(spark, awkward_dir, tmp_path):
    def count_source_rows(table, condition="true"):
        return len(run_sql(awkward_dir, f"FROM {table} WHERE {condition}"))

    loaded_count = ingest.csv_scan(spark, awkward_dir, f"{tmp_path}/lines").count()
    data_line_filter = "line_text <> '' AND line_text NOT LIKE 'patient_id,%'"
    assert loaded_count + spark.read.parquet(
        f"{tmp_path}/lines/quarantine"
    ).count() == count_source_rows("event_csv_lines", data_line_filter)

    encoded_count = ingest.encode_events(
        spark, awkward_dir, f"{tmp_path}/typed"
    ).count()
    assert encoded_count + spark.read.parquet(
        f"{tmp_path}/typed/quarantine"
    ).count() == count_source_rows("clinical_events")

    ingest.split_events_by_outcome(spark, awkward_dir, f"{tmp_path}/split")
    cohort_counts = [
        spark.read.parquet(f"{tmp_path}/split/events/cohort={name}").count()
        for name in ("alive", "deceased")
    ]
    assert all(cohort_counts) and sum(cohort_counts) == count_source_rows(
        "clinical_events"
    )


def test_approx_code_reach_is_close_to_exact_distinct_count(spark, tmp_path):
    events = [
        (patient * 7919, f"LAB{code}", None, f"{2020 + patient % 2}-1-1", None)
        for code, n_patients in enumerate([1, 30, 2000, 60_000])
        for patient in [*range(n_patients), 0, 0]
    ]
    invalid_events = [
        (1, "LAB0", None, "2020-13-1", 1.0),
        (1, "lab0", None, "2020-1-1", 1.0),
        (1, None, None, None, None),
    ]
    feature_map = [(code, f"LAB{code}") for code in range(4)]
    data_dir = write_tables(
        tmp_path, clinical_events=events + invalid_events, event_feature_map=feature_map
    )
    exact_sql = f"""WITH {CLINICAL_CTES} SELECT idx, year(event_date), count(*), count(DISTINCT patient_id)
                FROM log JOIN event_feature_map USING (event_id) WHERE event_date IS NOT NULL GROUP BY ALL"""
    approx_rows = sorted(to_tuples(profiling.approx_code_reach(spark, data_dir)))
    for actual, expected in zip(
        approx_rows, sorted(to_tuples(run_sql(data_dir, exact_sql))), strict=True
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.04))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    values_sql = (
        f"{WITH_FEATURES} SELECT feature_id, list(raw_value) FROM raw GROUP BY ALL"
    )
    values_by_feature = dict(to_tuples(run_sql(medium_dir, values_sql)))
    for feature_id, n, max_value, p50, p99 in to_tuples(
        profiling.approx_feature_quantiles(spark, medium_dir)
    ):
        values = sorted(round(value, 9) for value in values_by_feature.pop(feature_id))
        assert (n, max_value) == (len(values), pytest.approx(values[-1])) and p50 <= p99
        for quantile, estimate in ((0.5, round(p50, 9)), (0.99, round(p99, 9))):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)
    assert not values_by_feature
