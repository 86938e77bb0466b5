"""Incremental jobs must be idempotent and match a full rebuild, regardless of how the input is batched."""

import pyarrow.compute as pc
import pytest

from eventlearn.operators.feature_store import FEATURES, PATIENTS
from eventlearn.plans import refresh, refresh_sql
from eventlearn.plans.inputs_sql import DELIVERY_CTES, WITH_FEATURES
from eventlearn.sources.store import Commit, Store
from tests.helpers import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    write_tables,
)

BASE_TABLES = ("clinical_events", "mortality_events", "event_feature_map")


@pytest.fixture
def growing(awkward_dir, tmp_path):
    """Return a data directory with a first batch of CSV lines, and a function that adds the remaining lines."""
    lines = read_arrow_table(awkward_dir, "event_csv_lines")
    is_first_batch = (pc.field("file_name") == "delivery-1.csv") & (
        pc.bit_wise_and(pc.field("line_id"), pc.scalar(4)) == 0
    )
    tables = {name: read_arrow_table(awkward_dir, name) for name in BASE_TABLES}
    data_dir = write_tables(
        tmp_path / "in", event_csv_lines=lines.filter(is_first_batch), **tables
    )
    return data_dir, lambda: add_file(
        data_dir, "event_csv_lines", lines.filter(~is_first_batch)
    )


def test_incremental_refresh_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, growing, tmp_path, monkeypatch
):
    (data_dir, add_remaining_lines), out_dir = growing, f"{tmp_path}/out"
    assert_matches_sql(
        refresh.refresh_features(spark, data_dir, out_dir),
        data_dir,
        refresh_sql.REFRESH_FEATURES,
    )
    add_remaining_lines()

    def simulate_crash(*_):
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Commit, "upsert", simulate_crash)
        refresh.refresh_features(spark, data_dir, out_dir)
    for _ in range(2):
        refreshed_df = refresh.refresh_features(spark, data_dir, out_dir)
        assert_matches_sql(refreshed_df, awkward_dir, refresh_sql.REFRESH_FEATURES)
    malformed_lines_sql = f"""WITH {DELIVERY_CTES} SELECT line_id, file_name, line_text, status
                    FROM judged WHERE status LIKE 'bad%'"""
    assert_matches_sql(
        Store(spark, out_dir).read(refresh.QUARANTINE), awkward_dir, malformed_lines_sql
    )


def test_incremental_index_date_upsert_is_idempotent(
    spark, awkward_dir, growing, tmp_path
):
    (data_dir, add_remaining_lines), out_dir = growing, f"{tmp_path}/out"
    refresh.upsert_index_dates(spark, data_dir, out_dir)
    add_remaining_lines()
    assert (
        not refresh.upsert_index_dates(spark, data_dir, out_dir)
        .where("status <> 'unchanged'")
        .isEmpty()
    )
    unchanged_sql = f"SELECT patient_id, index_date, 'unchanged' AS status FROM ({refresh_sql.UPSERT_INDEX_DATES})"
    assert_matches_sql(
        refresh.upsert_index_dates(spark, data_dir, out_dir), awkward_dir, unchanged_sql
    )


def test_apply_late_deaths_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert not refresh.apply_late_deaths(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert refresh.apply_late_deaths(spark, awkward_dir, str(tmp_path)).isEmpty()
    store = Store(spark, str(tmp_path), [])
    assert_matches_sql(
        store.read(FEATURES),
        awkward_dir,
        f"{WITH_FEATURES} SELECT * EXCLUDE (label) FROM raw",
    )
    patients_df = store.read(PATIENTS).select("patient_id", "label", "index_date")
    assert_rows_equal(
        patients_df, run_sql(awkward_dir, f"{WITH_FEATURES} FROM patients")
    )
