import pytest

from eventlearn import cli
from eventlearn.catalog import JOBS
from eventlearn.operators.cohort import Horizon
from eventlearn.plans import cohorts
from tests.helpers import assert_rows_equal


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "index_dates",
            awkward_dir,
            "--gap-days",
            "7",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        cohorts.index_dates(spark, awkward_dir, Horizon(gap_days=7)),
    )


def test_lists_and_dates_are_parsed(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "feature_backfill",
            awkward_dir,
            "--out-dir",
            str(tmp_path),
            "--query-dates",
            "2020-05-01",
            "2021-05-01",
        ]
    )
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("examples/query*")
    ) == [
        "query_date=2020-05-01",
        "query_date=2021-05-01",
    ]
    assert "raw_values" in capsys.readouterr().out
