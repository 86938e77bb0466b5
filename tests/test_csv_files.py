"""Multiline CSV records must be read in parallel, and malformed records must not affect others. All data is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from eventlearn.sources.csv_files import CsvFormat, read_csv
from eventlearn.sources.folders import Scratch
from tests.helpers import assert_rows_equal, configured

NOTES_FORMAT = CsvFormat(
    ("id", "note", "amount"),
    lambda *fields: F.array(*fields),
    lambda row: F.when(
        F.isnull(row[0].try_cast("int") + row[2].try_cast("int")), "bad_number"
    ),
)


def as_csv(*records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def read(spark, input_dir, split_bytes):
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = spark.read.text(str(input_dir))
        assert lines_df.rdd.getNumPartitions() > 2
        parsed_df = read_csv(Scratch(spark), lines_df, NOTES_FORMAT)
    return parsed_df.where("status = 'good'").select("record"), parsed_df.where(
        "status != 'good'"
    ).select("raw_text", "status")


@pytest.mark.parametrize("max_lines", [100_000, 13])
def test_quoted_line_breaks_across_splits_and_files(
    spark, tmp_path, monkeypatch, max_lines
):
    monkeypatch.setattr("eventlearn.sources.csv_files.MAX_RECORD_LINES", max_lines)
    rng = random.Random(1)
    fragments = ["\n", '"', ",", "text", " ", "é", "\\", "\n5,looks like a record,6\n"]
    records = [
        [str(n), "".join(rng.choices(fragments, k=rng.randrange(7))), "1"]
        for n in range(600)
    ]
    for file_name, file_records in (("a.csv", records[:500]), ("b.csv", records[500:])):
        (tmp_path / file_name).write_text(as_csv(NOTES_FORMAT.header, *file_records))
    valid_df, rejected_df = read(spark, tmp_path, 700)
    assert_rows_equal(valid_df, [(record,) for record in records])
    assert rejected_df.isEmpty()


def test_every_line_is_loaded_or_rejected(spark, tmp_path):
    truncated = ['1,"cut off', '2,"', '3,"also ""cut']
    lines = [
        "id,note,amount",
        truncated[0],
        "10,plain,1",
        '11,"two',
        'lines",1',
        truncated[1],
        "12,plain,1",
        'stray",x',
    ]
    lines += ['x,"bad id', 'on two lines",1', "", "13,plain,1", truncated[2]]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text('id,note,amount\nin another file",1\n')
    valid_df, rejected_df = read(spark, tmp_path, 40)
    assert_rows_equal(
        valid_df,
        [([str(n), "two\nlines" if n == 11 else "plain", "1"],) for n in range(10, 14)],
    )
    malformed = [
        (line, "bad_fields") for line in (*truncated, 'stray",x', 'in another file",1')
    ]
    assert_rows_equal(
        rejected_df, [*malformed, ('x,"bad id\non two lines",1', "bad_number")]
    )
