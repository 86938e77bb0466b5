import datetime
import random
import sys

import pyarrow as pa
from pyspark.sql import functions as F

from eventlearn.functions import codes, values
from eventlearn.functions.vectors import sparse_vector
from eventlearn.operators import cohort
from tests.awkward_tables import BAD_DATES


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_parse_date_accepts_only_valid_dates(spark):
    assert (
        evaluate(
            spark, values.parse_date, [*BAD_DATES, "2015-13-01", "2018-01-02 00:00:00"]
        )
        == [None] * 11
    )
    cases = {
        "2014-1-5": (2014, 1, 5),
        "2020-02-29": (2020, 2, 29),
        "0001-1-1": (1, 1, 1),
        "1582-10-10": (1582, 10, 10),
    }
    assert evaluate(spark, values.parse_date, cases) == [
        datetime.date(*date_parts) for date_parts in cases.values()
    ]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, "-0.5": -0.5, "+2.5E-1": 0.25, "007": 7.0}
    invalid = [
        "",
        ".5",
        "5.",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        " 1",
        "1\n",
        None,
    ]
    assert evaluate(spark, values.parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_six_decimals_matches_c_printf(spark):
    rng = random.Random(1)
    ratios = [k / m for m in (128, 640, 1280, 3200) for k in range(m)]
    near_ties = [
        offset + (2 * k + 1) / 2e6 for offset in (0, -1, 12345) for k in range(2000)
    ]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 2.0**power for power in range(-30, 64) for _ in range(50)
    ]
    large_values = [
        -1e25 / 3,
        2.0**63,
        sys.float_info.max,
        *(rng.uniform(-1, 1) * 2.0**power for power in range(64, 1024, 9)),
    ]
    numbers = [
        0.0,
        -0.0,
        -1e-9,
        0.9999995,
        2.0**33,
        *ratios,
        *near_ties,
        *mixed_magnitudes,
        *large_values,
    ]
    assert evaluate(spark, values.six_decimals, numbers) == [
        f"{number:.6f}" for number in numbers
    ]


def test_truncates_doubles_to_integers_and_timestamps_to_dates(spark):
    cases = {2.9: 2, -2.9: -2, 1e18: 10**18, 1e19: None, float("nan"): None, None: None}
    assert evaluate(spark, values.whole_part, cases) == list(cases.values())
    timestamp_df = spark.sql("SELECT timestamp_ntz'2020-02-29 23:59:59' AS event_date")
    assert cohort.with_dates(timestamp_df).first().event_date == datetime.date(
        2020, 2, 29
    )


def test_aggregation_kinds_uses_case_sensitive_substring_match(spark):
    cases = {
        "DIAG1": ["sum"],
        "XLAB2": ["count"],
        "DRUGLAB1": ["sum", "count"],
        "lab1": [],
        "PROC1": [],
        None: [],
    }
    assert evaluate(spark, lambda _: codes.aggregation_kinds("value"), cases) == list(
        cases.values()
    )


def test_sparse_vector_preserves_full_precision(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 0.0]
    vector = (
        spark.range(1)
        .select(sparse_vector(9, F.lit([0, 2, 3, 8]), F.lit(numbers)))
        .first()[0]
    )
    assert (vector.size, vector.indices.tolist(), vector.values.tolist()) == (
        9,
        [0, 2, 3, 8],
        numbers,
    )
