"""Read and write SVMLight text, with one ``label id:value id:value`` line per example.

Spark's ``libsvm`` source fails on the first malformed line, rejects id 0 and writes a different number
format, so lines are read and written as text and converted with column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.values import (
    DECIMAL_PATTERN,
    prevent_pushdown,
    is_full_match,
    six_decimals,
)
from eventlearn.functions.vectors import sparse_vector
from eventlearn.sources.folders import resolve_save_mode


@dataclass(frozen=True)
class FeatureLayout:
    """The feature space of a file: ``width`` consecutive ids, starting at ``first_id``."""

    width: int = 3190
    first_id: int = 1

    def __post_init__(self):
        if self.width < 1 or self.first_id not in (0, 1):
            raise ValueError("width must be positive and first_id must be 0 or 1")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``file_name`` and ``line_text`` columns."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS line_text"
    )


def parse_lines(
    lines_df: DataFrame, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Parse each line, adding ``label``, zero-based ``positions``, ``feature_values`` and ``reason``.

    Comments are stripped, and blank or comment-only lines are dropped. ``reason`` is null for a
    valid line. Otherwise it is the first failed check among bad_label, bad_pair, id_out_of_range
    and id_order. Also supports streaming DataFrames.
    """
    last_id = layout.first_id + layout.width - 1
    body = F.expr("trim(substring_index(line_text, '#', 1))")
    fields = F.struct(
        F.expr("substring_index(_body, ' ', 1) AS label"),
        F.expr(
            "try_cast(regexp_extract_all(_body, ' ([0-9]++):') AS array<int>) AS ids"
        ),
        F.expr(
            "try_cast(regexp_extract_all(_body, ':([^ ]++)') AS array<double>) AS numbers"
        ),
        is_full_match("_body", f"[01](?: ++[0-9]++:{DECIMAL_PATTERN})*+").alias(
            "only_pairs"
        ),
    )
    non_empty_df = lines_df.withColumn("_body", prevent_pushdown(body)).where(
        "_body <> ''"
    )
    tokenized_df = non_empty_df.withColumn("_line", prevent_pushdown(fields))
    # An id that overflows int is cast to null, which sorts first.
    reason_sql = f"""CASE
        WHEN _line.label NOT IN ('0', '1') THEN 'bad_label'
        WHEN NOT _line.only_pairs THEN 'bad_pair'
        WHEN size(_line.ids) = 0 THEN NULL
        WHEN double('inf') IN (array_max(_line.numbers), -array_min(_line.numbers)) THEN 'bad_pair'
        WHEN (sort_array(_line.ids)[0] >= {layout.first_id}) IS NOT TRUE THEN 'id_out_of_range'
        WHEN array_max(_line.ids) > {last_id} THEN 'id_out_of_range'
        WHEN _line.ids <> sort_array(array_distinct(_line.ids)) THEN 'id_order' END"""
    return tokenized_df.withColumn(
        "reason", prevent_pushdown(F.expr(reason_sql))
    ).selectExpr(
        *lines_df.columns,
        "try_cast(_line.label AS int) AS label",
        f"transform(_line.ids, id -> id - {layout.first_id}) AS positions",
        "_line.numbers AS feature_values",
        "reason",
    )


def parse_unlabelled(
    lines_df: DataFrame, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Parse lines for scoring. Same as ``parse_lines``, but labels are optional and dropped from the output."""
    labelled_text = F.expr(
        "IF(line_text RLIKE '^ *+[^ #:]*+:', '0 ' || line_text, line_text)"
    )
    parsed_df = parse_lines(
        lines_df.withColumns(
            {"_original": F.col("line_text"), "line_text": labelled_text}
        ),
        layout,
    )
    return parsed_df.withColumn("line_text", F.col("_original")).drop(
        "_original", "label"
    )


def examples(
    parsed_df: DataFrame, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Return the valid rows with a sparse MLlib vector in ``features``."""
    vector = sparse_vector(layout.width, F.col("positions"), F.col("feature_values"))
    return (
        parsed_df.where("reason IS NULL")
        .drop("line_text", "reason")
        .withColumn("features", vector)
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their rejection ``reason``."""
    return parsed_df.where("reason IS NOT NULL").drop(
        "label", "positions", "feature_values"
    )


def format_line(label_col: str, ids_col: str, values_col: str) -> Column:
    """Format an example as an SVMLight line, with six-decimal values and a space after every token."""
    pairs = F.zip_with(
        ids_col,
        values_col,
        lambda feature_id, value: F.concat(
            feature_id.cast("string"), F.lit(":"), six_decimals(value)
        ),
    )
    return F.concat(F.concat_ws(" ", label_col, pairs), F.lit(" "))


def write_lines(
    sorted_df: DataFrame, text_col: str, path: str, overwrite: bool
) -> None:
    """Write a text column as UTF-8 part files. Reading them in file name order preserves the row order."""
    sorted_df.select(text_col).write.mode(
        resolve_save_mode(sorted_df.sparkSession, path, overwrite)
    ).text(path)
