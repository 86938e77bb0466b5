"""Read CSV files in parallel splits, with support for multiline quoted fields and malformed records.

Spark's reader processes a multiline file in one task, and an unterminated quote consumes the records after it. This
reader first validates each line independently. It then merges the lines from an opening quote to the next closing
quote, but only if the result is a well-formed record. All other malformed lines are rejected as is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventlearn.functions.csv_fields import FIELD, QUOTED_TEXT, with_csv_fields
from eventlearn.functions.values import is_full_match
from eventlearn.operators.skew import skew_aware_join
from eventlearn.sources.folders import Scratch

# A quoted field that spans more lines than this is treated as unterminated.
MAX_RECORD_LINES = 100_000

_MULTILINE_START_PATTERN = f'(?:{FIELD},)*+"{QUOTED_TEXT}'
_MULTILINE_END_PATTERN = f'{QUOTED_TEXT}"(?:,{FIELD})*+'


@dataclass(frozen=True)
class CsvFormat:
    """The expected header and parsing rules of a CSV file.

    ``convert`` parses the fields into a struct, and ``fault`` returns its reject reason, or null if it is valid.
    """

    header: tuple[str, ...]
    convert: Callable[..., Column]
    fault: Callable[[Column], Column]


def read_csv(scratch: Scratch, text_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return one row per CSV record in the files scanned by ``text_df``. Each file must begin with the header.

    ``status`` is good, bad_fields or the format's reject reason. ``record`` is the parsed struct. Invalid records
    also retain their ``raw_text``. Line breaks inside a field are normalized to line feeds.
    """
    source_columns = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
    ]
    lines = _parse_and_validate(
        text_df.selectExpr(
            *source_columns,
            "monotonically_increasing_id() AS line",
            "value AS raw_text",
        ),
        csv_format,
    )
    raw_text = F.col("raw_text")
    # Keep a valid line's text only if it could be part of a multiline field, i.e. it has no quoted field of its own.
    retained_text = F.when(
        (F.col("status") != "good")
        | ~raw_text.contains('"')
        | is_full_match(raw_text, QUOTED_TEXT),
        raw_text,
    )
    has_odd_quotes = (F.col("status") == "bad_fields") & (
        F.regexp_count(raw_text, F.lit('"')) % 2 == 1
    )
    lines = scratch.save(
        lines.withColumns({"odd_quotes": has_odd_quotes, "raw_text": retained_text})
    )

    agg_exprs = [
        "min(line) first",
        "count(*) n",
        "min(IF(status = 'header', line, NULL)) header",
        "max(odd_quotes) odd",
    ]
    splits = sorted(
        lines.groupBy("file_name", "split").agg(*map(F.expr, agg_exprs)).collect()
    )
    for split in splits:
        if split.split == 0 and split.header != split.first:
            raise ValueError(
                f"{split.file_name} does not begin with the header {','.join(csv_format.header)}"
            )
    if any(split.odd for split in splits):
        numbered_lines = _assign_global_line_numbers(lines, splits)
        multiline_records = scratch.save(
            _merge_multiline_records(numbered_lines, csv_format)
        )
        merged_lines = multiline_records.selectExpr(
            "explode(sequence(opening, closing)) AS line"
        )
        # Valid lines, the vast majority, can skip the anti join unless a multiline field contains one.
        is_standalone = (F.col("status") == "good") & F.lit(
            multiline_records.where("holds_good_line").isEmpty()
        )
        unmerged_lines = skew_aware_join(
            numbered_lines.where(~is_standalone), merged_lines, ["line"], "left_anti"
        ).select(lines.columns)
        lines = (
            lines.where(is_standalone)
            .union(unmerged_lines)
            .unionByName(multiline_records, allowMissingColumns=True)
        )
    return lines.where("status NOT IN ('header', 'blank')").select(
        "file_name", "raw_text", "status", "record"
    )


def _parse_and_validate(text_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    fields = [F.get("_fields", position) for position in range(len(csv_format.header))]
    parsed = with_csv_fields(text_df, "raw_text", len(fields)).withColumn(
        "record", csv_format.convert(*fields)
    )
    status = (
        F.when(F.col("raw_text") == "", "blank")
        .when(F.isnull("_fields"), "bad_fields")
        .when(F.col("_fields") == F.lit(list(csv_format.header)), "header")
        .otherwise(F.coalesce(csv_format.fault(F.col("record")), F.lit("good")))
    )
    return parsed.withColumn("status", status).drop("_fields")


def _assign_global_line_numbers(lines: DataFrame, splits: Sequence[Row]) -> DataFrame:
    """Renumber ``line`` consecutively across splits, leaving a gap between files that no record can span."""
    gaps = [2 * MAX_RECORD_LINES if split.split == 0 else 0 for split in splits]
    split_ends = accumulate(gap + split.n for gap, split in zip(gaps, splits))
    offsets = [
        split.asDict() | {"shift": end - split.n - split.first}
        for split, end in zip(splits, split_ends)
    ]
    offsets = lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets).select(["file_name", "split", "shift"])
    )
    lines_with_offsets = skew_aware_join(
        lines, offsets, ["file_name", "split"], table_rows=len(splits)
    )
    return lines_with_offsets.withColumn("line", F.expr("line + shift"))


def _merge_multiline_records(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Merge the lines from ``opening`` to ``closing`` into records, dropping invalid ones that overlap a valid one."""
    bucket_expr = f"line DIV {MAX_RECORD_LINES}"
    odd_quote_lines = lines.where("odd_quotes").select(
        "line",
        F.when(
            is_full_match("raw_text", _MULTILINE_START_PATTERN), F.col("line")
        ).alias("opens"),
        is_full_match("raw_text", _MULTILINE_END_PATTERN).alias("closes"),
        F.expr(f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS zone"),
    )
    spans = odd_quote_lines.withColumn(
        "opening", F.lag("opens").over(Window.partitionBy("zone").orderBy("line"))
    )
    spans = spans.where(
        f"closes AND zone = {bucket_expr} AND line - opening < {MAX_RECORD_LINES}"
    )
    spans = spans.selectExpr(
        "opening", "line AS closing", "explode(sequence(opening, line)) AS line"
    )
    span_lines = skew_aware_join(lines, spans, ["line"])
    merged = span_lines.groupBy("file_name", "opening", "closing").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(line, raw_text))).raw_text, '\n') AS raw_text"
        ),
        F.expr("count(raw_text) = count(*) AS quotable"),
        F.expr("max(status = 'good') AS holds_good_line"),
    )
    parsed = _parse_and_validate(merged.where("quotable"), csv_format)
    valid_records = parsed.where("status = 'good'")
    invalid_records = parsed.where(
        "status NOT IN ('good', 'bad_fields') AND NOT holds_good_line"
    )
    for invalid_key, valid_key in (("opening", "closing"), ("closing", "opening")):
        invalid_records = invalid_records.join(
            valid_records.select(F.col(valid_key).alias(invalid_key)),
            invalid_key,
            "left_anti",
        )
    return valid_records.unionByName(invalid_records)
