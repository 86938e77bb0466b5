"""Export training examples in SVMLight format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import features
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.ordered import with_global_row_number
from eventlearn.plans.extraction import build_features
from eventlearn.sources import clinical_csv, svmlight
from eventlearn.sources.folders import JobOutput


def _format_svmlight_lines(examples: DataFrame) -> DataFrame:
    line = svmlight.format_line("label", "feature_ids", "feature_values")
    return examples.select("patient_id", line.alias("line"))


def _with_keyed_line(lines: DataFrame) -> DataFrame:
    return lines.withColumn("keyed_line", F.concat_ws(" ", "patient_id", "line"))


def feature_job(
    spark: SparkSession,
    input_dir: str,
    lines_path: str,
    keyed_lines_path: str,
    quarantine_dir: str | None = None,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Convert a directory of clinical CSV files to SVMLight text, with and without patient ids.

    Both outputs are directories of part files sorted by ascending patient id, and a rerun overwrites them.
    Records that are malformed or lack a patient id or a valid date go to ``events`` and ``notices`` in the
    quarantine directory, with their source file and raw text. An undated notice still marks its patient as
    deceased. Returns the numbered lines.
    """
    extract = clinical_csv.ClinicalExtract(spark, input_dir)
    dictionary = Dictionary(extract.feature_map)
    dictionary.require_one_to_one()

    quarantine = JobOutput(spark, quarantine_dir, overwrite=True)
    quarantine.save("events", extract.rejected_events)
    quarantine.save("notices", extract.rejected_notices)

    raw_features = features.training_features(
        extract.events, extract.notices, dictionary, horizon
    )
    examples = features.collect_feature_arrays(
        features.scale(raw_features, dictionary), ["patient_id", "label"]
    )
    lines = _with_keyed_line(
        with_global_row_number(
            _format_svmlight_lines(examples), ["patient_id"], "line_no"
        )
    )
    extract.release()
    svmlight.write_lines(lines, "line", lines_path, overwrite=True)
    svmlight.write_lines(lines, "keyed_line", keyed_lines_path, overwrite=True)
    return lines.select("patient_id", "line_no", "line", "keyed_line")


def format_features(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Format each patient's training example as an SVMLight line, without writing any output."""
    return _format_svmlight_lines(build_features(spark, data_dir, horizon))


def _write_and_read_lines(lines: DataFrame, column: str, out: JobOutput) -> DataFrame:
    path = out.path(f"{column}s")
    svmlight.write_lines(lines.orderBy("patient_id"), column, path, out.overwrite)
    return lines.sparkSession.read.text(path).toDF(column)


def svmlight_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build examples from the Parquet tables, write them to ``lines`` in SVMLight format, and read them back."""
    return _write_and_read_lines(
        format_features(spark, data_dir), "line", JobOutput(spark, out_dir, overwrite)
    )


def svmlight_write_keyed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write SVMLight lines prefixed with the patient id to ``keyed_lines``, and read them back."""
    lines = _with_keyed_line(format_features(spark, data_dir))
    return _write_and_read_lines(
        lines, "keyed_line", JobOutput(spark, out_dir, overwrite)
    )
