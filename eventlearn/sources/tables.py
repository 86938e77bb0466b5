"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "clinical_events": (
        "patient_id bigint, event_id string, event_description string, event_date string, event_value double"
    ),
    "mortality_events": "patient_id bigint, death_date string, label int",
    "event_feature_map": "idx bigint, event_id string",
    "event_csv_lines": "line_id bigint, file_name string, line_text string",
    "svmlight_train": "line_id bigint, line_text string",
    "svmlight_validate": "line_id bigint, line_text string",
    "prediction_log": (
        "case_id bigint, model_name string, site string, scored_at timestamp_ntz, y_true int, y_pred int"
    ),
    "regression_samples": "sample_id bigint, segment_id bigint, features array<double>, y double",
    "regression_points": "point_id bigint, segment_id bigint, features array<double>",
    "tree_nodes": (
        "model_id bigint, row_no bigint, feature int, node_value double, "
        "left_offset bigint, right_offset bigint"
    ),
    "agent_observations": (
        "agent_id bigint, seq bigint, episode bigint, state_no int, action_no int, reward double, "
        "received_at timestamp_ntz"
    ),
    "q_priors": "agent_id bigint, state_no int, action_no int, q double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
