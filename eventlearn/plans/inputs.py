"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.skew import repartition_for_parallelism
from eventlearn.sources import event_lines, svmlight
from eventlearn.sources.folders import Scratch
from eventlearn.sources.svmlight import FeatureLayout
from eventlearn.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_events")


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mortality_events")


def dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    return Dictionary(read_table(spark, data_dir, "event_feature_map"))


def read_clinical_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Dictionary]:
    """Read the clinical events, death notices and feature dictionary."""
    return (
        events(spark, data_dir),
        notices(spark, data_dir),
        dictionary(spark, data_dir),
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the delivered event CSV lines, adding a validation status to each."""
    return event_lines.parse_lines(
        repartition_for_parallelism(read_table(spark, data_dir, "event_csv_lines"))
    )


def read_svmlight_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the raw SVMLight lines of the ``train`` or ``validate`` dataset."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, f"svmlight_{dataset}")
    )


def materialize_examples(parsed_lines: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Materialize the feature vectors so that models do not re-parse the SVMLight text on every pass."""
    return Scratch(parsed_lines.sparkSession).save(
        svmlight.examples(parsed_lines, layout).drop("positions", "feature_values")
    )


def examples(
    spark: SparkSession, data_dir: str, dataset: str, layout: FeatureLayout
) -> DataFrame:
    """Load the ``train`` or ``validate`` dataset as ``line_id``, ``label`` and ``features`` columns."""
    return materialize_examples(
        svmlight.parse_lines(read_svmlight_lines(spark, data_dir, dataset), layout),
        layout,
    )


def read_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``tree_nodes`` and add a ``tree`` column holding the model id as a string."""
    return read_table(spark, data_dir, "tree_nodes").selectExpr(
        "*", "string(model_id) AS tree"
    )
