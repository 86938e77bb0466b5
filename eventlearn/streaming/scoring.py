"""Streaming jobs that score examples with stored models and monitor prediction metrics."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import classifiers, metrics
from eventlearn.operators.skew import repartition_for_parallelism
from eventlearn.operators.trees.predict import Forest
from eventlearn.plans import inputs
from eventlearn.sources import svmlight
from eventlearn.sources.folders import Scratch, write_once
from eventlearn.sources.store import Commit, Store, Table
from eventlearn.sources.svmlight import FeatureLayout
from eventlearn.sources.tables import stream_table
from eventlearn.streaming.runner import TriggerConfig, run_stream

DAILY_METRICS = Table(
    "daily_metrics",
    "model_name string, scored_on date, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, auc double, precision double, recall double, f1 double",
    key=("model_name", "scored_on"),
)
SCORES = Table("scores", "line_id bigint, probability double, prediction int")
QUARANTINE = Table("quarantine", "line_id bigint, line_text string, reason string")
PREDICTIONS = Table("predictions", "point_id bigint, prediction double")


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each model's daily confusion matrix and classification metrics as predictions arrive."""
    store = Store(spark, out_dir, [DAILY_METRICS])
    predictions_df = stream_table(
        spark, data_dir, "prediction_log", pace.files_per_batch
    )
    daily_metrics_df = metrics.compute_metrics(
        predictions_df.withColumn("scored_on", F.to_date("scored_at")),
        DAILY_METRICS.key,
    )
    run_stream(
        daily_metrics_df,
        store,
        lambda updates_df, commit: commit.upsert(DAILY_METRICS, updates_df),
        pace,
        "update",
    )
    return store.read(DAILY_METRICS)


def stream_classifier_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Score incoming SVMLight lines with a stored logistic regression model, and quarantine malformed lines.

    The model is trained and saved on the first run. A resumed job loads the same model.
    """
    store = Store(spark, out_dir, [SCORES, QUARANTINE])

    def train_and_save_model(path: str) -> None:
        classifiers.fit(
            inputs.examples(spark, data_dir, "train", layout), "logistic"
        ).save(path)

    model = LogisticRegressionModel.load(
        write_once(spark, f"{store.root}/model", train_and_save_model)
    )

    def score_batch(lines_df: DataFrame, commit: Commit) -> None:
        parsed_df = Scratch(spark).save(
            svmlight.parse_lines(repartition_for_parallelism(lines_df), layout)
        )
        scored_df = model.transform(svmlight.examples(parsed_df, layout))
        commit.append(
            SCORES,
            scored_df.withColumn(
                "probability", classifiers.positive_score("probability")
            ),
        )
        commit.append(QUARANTINE, svmlight.get_malformed_lines(parsed_df))

    run_stream(
        stream_table(spark, data_dir, "svmlight_validate", pace.files_per_batch),
        store,
        score_batch,
        pace,
    )
    return store.read(SCORES)


def stream_tree_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_id: int | None = None,
) -> DataFrame:
    """Score incoming query points with a stored tree. Defaults to the largest tree, breaking ties by lowest id."""
    store = Store(spark, out_dir, [PREDICTIONS])
    nodes_df = inputs.read_stored_trees(spark, data_dir)
    if model_id is None:
        largest_tree = (
            nodes_df.groupBy("model_id")
            .count()
            .orderBy(F.desc("count"), "model_id")
            .first()
        )
        if largest_tree is None:
            raise ValueError("There is no stored tree to predict with")
        model_id = largest_tree.model_id
    forest = Forest(nodes_df.where(F.col("model_id") == model_id))

    points_df = stream_table(spark, data_dir, "regression_points", pace.files_per_batch)
    points_df = points_df.select(
        "point_id", "features", F.lit(str(model_id)).alias("tree")
    )
    run_stream(
        points_df,
        store,
        lambda batch_df, commit: commit.append(PREDICTIONS, forest.predict(batch_df)),
        pace,
    )
    return store.read(PREDICTIONS)
