"""Train, compare and apply mortality classifiers.

Only well-formed SVMLight lines are used. Missing features default to 0, and no rescaling is applied.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import classifiers, features, metrics
from eventlearn.operators.classifiers import ESTIMATORS, Trial, positive_score
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.skew import repartition_for_parallelism
from eventlearn.plans import inputs
from eventlearn.sources import svmlight
from eventlearn.sources.folders import JobOutput, Scratch, scratch_scope
from eventlearn.sources.svmlight import FeatureLayout
from eventlearn.sources.tables import read_table


def _parse_train_and_validation(
    spark: SparkSession, data_dir: str, layout: FeatureLayout
) -> DataFrame:
    train_lines, validation_lines = (
        inputs.read_svmlight_lines(spark, data_dir, name).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name in ("train", "validate")
    )
    return svmlight.parse_lines(train_lines.unionByName(validation_lines), layout)


@scratch_scope()
def svmlight_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Load both SVMLight tables into ``examples``, where ``features`` is each line's sparse vector.

    Malformed lines are written to ``quarantine``. Vectors are returned as arrays of positions and values.
    """
    out = JobOutput(spark, out_dir, overwrite)
    parsed_lines = Scratch(spark).save(
        _parse_train_and_validation(spark, data_dir, layout)
    )
    out.save("quarantine", svmlight.get_malformed_lines(parsed_lines))
    return out.save("examples", svmlight.examples(parsed_lines, layout)).drop(
        "features"
    )


def svmlight_rejects(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Return the malformed SVMLight lines, each with its first validation error."""
    return svmlight.get_malformed_lines(
        _parse_train_and_validation(spark, data_dir, layout)
    ).drop("line_text")


def _classify(
    spark: SparkSession, data_dir: str, model: str, layout: FeatureLayout
) -> DataFrame:
    fitted_model = classifiers.fit(
        inputs.examples(spark, data_dir, "train", layout), model
    )
    predictions = fitted_model.transform(
        inputs.examples(spark, data_dir, "validate", layout)
    )
    return predictions.withColumn("prediction", F.col("prediction").cast("int"))


def classify_logistic(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Train logistic regression (L2, C=1) and predict the validation examples."""
    return _classify(spark, data_dir, "logistic", layout).select(
        "line_id", "label", "prediction"
    )


def classify_svm(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Train a linear SVM (squared hinge, L2, C=1) and score the validation set; a positive margin predicts 1."""
    margin = positive_score("rawPrediction").alias("margin")
    return _classify(spark, data_dir, "svm", layout).select(
        "line_id", "label", margin, "prediction"
    )


def classify_tree(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Train a decision tree (Gini, depth 5) and predict the validation examples."""
    return _classify(spark, data_dir, "tree", layout).select(
        "line_id", "label", "prediction"
    )


def classify_gbt(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Train 50 gradient-boosted trees (learning rate 0.17, depth 6) and predict validation set probabilities."""
    probability = positive_score("probability").alias("probability")
    return _classify(spark, data_dir, "gbt", layout).select(
        "line_id", "label", probability, "prediction"
    )


def _parse_and_quarantine(
    lines: DataFrame, quarantine: JobOutput, name: str, layout: FeatureLayout
) -> DataFrame:
    parsed_lines = Scratch(lines.sparkSession).save(
        svmlight.parse_lines(repartition_for_parallelism(lines), layout)
    )
    quarantine.save(name, svmlight.get_malformed_lines(parsed_lines))
    return parsed_lines


def _evaluate_classifiers(
    train_lines: DataFrame, validation_lines: DataFrame, layout: FeatureLayout
) -> DataFrame:
    datasets = svmlight.examples(train_lines, layout), inputs.materialize_examples(
        validation_lines, layout
    )
    return classifiers.evaluate(*datasets, [Trial(model) for model in ESTIMATORS]).drop(
        "c", "fold"
    )


def compare_classifiers(
    spark: SparkSession,
    train_path: str,
    validate_path: str,
    quarantine_dir: str | None = None,
    overwrite: bool = False,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Train the four classifiers on one SVMLight text file or directory and evaluate them on another.

    Malformed lines are written to ``train`` and ``validate`` under ``quarantine_dir``.
    """
    quarantine = JobOutput(spark, quarantine_dir, overwrite)
    train_lines = _parse_and_quarantine(
        svmlight.read_lines(spark, train_path), quarantine, "train", layout
    )
    validation_lines = _parse_and_quarantine(
        svmlight.read_lines(spark, validate_path), quarantine, "validate", layout
    )
    return _evaluate_classifiers(train_lines, validation_lines, layout).drop("n_train")


def _write_training_text(
    spark: SparkSession,
    data_dir: str,
    path: str,
    overwrite: bool,
    horizon: Horizon,
    layout: FeatureLayout,
) -> None:
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    dictionary.require_one_to_one()
    scaled_features = features.scale(
        features.training_features(events, death_notices, dictionary, horizon),
        dictionary,
    )
    examples = features.collect_feature_arrays(
        dictionary.with_own_ids(scaled_features, layout.width), ["patient_id", "label"]
    )
    lines = examples.select(
        svmlight.format_line("label", "feature_ids", "feature_values").alias("line")
    )
    svmlight.write_lines(lines, "line", path, overwrite)


def mortality_model_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    train_path: str | None = None,
    horizon: Horizon = Horizon(),
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Extract features from the clinical tables, then train and evaluate the four classifiers.

    The features are written to ``train`` as SVMLight text. Pass that output as ``train_path`` to skip
    extraction on a rerun. If a code is both summed and counted, its count gets a separate feature id
    outside the layout's range. This widens the feature vectors, and the feature is 0 in the validation set.
    """
    out = JobOutput(spark, out_dir, overwrite)
    if train_path is None:
        train_path = out.path("train")
        _write_training_text(spark, data_dir, train_path, overwrite, horizon, layout)
    quarantine = JobOutput(spark, out.path("quarantine"), overwrite)
    extended_layout = replace(layout, width=2 * layout.width)
    train_lines = _parse_and_quarantine(
        svmlight.read_lines(spark, train_path), quarantine, "train", extended_layout
    )
    validation_lines = _parse_and_quarantine(
        read_table(spark, data_dir, "svmlight_validate"), quarantine, "validate", layout
    )
    (max_position,) = (
        train_lines.where("reason IS NULL").agg(F.max(F.array_max("positions"))).first()
    )
    report = _evaluate_classifiers(
        train_lines,
        validation_lines,
        replace(layout, width=max(layout.width, (max_position or 0) + 1)),
    )
    return report.selectExpr("model", "n_train", "n AS n_validate", *metrics.METRICS)


def _score_lines(
    lines: DataFrame,
    model_dirs: Mapping[str, str],
    out: JobOutput,
    layout: FeatureLayout,
) -> DataFrame:
    parsed_lines = Scratch(lines.sparkSession).save(
        svmlight.parse_unlabelled(repartition_for_parallelism(lines), layout)
    )
    out.save("quarantine", svmlight.get_malformed_lines(parsed_lines))
    examples = inputs.materialize_examples(parsed_lines, layout)
    model_predictions = [
        classifiers.predict_with_stored(path, examples).select(
            F.lit(name).alias("model"), "*"
        )
        for name, path in model_dirs.items()
    ]
    return out.save("predictions", reduce(DataFrame.unionByName, model_predictions))


@scratch_scope()
def score_with_stored_model(
    spark: SparkSession,
    model_dir: str,
    lines_path: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Score a Parquet table of labelled or unlabelled SVMLight ``line_text`` with a saved classifier.

    Writes ``predictions``, which retains the table's other columns, and ``quarantine``.
    """
    model_name = model_dir.rstrip("/").rpartition("/")[2]
    return _score_lines(
        spark.read.parquet(lines_path),
        {model_name: model_dir},
        JobOutput(spark, out_dir, overwrite),
        layout,
    )


@scratch_scope()
def predict_unlabelled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Train the four classifiers, save them under ``models``, then reload each to score the validation lines.

    Labels are optional when scoring. ``score`` is the probability of label 1, or the margin for the SVM.
    """
    out = JobOutput(spark, out_dir)
    trials = [Trial(model) for model in ESTIMATORS]
    model_dirs = {trial.model: out.path(f"models/{trial.model}") for trial in trials}
    for trial, (model, _) in classifiers.fit_trials(
        inputs.examples(spark, data_dir, "train", layout), trials
    ).items():
        classifiers.save(model, model_dirs[trial.model])
    return _score_lines(
        read_table(spark, data_dir, "svmlight_validate"), model_dirs, out, layout
    )


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Train logistic regression and write its coefficients to ``weights``, by feature id and clinical code.

    The intercept is stored under feature id ``layout.first_id - 1``.
    """
    fitted_model = classifiers.fit(
        inputs.examples(spark, data_dir, "train", layout), "logistic"
    )
    weights = classifiers.weights(spark, fitted_model).withColumn(
        "feature_id", F.col("position") + layout.first_id
    )
    weights_with_codes = weights.join(
        inputs.dictionary(spark, data_dir).entries, "feature_id", "left"
    )
    return JobOutput(spark, out_dir, overwrite).save(
        "weights", weights_with_codes.select("feature_id", "event_id", "weight")
    )


def _read_examples_with_folds(
    spark: SparkSession, data_dir: str, folds: int, layout: FeatureLayout
) -> DataFrame:
    return inputs.examples(spark, data_dir, "train", layout).withColumn(
        "fold", F.expr(f"int(pmod(line_id, {folds}))")
    )


def cross_validate_classifiers(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Compare the four classifiers by cross-validation. A line's fold is its id modulo ``folds``."""
    examples = _read_examples_with_folds(spark, data_dir, folds, layout)
    trials = [Trial(model, fold=fold) for model in ESTIMATORS for fold in range(folds)]
    return classifiers.evaluate(examples, examples, trials).drop("c", "n_train")


def tune_logistic(
    spark: SparkSession,
    data_dir: str,
    c_exponents: Sequence[int] = (-2, -1, 0, 1),
    folds: int = 3,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Grid-search the logistic model's C over powers of ten, using cross-validated AUC.

    Ties go to the smaller C. Only the best model is refitted on all folds and evaluated on the validation set.
    """
    examples = _read_examples_with_folds(spark, data_dir, folds, layout)
    trials = [
        Trial("logistic", 10.0**exponent, fold)
        for exponent in set(c_exponents)
        for fold in range(folds)
    ]
    metrics_by_c = classifiers.evaluate(examples, examples, trials).groupBy("c")
    cv_scores = Scratch(spark).save(
        metrics_by_c.agg(F.sum("n").alias("n_train"), F.avg("auc").alias("cv_auc"))
    )
    best_result = cv_scores.orderBy(F.desc("cv_auc"), "c").first()

    validation_examples = inputs.examples(spark, data_dir, "validate", layout)
    validation_metrics = classifiers.evaluate(
        examples, validation_examples, [Trial("logistic", best_result.c)]
    )
    return cv_scores.join(
        validation_metrics.selectExpr("c", "auc AS validate_auc"), "c", "left"
    ).selectExpr(
        "int(round(log10(c))) AS c_exponent",
        "n_train",
        "cv_auc",
        f"c = {best_result.c}D AS is_best",
        "validate_auc",
    )


def logistic_roc_curve(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Compute the logistic model's full ROC curve on the validation set, to choose a threshold other than 0.5.

    Each distinct probability is one threshold; examples at or above it are classified as positive.
    """
    predictions = _classify(spark, data_dir, "logistic", layout)
    scores = predictions.select(
        F.lit("logistic").alias("model"),
        "label",
        positive_score("probability").alias("score"),
    )
    return metrics.roc_curve(scores, ["model"]).drop("model")
