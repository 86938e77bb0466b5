"""Evaluation metrics for hard 0/1 predictions, derived from a single aggregation of confusion counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.operators.ordered import running_sum, with_running_aggregates
from eventlearn.sources.folders import Scratch

COUNTS = ("tp", "fp", "fn", "tn")

# Class 1 is the positive class. Hard predictions give a ROC curve with a single operating point, so
# AUC is the mean recall of the two classes, and null if either class is absent.
FORMULAS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "auc": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
}
METRICS = tuple(FORMULAS)


def filter_binary_rows(
    df: DataFrame, label_col: str = "y_true", pred_col: str = "y_pred"
) -> DataFrame:
    """Return the rows whose label and prediction are both 0 or 1."""
    return df.where(f"{label_col} IN (0, 1) AND {pred_col} IN (0, 1)")


def compute_confusion_counts(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str = "y_true",
    pred_col: str = "y_pred",
) -> DataFrame:
    """Return the binary row count ``n`` and the four confusion counts per group. Supports streaming input."""
    outcomes = zip(COUNTS, [(1, 1), (0, 1), (1, 0), (0, 0)])
    count_exprs = [
        F.expr(f"count_if({label_col} = {t} AND {pred_col} = {p}) AS {name}")
        for name, (t, p) in outcomes
    ]
    return (
        filter_binary_rows(df, label_col, pred_col)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n"), *count_exprs)
    )


def compute_metrics(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str = "y_true",
    pred_col: str = "y_pred",
) -> DataFrame:
    """Return the confusion counts and all ``METRICS`` per group."""
    metric_exprs = [f"{formula} AS `{name}`" for name, formula in FORMULAS.items()]
    return compute_confusion_counts(df, keys, label_col, pred_col).selectExpr(
        "*", *metric_exprs
    )


def roc_points(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC curve points for each group that contains both classes.

    Point 0 is (0, 0) and point 2 is (1, 1). Point 1 is omitted if it coincides with either.
    """
    points_expr = """inline(array(struct(0 AS point_no, 0D AS fpr, 0D AS tpr),
                              struct(1 AS point_no, try_divide(fp, fp + tn) AS fpr, try_divide(tp, tp + fn) AS tpr),
                              struct(2 AS point_no, 1D AS fpr, 1D AS tpr)))"""
    points = counts.where("tp + fn > 0 AND fp + tn > 0").selectExpr(*keys, points_expr)
    return points.where("NOT (point_no = 1 AND fpr = tpr AND tpr IN (0, 1))")


def roc_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fp`` and their rates per group, using each distinct ``score`` as the ``threshold``.

    A rate is null if the group has no rows of that class.
    """
    by_score = scores.groupBy(*keys, F.col("score").alias("threshold"))
    label_counts = Scratch(scores.sparkSession).save(
        by_score.agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )
    sums_below = {"fn": running_sum("ones"), "tn": running_sum("zeros")}
    sums_above = {
        "ones_above": running_sum("ones").backwards(),
        "zeros_above": running_sum("zeros").backwards(),
    }
    counts = with_running_aggregates(
        label_counts, keys, ["threshold"], sums_below | sums_above
    )
    return counts.selectExpr(
        "*", "ones + ones_above AS tp", "zeros + zeros_above AS fp"
    ).selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "try_divide(fp, fp + tn) AS fpr",
        "try_divide(tp, tp + fn) AS tpr",
    )


def best_by_auc(
    reports: DataFrame, keys: Sequence[str], tolerance: float = 1e-12
) -> DataFrame:
    """Return the ``model_name`` with the highest ``auc`` per group, breaking ties within ``tolerance`` by name."""
    candidates = reports.where("auc IS NOT NULL").withColumn(
        "top", F.max("auc").over(Window.partitionBy(*keys))
    )
    best_models = candidates.groupBy(*keys).agg(
        F.expr(
            f"min(struct(model_name, auc, n)) FILTER (WHERE top - auc <= {tolerance}) AS winner"
        ),
        F.expr("count(*) AS n_models"),
    )
    return best_models.select(*keys, "winner.*", "n_models")


def paired_agreement(prediction_log: DataFrame) -> DataFrame:
    """For each pair of models, count the shared cases that both, only one or neither predicted correctly.

    Uses each model's latest prediction per case. Cases are first aggregated by their pattern of
    correct and incorrect predictions, so model pairs are generated per pattern rather than per case.
    """
    by_case_and_model = filter_binary_rows(prediction_log).groupBy(
        "case_id", "model_name"
    )
    latest_predictions = by_case_and_model.agg(
        F.expr("max(struct(scored_at, y_pred, y_true)) AS answer")
    )
    case_results = latest_predictions.groupBy("case_id").agg(
        F.expr(
            "sort_array(collect_list(struct(model_name, answer.y_pred = answer.y_true AS hit))) AS verdicts"
        )
    )
    pattern_counts = case_results.groupBy("verdicts").agg(F.expr("count(*) AS n"))
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(verdicts) AS (place, a)"
    ).selectExpr("n", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
    return pairs.groupBy(
        F.expr("a.model_name AS model_a"), F.expr("b.model_name AS model_b")
    ).agg(
        F.expr("sum(n) AS n_cases"),
        F.expr("sum(IF(a.hit AND b.hit, n, 0)) AS both_right"),
        F.expr("sum(IF(a.hit AND NOT b.hit, n, 0)) AS only_a_right"),
        F.expr("sum(IF(b.hit AND NOT a.hit, n, 0)) AS only_b_right"),
        F.expr("sum(IF(a.hit OR b.hit, 0, n)) AS both_wrong"),
    )
