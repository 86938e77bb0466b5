"""DuckDB SQL equivalents of the monitoring jobs."""

_BINARY_PREDICTIONS = "prediction_log WHERE y_true IN (0, 1) AND y_pred IN (0, 1)"


def build_metrics_sql(keys: str) -> str:
    """Build a query for all counts and metrics per group, each computed independently from the input rows."""
    return f"""
SELECT {keys}, count(*) AS n,
       count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
       count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
       avg((y_true = y_pred)::INT) AS accuracy,
       (avg(y_pred) FILTER (y_true = 1) + avg(1 - y_pred) FILTER (y_true = 0)) / 2 AS auc,
       coalesce(avg(y_true) FILTER (y_pred = 1), 0) AS "precision",
       coalesce(avg(y_pred) FILTER (y_true = 1), 0) AS recall,
       coalesce(2 * sum(y_true * y_pred) / nullif(sum(y_true + y_pred), 0), 0) AS f1
FROM {_BINARY_PREDICTIONS} GROUP BY ALL"""


METRICS_REPORT = build_metrics_sql("model_name")

METRICS_BY_SITE_MONTH = f"""
SELECT * EXCLUDE (tp, fp, fn, tn)
FROM ({build_metrics_sql("model_name, site, date_trunc('month', scored_at)::DATE AS month_start")})"""

ROC_POINTS = f"""
WITH rates AS (SELECT model_name, fp / (fp + tn) AS fpr, recall AS tpr FROM ({METRICS_REPORT}) WHERE auc IS NOT NULL)
SELECT model_name, 1 AS point_no, fpr, tpr FROM rates WHERE fpr + tpr NOT IN (0, 2)
UNION ALL SELECT model_name, 0, 0, 0 FROM rates
UNION ALL SELECT model_name, 2, 1, 1 FROM rates"""

BEST_MODEL_PER_SITE = f"""
WITH competing AS (
    SELECT *, max(auc) OVER (PARTITION BY site) - auc AS lag, count(*) OVER (PARTITION BY site) AS n_models
    FROM ({build_metrics_sql("site, model_name")}) WHERE auc IS NOT NULL)
SELECT site, model_name, auc, n, n_models FROM competing WHERE lag <= 1e-12
QUALIFY row_number() OVER (PARTITION BY site ORDER BY model_name) = 1"""

COMPARE_MODELS_PAIRED = f"""
WITH kept AS (
    SELECT case_id, model_name, y_true = y_pred AS hit FROM {_BINARY_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY case_id, model_name ORDER BY scored_at DESC, y_pred DESC, y_true DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong
FROM kept a JOIN kept b ON a.case_id = b.case_id AND a.model_name < b.model_name GROUP BY ALL"""

METRIC_ACCURACY = f"SELECT model_name, accuracy FROM ({METRICS_REPORT})"
METRIC_AUC = f"SELECT model_name, auc FROM ({METRICS_REPORT})"
METRIC_PRECISION = f'SELECT model_name, "precision" FROM ({METRICS_REPORT})'
METRIC_RECALL = f"SELECT model_name, recall FROM ({METRICS_REPORT})"
METRIC_F1 = f"SELECT model_name, f1 FROM ({METRICS_REPORT})"
