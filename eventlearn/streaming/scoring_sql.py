"""DuckDB reference queries for the final output of the scoring streams."""

from eventlearn.plans.evaluation_sql import build_metrics_sql
from eventlearn.plans.trees_sql import TREE_PREDICT

STREAM_METRICS = f"SELECT * EXCLUDE (n) FROM ({build_metrics_sql('model_name, scored_at::DATE AS scored_on')})"

STREAM_TREE_PREDICT = f"""
SELECT point_id, prediction FROM ({TREE_PREDICT})
WHERE model_id = (SELECT model_id FROM tree_nodes GROUP BY model_id ORDER BY count(*) DESC, model_id LIMIT 1)"""
