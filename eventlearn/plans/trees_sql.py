"""DuckDB SQL equivalents of the tree jobs that do not require fitting a full tree."""

_SAMPLES_CTE = (
    "samples AS (FROM regression_samples WHERE isfinite(y) AND len(features) = 10)"
)

_WITH_STATS = f"""
WITH {_SAMPLES_CTE},
readings AS (
    SELECT sample_id, segment_id, y, feature, CASE WHEN isfinite(reading) THEN reading END AS x,
           median(x) OVER (PARTITION BY segment_id, feature) AS middle
    FROM (SELECT *, unnest(range(10))::INT AS feature, unnest(features) AS reading FROM samples)),
stats AS (
    SELECT segment_id, feature, count(*) AS n, avg(y) AS mean_y, min(y) = max(y) AS constant_y,
           CASE WHEN count(x) = n AND min(x) < max(x) AND NOT constant_y THEN corr(x - middle, y) END AS r,
           CASE WHEN count(x) = n THEN max(middle) END AS threshold,
           CASE WHEN count(x) = n THEN count(*) FILTER (x <= middle) END AS n_left,
           avg(y) FILTER (x <= middle) AS left_mean, avg(y) FILTER (x > middle) AS right_mean
    FROM readings GROUP BY segment_id, feature),
winners AS (
    FROM (FROM stats WHERE n > 10 AND NOT constant_y AND n_left < n
          QUALIFY max(abs(r)) OVER (PARTITION BY segment_id) - abs(r) <= 1e-10)
    QUALIFY feature = min(feature) OVER (PARTITION BY segment_id))"""

TREE_LEAF_STATS = f"""
{_WITH_STATS} SELECT segment_id, n, mean_y, n <= 10 OR constant_y AS is_leaf FROM stats WHERE feature = 0"""

TREE_CORRELATIONS = (
    f"{_WITH_STATS} SELECT segment_id, feature, round(r, 10) AS correlation FROM stats"
)

TREE_RANK_FEATURES = f"""
SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT
          AS feature_rank
FROM ({TREE_CORRELATIONS})"""

TREE_MEDIANS = f"""
{_WITH_STATS} SELECT segment_id, feature, n, threshold, n_left, n_left < n IS TRUE AS can_split FROM stats"""

TREE_BEST_SPLIT = f"""
{_WITH_STATS}
SELECT s.segment_id, s.n, s.mean_y,
       CASE WHEN s.n <= 10 THEN 'small' WHEN s.constant_y THEN 'constant'
            WHEN w.feature IS NULL THEN 'no_candidate' ELSE 'split' END AS outcome,
       w.feature, w.threshold, w.n_left, w.left_mean, w.right_mean
FROM stats s LEFT JOIN winners w ON s.segment_id IS NOT DISTINCT FROM w.segment_id WHERE s.feature = 0"""

TREE_ROUTE_ROWS = f"""
{_WITH_STATS}
SELECT sample_id, w.segment_id, if(x <= threshold, 'L', 'R') AS side
FROM readings s JOIN winners w ON s.segment_id IS NOT DISTINCT FROM w.segment_id AND s.feature = w.feature"""


def _build_traversal_ctes(points_query: str) -> str:
    """Build the tree traversal CTEs, where ``ends`` holds the leaf each point reaches in each model.

    ``points_query`` must select ``id``, ``features`` and ``y``.
    """
    return f"""
starts AS (SELECT *, unnest((SELECT list(DISTINCT model_id) FROM tree_nodes)) AS model_id FROM ({points_query})),
walk AS (
    SELECT model_id, id, features, y, 0::BIGINT AS row_no FROM starts
    UNION ALL
    SELECT model_id, id, features, y, row_no + if(features[feature + 1] <= node_value, left_offset, right_offset)
    FROM walk JOIN tree_nodes USING (model_id, row_no) WHERE feature IS NOT NULL),
ends AS (FROM walk JOIN tree_nodes USING (model_id, row_no) WHERE feature IS NULL)"""


TREE_PREDICT = f"""
WITH RECURSIVE {_build_traversal_ctes("SELECT point_id AS id, features, NULL AS y FROM regression_points")}
SELECT model_id, id AS point_id, row_no AS leaf_row_no, node_value AS prediction
FROM starts LEFT JOIN ends USING (model_id, id)"""

TREE_LEAF_ERRORS = f"""
WITH RECURSIVE {_SAMPLES_CTE}, {_build_traversal_ctes("SELECT sample_id AS id, features, y FROM samples")}
SELECT model_id, row_no, count(y) AS n, avg(y) AS mean_y, sqrt(avg((y - leaf.node_value) ** 2)) AS rmse
FROM tree_nodes leaf LEFT JOIN ends USING (model_id, row_no) WHERE leaf.feature IS NULL GROUP BY ALL"""

TREE_NODE_PATHS = """
WITH RECURSIVE reached AS (
    SELECT *, '' AS path, NULL::BIGINT AS parent_row_no, [row_no] AS lineage FROM tree_nodes WHERE row_no = 0
    UNION ALL
    SELECT child.*, path || side, parent.row_no, list_append(lineage, child.row_no)
    FROM (SELECT *, unnest(['L', 'R']) AS side, row_no + unnest([left_offset, right_offset]) AS target
          FROM reached WHERE feature IS NOT NULL) parent
    JOIN tree_nodes child ON child.model_id = parent.model_id AND child.row_no = target),
below AS (
    SELECT model_id, row_no, count(*) AS n_leaves
    FROM (SELECT model_id, unnest(lineage) AS row_no FROM reached WHERE feature IS NULL) GROUP BY ALL)
SELECT model_id, row_no, path, length(path)::INT AS depth, parent_row_no, coalesce(n_leaves, 0) AS n_leaves
FROM reached LEFT JOIN below USING (model_id, row_no)"""
