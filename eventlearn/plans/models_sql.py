"""DuckDB SQL equivalents of the SVMLight loading jobs."""

from eventlearn.plans.inputs_sql import DECIMAL_PATTERN

_WITH_VALIDATED_LINES = f"""
WITH lines AS (
    SELECT 'train' AS dataset, * FROM svmlight_train UNION ALL SELECT 'validate', * FROM svmlight_validate),
split AS (
    SELECT *, [t FOR t IN string_split(split_part(line_text, '#', 1), ' ') IF t <> ''] AS tokens FROM lines),
numbers AS (
    SELECT *, [try_cast(split_part(t, ':', 1) AS DOUBLE) FOR t IN tokens[2:]] AS ids,
           [try_cast(split_part(t, ':', 2) AS DOUBLE) FOR t IN tokens[2:]] AS feature_values
    FROM split WHERE len(tokens) > 0),
judged AS (
    SELECT *, CASE
        WHEN tokens[1] NOT IN ('0', '1') THEN 'bad_label'
        WHEN len([t FOR t IN tokens[2:] IF NOT regexp_full_match(t, '[0-9]+:{DECIMAL_PATTERN}')]) > 0
          OR len([v FOR v IN feature_values IF isfinite(v) IS NOT TRUE]) > 0 THEN 'bad_pair'
        WHEN list_min(ids) < 1 OR list_max(ids) > 3190 THEN 'id_out_of_range'
        WHEN len([i FOR i IN range(1, len(ids)) IF ids[i] >= ids[i + 1]]) > 0 THEN 'id_order' END AS reason
    FROM numbers)"""

SVMLIGHT_READ = f"""
{_WITH_VALIDATED_LINES}
SELECT dataset, line_id, tokens[1]::INT AS label, [(id - 1)::INT FOR id IN ids] AS positions, feature_values
FROM judged WHERE reason IS NULL"""

SVMLIGHT_REJECTS = f"{_WITH_VALIDATED_LINES} SELECT dataset, line_id, reason FROM judged WHERE reason IS NOT NULL"
