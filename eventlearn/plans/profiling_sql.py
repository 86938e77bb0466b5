"""DuckDB SQL equivalent of the only profiling job with exact results."""

from eventlearn.plans.inputs_sql import WITH_FEATURES

FEATURE_LABEL_CORRELATIONS = f"""
{WITH_FEATURES},
sums AS (
    SELECT feature_id, kind, count(*) AS n_patients, min(feature_value) AS low, max(feature_value) AS high,
           sum(feature_value) AS sx, sum(feature_value ** 2) AS sxx, sum(feature_value * label) AS sxy,
           (SELECT count(DISTINCT patient_id) FROM scaled) AS n,
           (SELECT count(DISTINCT patient_id) FROM scaled WHERE label = 1) AS sy
    FROM scaled GROUP BY feature_id, kind)
SELECT feature_id, kind, n_patients,
       CASE WHEN sy NOT IN (0, n) AND NOT (low = high AND (n_patients = n OR high = 0))
            THEN round((n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * sy * (n - sy)), 10) END AS correlation
FROM sums"""
