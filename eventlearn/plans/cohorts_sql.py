"""DuckDB SQL equivalents of the cohort jobs."""

from eventlearn.plans.inputs_sql import WITH_FEATURES

LABEL_PATIENTS = """
SELECT DISTINCT patient_id, (patient_id IN (SELECT patient_id FROM mortality_events))::INT AS label
FROM clinical_events"""

INDEX_DATES = f"{WITH_FEATURES} FROM patients WHERE index_date IS NOT NULL"

OBSERVATION_WINDOW = f"""
{WITH_FEATURES}
SELECT log.* FROM log JOIN patients USING (patient_id) WHERE index_date - event_date BETWEEN 0 AND 2000"""

WINDOW_SWEEP = f"""
{WITH_FEATURES},
grid AS (SELECT gap_days, unnest([365, 1000, 2000]) AS window_days FROM unnest([7, 30, 90]) g(gap_days)),
events AS (
    SELECT patient_id, label, event_id, index_date - event_date AS age
    FROM log JOIN event_feature_map USING (event_id) JOIN patients USING (patient_id)
    WHERE isfinite(event_value) AND regexp_matches(event_id, 'DIAG|DRUG|LAB'))
SELECT gap_days, window_days, count(patient_id) AS n_events, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT patient_id) FILTER (label = 1) AS n_deceased, count(DISTINCT event_id) AS n_features,
       count(DISTINCT patient_id || ' ' || event_id) AS n_cells
FROM grid LEFT JOIN events ON age + label * (30 - gap_days) BETWEEN 0 AND window_days GROUP BY ALL"""

_WITH_ATTRITION_STAGE = f"""
{WITH_FEATURES},
progress AS (
    SELECT patient_id, label, index_date, CASE
        WHEN event_date IS NULL THEN 1
        WHEN (index_date - event_date BETWEEN 0 AND 2000) IS NOT TRUE THEN 2
        WHEN isfinite(event_value) IS NOT TRUE THEN 3
        WHEN regexp_matches(event_id, 'DIAG|DRUG|LAB') IS NOT TRUE THEN 4
        WHEN idx IS NULL THEN 5 ELSE 6 END AS reached
    FROM log JOIN patients USING (patient_id) LEFT JOIN event_feature_map USING (event_id))"""

COHORT_ATTRITION = f"""
{_WITH_ATTRITION_STAGE},
stages AS (
    SELECT stage, place, unnest([0, 1]) AS label
    FROM unnest(['read', 'dated', 'in_window', 'valued', 'classed', 'mapped']) WITH ORDINALITY s(stage, place))
SELECT stage, stages.label, count(patient_id) AS n_events, count(DISTINCT patient_id) AS n_patients
FROM stages LEFT JOIN progress ON progress.label = stages.label AND reached >= place GROUP BY ALL"""

EXCLUDED_PATIENTS = f"""
{_WITH_ATTRITION_STAGE}
SELECT patient_id, label, CASE WHEN index_date IS NULL THEN 'no_index_date'
                               WHEN max(reached) < 3 THEN 'empty_window' ELSE 'no_usable_event' END AS reason
FROM progress GROUP BY patient_id, label, index_date HAVING max(reached) < 6"""
