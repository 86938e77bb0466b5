"""DuckDB SQL equivalents of the ingestion jobs."""

from eventlearn.plans.inputs_sql import (
    DELIVERY_CTES,
    CLINICAL_CTES,
    build_parse_date_sql,
)

CSV_SCAN = f"WITH {DELIVERY_CTES} FROM delivered"

CSV_DELIVERY_AUDIT = f"""
WITH {DELIVERY_CTES}
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id FROM judged GROUP BY ALL"""

VALIDATE_CLINICAL_INPUTS = f"""
WITH {CLINICAL_CTES},
of_events AS (
    SELECT 'clinical_events' AS table_name, count(*) AS n_rows,
           count(*) - count(event_date) AS bad_date,
           count(*) FILTER (isfinite(event_value) IS NOT TRUE) AS missing_value,
           count(*) - count(idx) AS unknown_code,
           count(*) FILTER (regexp_matches(event_id, 'DIAG|DRUG|LAB') IS NOT TRUE) AS no_class,
           count(*) FILTER (regexp_matches(event_id, 'DIAG|DRUG') AND event_id LIKE '%LAB%') AS two_classes,
           count(*) FILTER (event_date > death_date) AS after_death
    FROM log LEFT JOIN event_feature_map USING (event_id) LEFT JOIN deaths USING (patient_id)),
of_notices AS (
    SELECT 'mortality_events' AS table_name, count(*) AS n_rows,
           count(*) - count({build_parse_date_sql("death_date")}) AS bad_date,
           count(*) - count(DISTINCT patient_id) AS repeated_patient,
           count(*) FILTER (patient_id NOT IN (SELECT patient_id FROM log)) AS no_events,
           count(*) FILTER (label IS DISTINCT FROM 1) AS label_not_one
    FROM mortality_events)
SELECT table_name, rule, violations, n_rows
FROM (UNPIVOT (FROM of_events UNION ALL BY NAME FROM of_notices)
      ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME rule VALUE violations)"""

ENCODE_EVENTS = f"""
WITH {CLINICAL_CTES}
SELECT patient_id, event_id, idx AS feature_id, event_date,
       CASE WHEN isfinite(event_value) THEN event_value END AS event_value
FROM log LEFT JOIN event_feature_map USING (event_id) WHERE event_date IS NOT NULL"""

SPLIT_EVENTS_BY_OUTCOME = """
SELECT if(patient_id IN (SELECT patient_id FROM mortality_events), 'deceased', 'alive') AS cohort,
       patient_id, event_id, event_date, event_value
FROM clinical_events"""

DROPPED_CODES = """
SELECT event_id, if(classed, 'not_in_dictionary', 'no_class') AS reason,
       count(*) AS n_events, count(DISTINCT patient_id) AS n_patients
FROM (SELECT *, regexp_matches(event_id, 'DIAG|DRUG|LAB') IS TRUE AS classed FROM clinical_events)
LEFT JOIN event_feature_map USING (event_id)
WHERE NOT classed OR idx IS NULL GROUP BY ALL"""
