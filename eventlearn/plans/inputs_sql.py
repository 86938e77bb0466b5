"""Common table expressions (CTEs) shared by the jobs' DuckDB queries."""

DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def build_parse_date_sql(date_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({date_expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     AND {date_expr} NOT LIKE '0000%' THEN try_cast({date_expr} AS DATE) END"""


# ``log`` has parsed dates; ``deaths`` has one row per deceased patient.
CLINICAL_CTES = f"""
log AS (
    SELECT patient_id, event_id, {build_parse_date_sql("event_date")} AS event_date, event_value FROM clinical_events),
deaths AS (
    SELECT patient_id, min({build_parse_date_sql("death_date")}) AS death_date FROM mortality_events GROUP BY ALL),
classes(kind, marker) AS (VALUES ('sum', 'DIAG|DRUG'), ('count', 'LAB'))"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 5)

# ``judged`` adds a validation status to each CSV line; ``delivered`` holds the valid records.
DELIVERY_CTES = f"""
fields AS (
    SELECT *, regexp_full_match(line_text, '{_RECORD_PATTERN}') AS is_record,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN [{", ".join(f"regexp_extract(line_text, '^{_RECORD_PATTERN}$', {i})" for i in range(1, 6))}]] AS f
    FROM event_csv_lines),
judged AS (
    SELECT *, CASE
        WHEN line_text = 'patient_id,event_id,event_description,timestamp,value' THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN NOT is_record THEN 'bad_fields'
        WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_patient_id'
        WHEN {build_parse_date_sql("f[4]")} IS NULL THEN 'bad_date'
        WHEN f[5] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN 'good'
        WHEN regexp_full_match(f[5], '{DECIMAL_PATTERN}') AND isfinite(try_cast(f[5] AS DOUBLE)) THEN 'good'
        ELSE 'bad_value' END AS status
    FROM fields),
delivered AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS patient_id, nullif(f[2], '') AS event_id,
           nullif(f[3], '') AS event_description, try_cast(f[4] AS DATE) AS event_date,
           CASE WHEN regexp_full_match(f[5], '{DECIMAL_PATTERN}') THEN try_cast(f[5] AS DOUBLE) END AS event_value
    FROM judged WHERE status = 'good')"""

# Union of the base event log and the valid delivered records.
EXTENDED_LOG_CTE = """
extended AS (FROM log UNION ALL SELECT patient_id, event_id, event_date, event_value FROM delivered)"""


def build_feature_events_sql(events_table: str) -> str:
    """Build a query with one row per event and matching feature, including the ``amount`` to aggregate."""
    return f"""
    SELECT patient_id, event_date, idx AS feature_id, kind, if(kind = 'sum', event_value, 1) AS amount
    FROM {events_table} JOIN event_feature_map USING (event_id) JOIN classes ON regexp_matches(event_id, marker)
    WHERE isfinite(event_value)"""


def build_extraction_ctes(events_table: str = "log") -> str:
    """Build the feature extraction CTEs: ``patients`` with index dates, then ``raw`` and ``scaled`` features."""
    return f"""
patients AS (
    SELECT patient_id, 1 AS label, death_date - 30 AS index_date FROM deaths
    UNION ALL
    SELECT patient_id, 0, max(event_date) FROM {events_table} ANTI JOIN deaths USING (patient_id) GROUP BY ALL),
usable AS ({build_feature_events_sql(events_table)}),
raw AS (
    SELECT patient_id, label, feature_id, kind, sum(amount) AS raw_value
    FROM usable JOIN patients USING (patient_id)
    WHERE index_date - event_date BETWEEN 0 AND 2000 GROUP BY ALL),
scaled AS (
    SELECT *, max(raw_value) OVER (PARTITION BY feature_id) AS max_value,
           if(max_value = 0, 0, raw_value / max_value) AS feature_value
    FROM raw)"""


WITH_FEATURES = f"WITH {CLINICAL_CTES}, {build_extraction_ctes()}"
