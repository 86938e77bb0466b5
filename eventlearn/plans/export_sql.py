"""DuckDB SQL equivalents of the SVMLight export jobs."""

from eventlearn.plans.inputs_sql import WITH_FEATURES

FORMAT_FEATURES = f"""
{WITH_FEATURES}
SELECT patient_id, label || ' ' || string_agg(printf('%d:%.6f ', feature_id, feature_value), ''
                                              ORDER BY feature_id, feature_value) AS line
FROM scaled GROUP BY patient_id, label"""

SVMLIGHT_WRITE = f"SELECT line FROM ({FORMAT_FEATURES})"

SVMLIGHT_WRITE_KEYED = (
    f"SELECT patient_id || ' ' || line AS keyed_line FROM ({FORMAT_FEATURES})"
)
