"""Parse and validate incoming event files line by line, so that a malformed record never fails a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.csv_fields import with_csv_fields
from eventlearn.functions.values import (
    MISSING_TOKENS,
    parse_date,
    parse_decimal,
    parse_id,
)

HEADER = "patient_id,event_id,event_description,timestamp,value"
RECORD_COLUMNS = (
    "patient_id",
    "event_id",
    "event_description",
    "event_date",
    "event_value",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into five typed columns and add a validation ``status``.

    The status is the first match among header, blank, bad_fields, bad_patient_id, bad_date,
    bad_value and good. The columns are only meaningful on valid lines, where empty strings and missing
    values are null. Also supports streaming DataFrames.
    """
    line = F.col("line_text")
    patient, code, description, date, value = (
        F.get("_fields", position) for position in range(5)
    )
    parsed = with_csv_fields(lines, "line_text", 5).withColumns(
        {
            "patient_id": parse_id(patient),
            "event_id": F.nullif(code, F.lit("")),
            "event_description": F.nullif(description, F.lit("")),
            "event_date": parse_date(date),
            "event_value": parse_decimal(value),
        }
    )
    status = (
        F.when(line == HEADER, "header")
        .when(line == "", "blank")
        .when(F.isnull("_fields"), "bad_fields")
        .when(F.isnull("patient_id"), "bad_patient_id")
        .when(F.isnull("event_date"), "bad_date")
        .when(F.isnull("event_value") & ~value.isin(*MISSING_TOKENS), "bad_value")
        .otherwise("good")
    )
    return parsed.withColumn("status", status).drop("_fields")


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed events from valid lines, each with its ``line_id``."""
    return parsed.where("status = 'good'").select("line_id", *RECORD_COLUMNS)


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source and reject reason. Headers and blank lines are excluded."""
    malformed = parsed.where("status NOT IN ('good', 'header', 'blank')")
    return malformed.select("line_id", "file_name", "line_text", "status")
