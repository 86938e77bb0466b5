"""Ingest clinical records and report on data quality before feature extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.values import finite_or_null
from eventlearn.operators import cohort, quality
from eventlearn.operators.skew import skew_aware_join
from eventlearn.plans import inputs
from eventlearn.sources import event_lines
from eventlearn.sources.folders import JobOutput, Scratch, scratch_scope


@scratch_scope()
def csv_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load delivered CSV lines into the typed ``events`` table; malformed lines go to ``quarantine``."""
    out = JobOutput(spark, out_dir, overwrite)
    parsed_lines = Scratch(spark).save(inputs.read_deliveries(spark, data_dir))
    out.save("quarantine", event_lines.get_malformed_lines(parsed_lines))
    return out.save("events", event_lines.get_valid_records(parsed_lines))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line id for each delivered file and parse status."""
    lines_by_status = inputs.read_deliveries(spark, data_dir).groupBy(
        "file_name", "status"
    )
    return lines_by_status.agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def validate_clinical_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per validation rule, the input rows that are ambiguous or that feature extraction would reject or drop."""
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    event_violations = quality.event_violations(events, notices, dictionary)
    return event_violations.unionByName(quality.notice_violations(events, notices))


def encode_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the event log to a compact ``events`` table, with parsed dates and dictionary-encoded feature ids.

    Unknown codes are kept with a null feature id. Rows without a valid date go to ``quarantine``.
    """
    out = JobOutput(spark, out_dir, overwrite)
    events = inputs.events(spark, data_dir)
    out.save("quarantine", cohort.find_invalid_rows(events, "event_date"))
    dated_events = cohort.with_dates(events).where("event_date IS NOT NULL")
    encoded_events = inputs.dictionary(spark, data_dir).encode(dated_events, "left")
    finite_value = finite_or_null("event_value").alias("event_value")
    return out.save(
        "events",
        encoded_events.select(
            "patient_id", "event_id", "feature_id", "event_date", finite_value
        ),
    )


def split_events_by_outcome(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the events unchanged, partitioned into ``events/cohort=deceased`` and ``events/cohort=alive``."""
    deceased_patients = (
        inputs.notices(spark, data_dir)
        .selectExpr("patient_id", "'deceased' AS cohort")
        .distinct()
    )
    events_with_cohort = skew_aware_join(
        inputs.events(spark, data_dir), deceased_patients, cohort.PATIENT_KEYS, "left"
    ).selectExpr(
        "coalesce(cohort, 'alive') AS cohort",
        "patient_id",
        "event_id",
        "event_date",
        "event_value",
    )
    return JobOutput(spark, out_dir, overwrite).save(
        "events", events_with_cohort, partition_by=["cohort"]
    )


def dropped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that cannot be mapped to features, with counts of the affected events and patients."""
    encoded_events = inputs.dictionary(spark, data_dir).encode(
        inputs.events(spark, data_dir), "left"
    )
    reason = F.when(~codes.is_classified("event_id"), "no_class").when(
        F.isnull("feature_id"), "not_in_dictionary"
    )
    dropped_events = encoded_events.withColumn("reason", reason).where(
        "reason IS NOT NULL"
    )
    return dropped_events.groupBy("event_id", "reason").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
