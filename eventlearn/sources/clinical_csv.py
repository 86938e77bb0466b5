"""Read the three CSV files of a clinical extract. Each has a header and may be a directory of part files."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.values import parse_date, parse_decimal
from eventlearn.sources.csv_files import CsvFormat, read_csv
from eventlearn.sources.folders import Scratch

# File names within an extract.
EVENTS_FILE = "events.csv"
NOTICES_FILE = "mortality_events.csv"
DICTIONARY_FILE = "event_feature_map.csv"


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_event(
    patient: Column, code: Column, description: Column, date: Column, value: Column
) -> Column:
    return _named_struct(
        patient_id=patient.try_cast("bigint"),
        event_id=F.nullif(code, F.lit("")),
        event_date=parse_date(date),
        event_value=parse_decimal(value),
    )


def _parse_death_notice(patient: Column, date: Column, label: Column) -> Column:
    return _named_struct(
        patient_id=patient.try_cast("bigint"),
        death_date=parse_date(date),
        label=label.try_cast("int"),
    )


def _parse_dictionary_entry(idx: Column, code: Column) -> Column:
    return _named_struct(idx=idx.try_cast("bigint"), event_id=F.nullif(code, F.lit("")))


def _get_reject_reason(record: Column, date: str) -> Column:
    return F.when(record["patient_id"].isNull(), "bad_patient_id").when(
        record[date].isNull(), "bad_date"
    )


_EVENTS_FORMAT = CsvFormat(
    ("patient_id", "event_id", "event_description", "timestamp", "value"),
    _parse_event,
    lambda row: _get_reject_reason(row, "event_date"),
)
_NOTICES_FORMAT = CsvFormat(
    ("patient_id", "timestamp", "label"),
    _parse_death_notice,
    lambda row: _get_reject_reason(row, "death_date"),
)
_DICTIONARY_FORMAT = CsvFormat(
    ("idx", "event_id"),
    _parse_dictionary_entry,
    lambda row: F.when(row["idx"].isNull(), "bad_idx"),
)


class ClinicalExtract:
    """A clinical extract, parsed once. Every record is accepted, is rejected, or fails the job.

    An event value that is not a finite decimal is parsed as null. A death notice without a valid date is rejected, but
    still marks the patient as deceased. Any other malformed notice or dictionary entry fails the job, since it would
    make other rows incorrect.
    """

    def __init__(self, spark: SparkSession, extract_dir: str):
        self._scratch = Scratch(spark)

        def read_file(file_name: str, csv_format: CsvFormat) -> DataFrame:
            return read_csv(
                self._scratch, spark.read.text(f"{extract_dir}/{file_name}"), csv_format
            )

        files = (
            (DICTIONARY_FILE, _DICTIONARY_FORMAT),
            (NOTICES_FILE, _NOTICES_FORMAT),
            (EVENTS_FILE, _EVENTS_FORMAT),
        )
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(read_file), *file)
                for file in files
            ]
            entries, notices, events = (future.result() for future in futures)
        self.rejected_events = _get_rejected_records(events)
        self.rejected_notices = _get_rejected_records(notices)
        if (
            malformed := _get_rejected_records(entries)
            .union(self.rejected_notices)
            .where("status != 'bad_date'")
            .first()
        ):
            raise ValueError(
                f"{malformed.file_name} has an unreadable record ({malformed.status}): {malformed.raw_text[:200]}"
            )
        self.events = events.where("status = 'good'").select("record.*")
        self.notices = notices.select("record.*")
        self.feature_map = entries.select("record.*")

    def release(self) -> None:
        self._scratch.release_all()


def _get_rejected_records(records: DataFrame) -> DataFrame:
    return records.where("status != 'good'").drop("record")
