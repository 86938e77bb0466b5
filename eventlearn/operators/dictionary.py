"""The feature dictionary, which maps each event code to its index in the feature vector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.sizes import narrow_rows
from eventlearn.operators.skew import skew_aware_join


class Dictionary:
    """A feature dictionary with a precomputed size, which bounds any table with one row per code or feature."""

    def __init__(self, feature_map: DataFrame):
        self.entries = feature_map.selectExpr("idx AS feature_id", "event_id")
        self.size, self._broadcast_size = self.entries.agg(
            F.count("*"), narrow_rows(self.entries)
        ).first()

    def require_one_to_one(self) -> None:
        """Raise on duplicate or null codes or IDs, which would double-count events or conflate features."""
        n_ids, n_codes = self.entries.agg(
            F.count_distinct("feature_id"), F.count_distinct("event_id")
        ).first()
        if not n_ids == n_codes == self.size:
            raise ValueError(
                f"The dictionary is not one to one: {self.size} rows hold {n_ids} ids and {n_codes} codes"
            )

    def encode(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``feature_id`` to each event by an exact match on its code."""
        return skew_aware_join(
            events, self.entries, ["event_id"], how, table_rows=self._broadcast_size
        )

    def encode_by_kind(self, events: DataFrame) -> DataFrame:
        """Return one row per event and feature it contributes to, with ``feature_id`` and ``kind``.

        Codes are classified once per dictionary entry rather than once per event.
        """
        entries_by_kind = self.entries.withColumn(
            "kind", F.explode(codes.aggregation_kinds("event_id"))
        )
        return skew_aware_join(
            events,
            entries_by_kind,
            ["event_id"],
            table_rows=len(codes.KIND_MARKERS) * self._broadcast_size,
        )

    def with_own_ids(self, features: DataFrame, max_feature_id: int) -> DataFrame:
        """For codes that are both summed and counted, offset the count's ID by ``max_feature_id`` to make it unique."""
        both_kinds_flags = self.entries.select(
            "feature_id", codes.has_both_kinds("event_id").alias("_twofold")
        )
        unique_id = F.expr(
            f"feature_id + IF(_twofold AND kind = 'count', {max_feature_id}, 0)"
        )
        return (
            self.attach(features, both_kinds_flags)
            .withColumn("feature_id", unique_id)
            .drop("_twofold")
        )

    def attach(self, features: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join a lookup table with at most one row per ``feature_id`` in this dictionary."""
        return skew_aware_join(
            features, lookup_df, ["feature_id"], table_rows=self.size
        )
