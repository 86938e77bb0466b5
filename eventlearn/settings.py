"""Size limits that control how work is distributed. They affect query plans, but not exact results.

Each one can be set on the session, for example ``--conf spark.eventlearn.rowsPerTask=1000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Target rows per task for a single key. A skewed key with more rows can be split across several tasks.
ROWS_PER_TASK = Limit("spark.eventlearn.rowsPerTask", 250_000)

# Target rows per shuffle partition for large sorts and aggregations, regardless of the session's partition count.
ROWS_PER_PARTITION = Limit("spark.eventlearn.rowsPerPartition", 250_000)

# Maximum number of rows in a broadcast table. Each row counts once per 128 bytes, rounded up.
BROADCAST_ROWS = Limit("spark.eventlearn.broadcastRows", 1_000_000)

# An agent whose log needs more Q updates than this is replayed in parallel slices. Each slice runs several
# times, so this is only worthwhile when a single task would take 30 seconds or more.
UPDATES_PER_TASK = Limit("spark.eventlearn.updatesPerTask", 50_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
