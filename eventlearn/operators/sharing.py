"""Helpers for broadcasting read-only Python objects."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PortablePickle:
    """Unpickles as the wrapped object, even where this library is not installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(value))
