"""Broadcast this package's objects to executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Unpickles as the wrapped value. Spark broadcasts use plain pickle, which only stores classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its class definitions. Workers reuse it, including any cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
