"""Broadcast this package's objects to executors that do not have the library installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
