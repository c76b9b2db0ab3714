"""Array expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    transform,
    zip_with,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays that contain no nulls."""
    return (
        array_position(
            array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False),
            False,
        )
        - 1
    )
