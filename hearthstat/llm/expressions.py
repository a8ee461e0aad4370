"""Array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def powers_of_two(size: Column) -> Column:
    """Return the array 1, 2, 4, ... up to the first power of two greater than or equal to ``size``."""
    exponents = sequence(lit(0), ceil(log2(greatest(size, lit(1)))).cast("int"))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array of longs in O(n log n); repeated appends would take O(n^2)."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    return aggregate(powers_of_two(array_size(values)), values, add_shifted)
