"""Helpers for building complex array expressions evaluated within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would recompute it per element in a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a cheap array expression with a Hillis-Steele scan."""

    def scan_step(acc: Column, power: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - F.pow(2, power).cast("int"))
            return coalesce(combine(previous, value), value)

        return transform(acc, combine_with_previous)

    powers = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(powers, values, scan_step)
