"""Parse numbers from dirty strings and scale them. These helpers never raise, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    struct,
    substring_index,
    when,
)

INTEGER_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse a string column as an integer, truncating decimals; null if invalid or out of range."""
    integer_part = substring_index(column, ".", 1).try_cast(data_type)
    return when(col(column).rlike(INTEGER_PATTERN), integer_part)


def parse_double(column: str) -> Column:
    """Parse a string column as a finite double; null otherwise, including for 'NaN' and 'inf'."""
    text = col(column)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def evaluate_once(*columns: Column) -> Column:
    """Project named columns so that Spark does not re-evaluate them in each downstream filter."""
    return inline_outer(array(struct(*columns)))


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp a value to [low, high]. Null maps to ``low``."""
    return when(value > high, high).when(value > low, value).otherwise(low)


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale [low, high] to [0, 1]. Null maps to 0, and a zero-width range maps to 0.5."""
    if low == high or low / 2 == high / 2:
        return when(value.isNull(), 0.0).otherwise(0.5)
    # Halve before subtracting to avoid overflow on very large values.
    return coalesce((value / 2 - low / 2) / (high / 2 - low / 2), lit(0.0))
