"""Sparse vectors as a struct of ascending ``positions`` and their non-zero ``weights``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    arrays_zip,
    element_at,
    inline,
    lit,
    struct,
    zip_with,
)

VECTOR_TYPE = "struct<positions: array<int>, weights: array<double>>"


def sparse_vector(positions: Column, weights: Column) -> Column:
    """Build a sparse vector from two arrays of equal length."""
    return struct(positions.alias("positions"), weights.alias("weights"))


def entries(
    vector: str, position_col: str = "position", value_col: str = "value"
) -> Column:
    """Explode a vector column into one row per non-zero entry."""
    return inline(arrays_zip(f"{vector}.positions", f"{vector}.weights")).alias(
        position_col, value_col
    )


def sparse_dot(left: str, right: str) -> Column:
    """Compute the dot product of two sparse vector columns."""

    def get_weight(vector: str, position: Column) -> Column:
        index = array_position(f"{vector}.positions", position).cast("int")
        return element_at(f"{vector}.weights", index)

    shared_positions = array_intersect(f"{left}.positions", f"{right}.positions")
    return aggregate(
        shared_positions,
        lit(0.0),
        lambda acc, pos: acc + get_weight(left, pos) * get_weight(right, pos),
    )


def dense_dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
