"""Global and per-group top-k selection.

Spark applies these limits within each input partition before the shuffle, so even a heavily
skewed group shuffles only a few rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based ``rank`` column."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank`` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_per_group(df, keys, order_by, 1).drop("rank")
