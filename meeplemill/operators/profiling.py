"""Generic data profiling: schema, missing values, summary statistics, histograms and samples."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    ltrim,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from meeplemill.functions.hashing import DEFAULT_SEED, seeded_uniform
from meeplemill.sources.tables import create_report_table
from meeplemill.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with matching schemas, prepending each table's name as ``label_column``."""
    labeled = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def profile_schema(df: DataFrame, row_counts: DataFrame | None = None) -> DataFrame:
    """Return (column_name, position, data_type, row_count) for each column.

    Pass precomputed ``row_counts``, grouped or total, to avoid scanning ``df``.
    """
    columns = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    row_counts = df.groupBy().count() if row_counts is None else row_counts
    total = row_counts.agg(coalesce(F.sum("count"), lit(0)).alias("row_count"))
    return total.select(inline(array(columns)), "row_count")


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return (column_name, null_count, missing_count, row_count) per string column, in one pass.

    A value is missing when it is null, empty or only spaces.
    """
    return df.agg(missing_counts(df)).select(inline("columns"))


def missing_counts(df: DataFrame) -> Column:
    """Build the aggregate ``columns``, an array of the ``profile_missing_values`` rows."""
    total = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            (total - count(name)).alias("null_count"),
            (total - count_if(ltrim(name) != "")).alias("missing_count"),
            total.alias("row_count"),
        )
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return array(column_stats).alias("columns")


def quartiles(column: str, accuracy: int) -> list[Column]:
    """Build p25, p50 and p75 aggregates from one mergeable sketch, with rank error 1/accuracy."""
    sketch = percentile_approx(column, list(QUARTILES.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]


def summarize(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and approximate quartiles of numeric columns."""
    numeric_df = df.select([col(name).cast("double") for name in columns])
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("stddev"),
            F.min(name).alias("min_value"),
            *quartiles(name, accuracy),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return numeric_df.agg(array(column_stats).alias("columns")).select(
        inline("columns")
    )


def unit_histogram(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Return (bin_start, bin_end, count) for an integer column, with edges low, low + 1, ..., high.

    The last bin includes ``high``. Out-of-range values are excluded.
    """
    value = col(column)
    binned = df.filter(value.between(low, high)).select(
        (least(value, lit(high - 1)) - low).alias("bin"), lit(1).alias("count")
    )
    bin_start = col("bin") + low
    return _with_empty_bins(binned, high - low).select(
        bin_start.alias("bin_start"), (bin_start + 1).alias("bin_end"), "count"
    )


def equal_width_histogram(
    df: DataFrame, column: str, num_bins: int, to_numeric: Callable[[str], Column] = col
) -> DataFrame:
    """Return (bin, bin_start, bin_end, count) over the observed range; empty without any values.

    The table is scanned once to count distinct values. ``to_numeric`` converts each to a number, or
    to null to skip it. If min equals max, the range is widened by 0.5 on each side.
    """
    return histogram_from_counts(
        df.groupBy(column).count(), column, num_bins, to_numeric
    )


def histogram_from_counts(
    value_counts: DataFrame,
    column: str,
    num_bins: int,
    to_numeric: Callable[[str], Column],
) -> DataFrame:
    """Build an ``equal_width_histogram`` from a precomputed ``count`` per distinct value."""
    counts = materialize(
        value_counts.select(
            to_numeric(column).cast("double").alias("value"), "count"
        ).dropna()
    )
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        schema = "bin int, bin_start double, bin_end double, count bigint"
        return create_report_table(value_counts.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def get_bin_edge(index: Column) -> Column:
        return when(index == num_bins, high).otherwise(
            low + index * (high - low) / num_bins
        )

    scaled_value = try_divide((col("value") - low) * num_bins, lit(high - low))
    bin_index = least(floor(scaled_value), lit(num_bins - 1)).cast("int")
    binned = _with_empty_bins(counts.select(bin_index.alias("bin"), "count"), num_bins)
    return binned.select(
        "bin",
        get_bin_edge(col("bin")).alias("bin_start"),
        get_bin_edge(col("bin") + 1).alias("bin_end"),
        "count",
    )


def sample_rows(
    df: DataFrame, key_columns: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a Bernoulli sample by hashing ``key_columns``, so it is reproducible on any cluster."""
    return df.filter(seeded_uniform(seed, *key_columns) < fraction)


def _with_empty_bins(binned: DataFrame, num_bins: int) -> DataFrame:
    empty_bins = binned.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    return binned.union(empty_bins).groupBy("bin").agg(F.sum("count").alias("count"))
