"""Join and partitioning helpers for large tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from meeplemill.session import broadcast_limit, rows_per_task, task_count
from meeplemill.workspace import is_materialized, materialize, get_materialized_size

_MIN_HOT_KEY_ROWS = 200


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    columns: Sequence[str] | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that tolerates key skew in ``facts``.

    The lookup is materialized to measure its size, unless ``lookup_bytes`` is provided. If it fits
    the broadcast limit, it is broadcast to avoid shuffling the facts. Otherwise the join falls back
    to ``salted_join``. ``columns`` selects which lookup columns to include.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    projected = lookup if columns is None else lookup.select(*join_keys, *columns)
    if lookup_bytes is None:
        if not is_materialized(lookup):
            lookup = projected = materialize(projected)
        lookup_bytes = get_materialized_size(lookup).bytes
    if lookup_bytes <= broadcast_limit(facts.sparkSession):
        return facts.join(broadcast(projected), join_keys, how)
    if how in ("left_semi", "left_anti"):
        projected = projected.select(join_keys).distinct()
    return salted_join(facts, projected, join_keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across tasks.

    Hot keys are detected by counting rows, unless ``hot`` is provided from ``find_hot_keys``. A
    stream's keys cannot be counted in advance, so every key is salted over a third of the tasks.
    """
    if facts.isStreaming:
        num_salts = lit(-(-task_count(facts.sparkSession) // 3))
        facts, lookup = (df.withColumn("_salts", num_salts) for df in (facts, lookup))
    else:
        hot = _find_hot_join_keys(facts, lookup, join_keys) if hot is None else hot
        facts, lookup = (with_salt_counts(df, join_keys, hot) for df in (facts, lookup))
    # Salting by input partition distributes even identical rows and is deterministic on retry.
    salted = facts.withColumn("_salt", spark_partition_id() % col("_salts")).drop(
        "_salts"
    )
    replicated = lookup.withColumn("_salt", explode_block_ids(col("_salts"))).drop(
        "_salts"
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def get_hot_key_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows above which a key is considered hot, given the table's size."""
    return min(
        rows_per_task(spark), max(_MIN_HOT_KEY_ROWS, row_count // task_count(spark))
    )


def find_hot_keys(
    key_counts: DataFrame, key_hash: Column, num_tasks: Column
) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one task.

    ``key_counts`` has one row per key, and ``key_hash`` is the ``xxhash64`` of the key columns.
    """
    grouped = key_counts.filter(num_tasks > 1).groupBy(key_hash.alias("_key_hash"))
    return materialize(grouped.agg(ceil(F.max(num_tasks)).cast("int").alias("_salts")))


def with_salt_counts(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add ``_salts``, the key's salt count from ``find_hot_keys``, defaulting to 1."""
    if not get_materialized_size(hot).rows:
        return df.withColumn("_salts", lit(1))
    if get_materialized_size(hot).bytes <= broadcast_limit(df.sparkSession):
        hot = broadcast(hot)
    joined = df.withColumn("_key_hash", xxhash64(*keys)).join(hot, "_key_hash", "left")
    return joined.withColumn("_salts", coalesce("_salts", lit(1))).drop("_key_hash")


def repartition_by_key_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into ``task_count`` partitions for downstream Python processing.

    The shuffle uses a hash of the keys. Spark would optimize away a shuffle on the raw keys after a
    join on them, and might then coalesce or replan that join so a key's rows are not co-located.
    """
    return df.repartition(task_count(df.sparkSession), xxhash64(*keys))


def hash_block_id(num_blocks: Column | int, *keys: Column | str) -> Column:
    """Hash a row's keys to a block id in 0..num_blocks-1."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Replicate a row for each block id in 0..num_blocks-1."""
    return explode(sequence(lit(0), lit(num_blocks).cast("int") - 1))


def _find_hot_join_keys(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Find the join keys that would produce too many output rows for a single task."""
    fact_counts, match_counts = (
        df.groupBy(xxhash64(*join_keys).alias("key_hash")).agg(count("*").alias(name))
        for name, df in (("facts", facts), ("matches", lookup))
    )
    num_tasks = (
        col("facts") / rows_per_task(facts.sparkSession) * coalesce("matches", lit(1))
    )
    key_counts = fact_counts.join(match_counts, "key_hash", "left")
    return find_hot_keys(key_counts, col("key_hash"), least(num_tasks, "facts"))
