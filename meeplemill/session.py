"""SparkSession defaults and configuration for broadcast and task sizes."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.meeplemill.broadcastBytes"
ROWS_PER_TASK = "spark.meeplemill.rowsPerTask"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_WIDE_ROWS = 250_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session: the number of threads inside `freed_shuffles` and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def build_session(
    app_name: str = "meeplemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or block is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def wide_rows_per_task(spark: SparkSession) -> int:
    """Return ``rows_per_task``, capped for rows that expand into full vectors during processing."""
    return min(rows_per_task(spark), _MAX_WIDE_ROWS)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages that Spark would otherwise coalesce."""
    sc = spark.sparkContext
    default_partitions = "1" if sc.master.startswith("local") else "200"
    shuffle_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", default_partitions)
    )
    return max(sc.defaultParallelism, shuffle_partitions)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if remaining_refs := _shuffle_cleanup_state.pop(spark)[0] - 1:
                _shuffle_cleanup_state[spark] = remaining_refs, original
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
