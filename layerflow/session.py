"""Build Spark sessions and run independent actions on them concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    # Partitioned writes and joins rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Flows and batches repeat the same plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every merge checkpoints its changed rows, so a stream would accumulate checkpoints forever.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unattended loads do not need the Spark UI.
    "spark.ui.enabled": "false",
}
_MIN_TASKS = 8
_BYTES_PER_TASK = 2**22


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with layerflow's defaults; sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("layerflow").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for ``size_bytes`` on disk, where adaptive execution cannot decide.

    A small table gets few files regardless of cluster size. The count grows by factors of four so
    that it rarely changes, and is capped at the session's shuffle partition count.
    """
    num_tasks = _MIN_TASKS
    while num_tasks * _BYTES_PER_TASK < size_bytes:
        num_tasks *= 4
    return min(num_tasks, shuffle_partitions(spark))


def tune_session(spark: SparkSession) -> None:
    """Apply two load performance settings to a running session, unless they are already set.

    Neither setting affects results.
    """
    parallelism = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    settings = {
        # By default Spark lists each landing folder in a separate task, which is mostly overhead.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # The JVM does not JIT-compile larger methods, which decoding a wide schema would generate.
        "spark.sql.codegen.hugeMethodLimit": 8000,
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus overrides; other threads are unaffected."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        # Only runtime SQL and file system settings are per-session; the rest are application-wide.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, running actions are allowed to finish, pending actions are skipped, and
    the error is re-raised.
    """
    actions = list(actions)
    if max_workers <= 1 or len(actions) <= 1:
        return [action() for action in actions]
    stop_event = Event()

    def run_unless_stopped(action: Callable[[], T]) -> T | None:
        try:
            return None if stop_event.is_set() else action()
        except BaseException:
            stop_event.set()
            raise

    pool = ThreadPoolExecutor(max_workers)
    with_spark_properties = inheritable_thread_target(spark)
    try:
        futures = [
            pool.submit(with_spark_properties(run_unless_stopped), action)
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
