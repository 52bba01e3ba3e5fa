"""Session defaults and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The streaming queries never evict state, so keep it on executor disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

RECOMMENDED_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate JSON key, which avoids reparsing records that would be rejected.
    ALLOW_DUPLICATE_KEYS: "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "scholarspark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and sizing come from ``settings`` or spark-submit."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark``, overridden by ``settings``. The original is not modified."""
    session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    inherited_settings = {
        name: value
        for name, value in runtime_overrides
        if session.conf.isModifiable(name)
    }
    for name, value in {**inherited_settings, **settings}.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    Returns the results in order. Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
