"""Helpers for the Spark session, its shared scratch directory and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hazardline.sources import files

SCRATCH_SETTING = "spark.checkpoint.dir"

# Stored as a Spark local property, so ``run_concurrently`` threads inherit it and other threads do not see it.
_SCOPE_PROPERTY = "hazardline.scratch.scope"

# Recommended settings for running at scale. Streaming state is kept on disk so a backlog cannot exhaust the heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def open_session(app_name: str = "hazardline") -> Iterator[SparkSession]:
    """Yield a session for the CLI. Settings from spark-submit take precedence over the recommended settings."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    with session_settings(spark, get_missing_settings(spark)):
        yield spark


def get_missing_settings(
    spark: SparkSession, defaults: dict[str, str] = RECOMMENDED_SETTINGS
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate data.

    Only a local session may leave it unset, in which case a temporary directory is used. On a cluster, data on
    a node's local disk would be lost if that node failed, so a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_SETTING} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="hazardline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory. Inside a ``scratch_scope``, it is deleted on scope exit."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or f"{get_scratch_root(spark)}/hazardline"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for a block's intermediate data and delete it on exit."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = new_scratch_path(spark, "job")
    fs, hadoop_path = files.get_fs_and_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so their small stages overlap, and return their results."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
