"""Spark session settings and the shared folder for checkpoints and scratch outputs."""

import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"

# Thresholds above which an operator switches to a plan for large or skewed input. They affect
# only the execution strategy, never the result.
MAX_GROUP_ROWS = "spark.skycurves.maxGroupRows"
MAX_CELL_POINTS = "spark.skycurves.maxCellPoints"
MAX_BROADCAST_ROWS = "spark.skycurves.maxBroadcastRows"
MAX_WAVE_ROWS = "spark.skycurves.maxWaveRows"

DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 500_000,
    MAX_CELL_POINTS: 1_000,
    MAX_BROADCAST_ROWS: 2_000_000,
    MAX_WAVE_ROWS: 5_000_000_000,
}

# The JVM does not JIT-compile methods over 8000 bytes, which the widest tables would generate.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_override_lock = threading.Lock()
_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("skycurves")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size limit, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(name, str(DEFAULT_LIMITS[name])))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings for the duration of a block.

    Blocks may overlap across threads; the last one to exit restores the original value.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = (spark, name)
    with _override_lock:
        original, ref_count = _overrides.get(key) or (spark.conf.get(name, None), 0)
        _overrides[key] = (original, ref_count + 1)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            original, ref_count = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = (original, ref_count - 1)
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to avoid idle cores, and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, shared by all executors.

    Falls back to the session's warehouse if no checkpoint directory is set. On a cluster, this
    fallback raises RuntimeError if the warehouse is on the local file system.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None)
    active_dir = context.getCheckpointDir() or ""
    if not root and not active_dir:
        root = f"{spark.conf.get(WAREHOUSE_DIR)}/checkpoints"
        if urlparse(root).scheme == "file" and not re.fullmatch(
            r"local(\[.*])?", context.master
        ):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
    if root and posixpath.normpath(urlparse(root).path or "/") not in active_dir:
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
