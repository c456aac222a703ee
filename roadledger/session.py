"""Spark session configuration, shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Parquet options for data that is mostly identifiers, which Snappy compresses poorly.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# These settings improve performance and reduce overhead; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so partition size understates the actual skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every key, so it must not be limited by the heap size.
    STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many similar stages, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("roadledger")
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    Only a local session may omit the setting; it then falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(f"{Location(spark, configured_dir).uri}/")
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary directory that is deleted on exit."""
    with Location(spark, get_shared_dir(spark)).temporary_folder() as temp_dir:
        token = _scratch_dir.set(temp_dir.uri)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def get_scratch_dir() -> str | None:
    """Return the innermost `scratch_space` directory, if any. New tables are deleted with it."""
    return _scratch_dir.get()


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    dense: bool = False,
) -> DataFrame:
    """Write ``rows`` as Parquet to the shared directory, so that they survive executor loss.

    This truncates lineage like a checkpoint, and allows downstream column pruning and partition
    pruning on ``partition_by``. The table is read back with ``spark``, which defaults to the
    session of ``rows``. ``dense`` enables stronger compression, which is worthwhile for full tables.
    """
    spark = spark or rows.sparkSession
    path = f"{_scratch_dir.get() or get_shared_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.options(**(COMPRESSED_PARQUET_OPTIONS if dense else {})).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action per item concurrently, so small jobs leave no cores idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return {item: future.result() for item, future in zip(items, futures)}
