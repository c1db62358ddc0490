"""Spark session setup and the shared directory where jobs store intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

T = TypeVar("T")

INPUT_TASKS_CONF = "spark.runlens.inputTasks"
"""Config key for the partition count of each input table, meant for small inputs in few files. Off by default."""

BATCH_BYTES_CONF = "spark.runlens.maxBytesPerBatch"
"""Config key for the maximum input bytes per micro-batch, 4 GiB by default. A batch always reads at least one file."""

RECOMMENDED_SETTINGS = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once they are no longer referenced, which long-running streams require.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregations never evict keys, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM doesn't JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load or micro-batch runs many small queries; these two settings reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "runlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_CONF, str(4 << 30)))


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Build a stream reader that reads files in place, recursively, in micro-batches of bounded size.

    ``maxFileAge`` is raised because by default Spark skips new files dated over a week before the newest one,
    such as restored files.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="runlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/runlens-{purpose}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory.

    Subsequent reads return the same rows with the same partitioning and order, even after the loss
    of an executor.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool, so that small Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
