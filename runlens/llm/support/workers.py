"""Run Python functions over texts on the executors, in chunks of a few megabytes."""

import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import runlens
from runlens.llm.support.columns import text_or_empty

CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers with ``addPyFile``, once per SparkContext.

    Skipped if the package was imported from an archive, as with ``--py-files``, since the workers already have it.
    """
    package_dir = Path(runlens.__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", "runlens-modules.zip"
    )
    with _DISTRIBUTION_LOCK:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def configure_text_workers(spark: SparkSession) -> None:
    """Distribute the package and limit Arrow batches to about ``CHUNK_BYTES``, unless a limit is already set.

    Spark's default allows 64 MB batches, and a task holds several copies of each, all outside the JVM heap.
    """
    distribute_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(directory, filename)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about ``CHUNK_BYTES`` each, so memory use doesn't depend on Spark's batch size."""
    row_bytes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    chunk_starts = (
        np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // CHUNK_BYTES)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *chunk_starts.tolist(), len(texts)])
    )


def apply_text_udf(
    spark: SparkSession,
    compute_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
) -> Column:
    """Apply ``compute_fn`` to chunks of a text column as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_fn(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    configure_text_workers(spark)
    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text_or_empty(text)
    )
