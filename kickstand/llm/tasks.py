"""Helpers for Python tasks: shipping this package to executors and batching input by size."""

import io
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import kickstand
from kickstand.runtime import hadoop_path, scratch_folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_sessions = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size.

    Spark's default is 64 MB, and several copies of each batch are held off-heap. A limit already
    set on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")
    if spark.sparkContext not in _prepared_sessions:
        spark.sparkContext.addPyFile(_zip_package(spark))
        _prepared_sessions.add(spark.sparkContext)


def _zip_package(spark: SparkSession) -> str:
    package_dir = Path(kickstand.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))

    fs, path = hadoop_path(spark, f"{scratch_folder(spark, 'code')}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return path.toString()


def slices_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = np.cumsum(np.append(0, pc.binary_length(texts).fill_null(0).to_numpy()))
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def batches_by_bytes(
    split_texts: Iterable[Iterable[str]], target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[list[int], list[str]]]:
    """Regroup the segments of many texts into batches of about ``target_bytes`` UTF-8 bytes.

    Each batch is a pair of parallel lists in input order: source text indices and segments.
    """
    text_indices, batch, batch_bytes = [], [], 0
    for text_index, segments in enumerate(split_texts):
        for segment in segments:
            text_indices.append(text_index)
            batch.append(segment)
            batch_bytes += len(segment.encode())
            if batch_bytes >= target_bytes:
                yield text_indices, batch
                text_indices, batch, batch_bytes = [], [], 0
    if batch:
        yield text_indices, batch
