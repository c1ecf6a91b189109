"""Binary files in the folder that all executors share, and Arrow helpers for tasks.

Files are written inside tasks under fresh names.  A task that is run again writes another
file; only the files named in the table that the job commits afterwards are ever read, so a
lost executor leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

#: Rows that a task turns into Python objects at a time.
SLICE_ROWS = 256


def shared_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system that Spark takes it to be on, for use inside tasks.

    A path without a scheme lies on the cluster's default file system, which only the driver knows.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(path).toString()


def arrow_uri(uri: str) -> str:
    """``uri`` as Arrow writes it: Hadoop's names for S3 are s3a and s3n."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` (local, HDFS, S3, GCS) and the path in it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(arrow_uri(uri))


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a file with a fresh name in ``folder``; returns its URI and the output stream."""
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", fs.open_output_stream(
        f"{path.rstrip('/')}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    fs, path = filesystem(uri)
    return fs.open_input_file(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``size`` bytes, but for the last."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)
    held = None
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from row tuples."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)
