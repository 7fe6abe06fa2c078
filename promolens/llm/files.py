"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

import io
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from promolens.sources.files import Folder

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_INDEX_DIR = "index"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(
            "/" + rest.lstrip("/") if separator else path
        )
    return fs.FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + separator + rest)


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task failures and retries are safe."""
    filesystem, target = _resolve_filesystem(path)
    folder = target.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def open_stream(path: str) -> io.BufferedReader:
    """Open a file for sequential reading, inferring compression from its extension."""
    filesystem, source = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_stream(source), 1 << 16)


def require_empty_folder(spark: SparkSession, location: str) -> str:
    """Return the full path of an output folder, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, location)
    if folder.names_in("."):
        raise FileExistsError(f"{folder.location} is not empty.")
    return folder.location


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Materialise ``entries`` as the index of ``folder``, running the file-writing tasks once.

    Spark commits one attempt per task, so the index lists exactly the files from committed attempts.
    """
    entries.write.parquet(f"{folder}/{_INDEX_DIR}")
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{folder}/{_INDEX_DIR}"
    )
