"""Small-file I/O on any filesystem pyarrow supports (local, HDFS, S3, GCS).

Used on the driver for completion markers, settings records and vocabulary
files, which are bounded in size.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs as pafs
from pyspark import SparkContext


def qualified(path: str) -> str:
    """``path`` as Spark resolves it: without a scheme it lies on Spark's default filesystem.

    For use on the driver, where a path is shared between Spark and the helpers here."""
    sc = SparkContext._active_spark_context
    if sc is None or path.startswith("file:") or "://" in path:
        return path.rstrip("/")
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(found).toString()


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and in-filesystem path of a URI or local path."""
    if uri.startswith(("s3a://", "s3n://")):  # Spark's names for S3
        uri = "s3" + uri[3:]
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), posixpath.abspath(uri)
    if uri.startswith("file:") and not uri.startswith("file://"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def write_bytes(uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri``, replacing any earlier file; parents are created."""
    fs, path = filesystem(uri)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


def put_bytes(uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri`` so that readers see all of it or nothing."""
    fs, path = filesystem(uri)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(path), recursive=True)
    with fs.open_output_stream(unfinished) as out:
        out.write(data)
    fs.move(unfinished, path)


def folder_names(uri: str) -> list[str]:
    """Names of the folders right under ``uri``; none if it does not exist."""
    fs, path = filesystem(uri)
    found = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
    return [info.base_name for info in found if info.type == pafs.FileType.Directory]


def read_bytes(uri: str) -> bytes | None:
    """The file's bytes, or None when it does not exist."""
    fs, path = filesystem(uri)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return None
    if info.type != pafs.FileType.File:
        raise IsADirectoryError(uri)
    with fs.open_input_stream(path) as src:
        return src.read()


def exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_dir(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type == pafs.FileType.Directory


def make_dirs(uri: str) -> None:
    fs, path = filesystem(uri)
    fs.create_dir(path, recursive=True)
