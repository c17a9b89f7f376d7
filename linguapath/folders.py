"""Shared storage helpers, built on the Hadoop FileSystem API to support any file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linguapath-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, defaulting to a unique path under the shared folder."""
    return str(target).rstrip("/") if target else _unique_folder_path(spark, "output")


def table_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return the path of table ``name``. Jobs write under ``target`` and never overwrite its root."""
    return f"{resolve_output_folder(spark, target)}/{name}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = _unique_folder_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def provisional_folder(
    spark: SparkSession, parent: str, is_wanted: Callable[[str], bool]
) -> Iterator[str]:
    """Create a folder in ``parent`` and delete it on exit unless ``is_wanted(folder)`` is true."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        if not is_wanted(folder):
            fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of non-hidden entries in ``folder``, or nothing if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def read_parquet_columns(spark: SparkSession, location: str) -> dict[str, str]:
    """Map a Parquet table's column names to physical types; empty if it has no data files.

    Reads a single footer to avoid schema inference, which would list every file and run a job.
    """
    fs, path = _get_fs_and_path(spark, location)
    if fs.isFile(path):
        reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = reader.readFooter(fs.getConf(), path).getFileMetaData().getSchema()
        # A field's string form looks like "optional int32 age_at_referral".
        field_tokens = [
            field.toString().split() for field in schema.getFields().toArray()
        ]
        return {name: physical_type for _, physical_type, name, *_ in field_tokens}
    for name in entries(spark, location):
        if columns := read_parquet_columns(spark, f"{location}/{name}"):
            return (
                {**columns, name.partition("=")[0]: "partition"}
                if "=" in name
                else columns
            )
    return {}


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a text file. Return False if it already exists."""
    parent = location.rpartition("/")[0]
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(spark, f"{parent}/_{uuid.uuid4().hex}")
    try:
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.exists(path) and fs.rename(temp_path, path):
            return True
        if not fs.exists(path):
            raise OSError(f"could not create {location}")
        return False
    finally:
        fs.delete(temp_path, False)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    with closing(fs.open(path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def is_same_location(spark: SparkSession, left_path: str, right_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, left_path) == qualify_path(spark, right_path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves identically in any application."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _unique_folder_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark)}/linguapath-{purpose}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
