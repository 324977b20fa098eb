"""Path and small text file helpers for any Hadoop-compatible file system (HDFS, object storage, local disk)."""

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, name: str, prefix: str | None = None) -> str:
    """Return ``folder/name``, or ``folder/prefix_name`` if a prefix is given."""
    return posixpath.join(folder, f"{prefix}_{name}" if prefix else name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (fs, hadoop_path), (other_fs, other_hadoop_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, other_path)
    return fs.makeQualified(hadoop_path).equals(
        other_fs.makeQualified(other_hadoop_path)
    )


def require_path(spark: SparkSession, path: str, description: str = "input") -> None:
    """Raise a ``FileNotFoundError`` naming ``path`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match the glob ``pattern``, excluding hidden and marker files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise a ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a completed file or folder to ``target``, which must not exist, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, possibly across file systems, overwriting ``target`` if it exists."""
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent folder if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str, description: str = "file") -> str:
    """Read a small UTF-8 file."""
    require_path(spark, path, description)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as a list of feature names, as pretty-printed JSON."""
    write_text(spark, path, json.dumps(value, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str, description: str = "file") -> Any:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(read_text(spark, path, description))
