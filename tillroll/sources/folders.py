"""File and folder utilities for any file system that Spark can read.

Spark's own file listing is unsuitable for reporting, as it omits empty files and names that start with an underscore.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The Spark catalog would resolve a relative path against its own folder."""
    if urlparse(path).scheme:
        return path
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def no_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_exists(spark: SparkSession, path: str) -> None:
    _locate(spark, path, must_exist=True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    return _get_file_status(spark, path).isDirectory()


def stamp(spark: SparkSession, path: str) -> list[int]:
    """Return the size and modification time, used to detect a redelivered file."""
    status = _get_file_status(spark, path)
    return [status.getLen(), status.getModificationTime()]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    (file_system, source), (_, target) = _locate(spark, path), _locate(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}.")


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files directly under ``folder``, in byte order."""
    return sorted(
        entry.getPath().getName() for entry in _entries(spark, folder) if entry.isFile()
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the folders directly under ``folder``, in byte order."""
    return sorted(
        entry.getPath().getName()
        for entry in _entries(spark, folder)
        if entry.isDirectory()
    )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


@dataclass(frozen=True)
class ManagedFolder:
    """A randomly named folder created by this run. Only these folders are ever deleted."""

    spark: SparkSession
    path: str

    @classmethod
    def make(cls, spark: SparkSession, parent: str, label: str) -> ManagedFolder:
        folder = cls(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        file_system, hadoop_path = _locate(spark, folder.path)
        file_system.mkdirs(hadoop_path)
        return folder

    def remove(self) -> None:
        file_system, hadoop_path = _locate(self.spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        file_system, hadoop_path = _locate(self.spark, self.path)
        file_system.deleteOnExit(hadoop_path)


def _get_file_status(spark: SparkSession, path: str) -> JavaObject:
    file_system, hadoop_path = _locate(spark, path, must_exist=True)
    return file_system.getFileStatus(hadoop_path)


def _entries(spark: SparkSession, folder: str) -> list:
    file_system, hadoop_path = _locate(spark, folder, must_exist=True)
    return list(file_system.listStatus(hadoop_path))


def _locate(spark: SparkSession, path: str, must_exist: bool = False) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if must_exist and not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is no {path}.")
    return file_system, hadoop_path
