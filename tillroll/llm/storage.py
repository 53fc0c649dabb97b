"""Persist tables and arrays in the shared folder so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.memory import release_native_memory
from tillroll.runtime import shared_folder, stored
from tillroll.sources.folders import ManagedFolder, qualify_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ArrayStore:
    """NumPy array files shared by tasks, on a mounted file system, HDFS or an object store supported by PyArrow."""

    uri: str

    @classmethod
    def make(
        cls, spark: SparkSession, label: str, parent: str | None = None
    ) -> ArrayStore:
        """Create a store under ``parent``. If omitted, use the shared folder and delete the store on application exit."""
        folder = ManagedFolder.make(spark, parent or shared_folder(spark), label)
        if parent is None:
            folder.remove_at_exit()
        return cls(qualify_path(spark, folder.path))

    def save(self, name: str, arrays: Mapping[str, Any]) -> int:
        """Write a nested mapping of arrays and return its size in bytes. The write is atomic, so retries are safe."""
        columns = {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in _flatten_arrays(arrays)
        }
        batch = pa.record_batch(columns)
        file_system, path = self._locate(name)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        file_system.move(temp_path, path)
        return batch.nbytes

    def load(self, name: str) -> dict[str, Any]:
        """Load a file's arrays, memory-mapping them on a mounted file system and reading them into memory otherwise."""
        file_system, path = self._locate(name)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays: dict[str, Any] = {}
        for key, column in zip(batch.schema.names, batch.columns):
            *parents, leaf = key.split("/")
            node = arrays
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = column.values.to_numpy()
        return arrays

    def holds(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.get_file_info(path).is_file

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(f"{self.uri}/{name}".replace("s3a://", "s3://", 1), safe=":/@")
        )


def _flatten_arrays(
    arrays: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, np.ndarray]]:
    for key, value in arrays.items():
        if isinstance(value, Mapping):
            yield from _flatten_arrays(value, f"{prefix}{key}/")
        else:
            yield prefix + key, value


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly, rather than at garbage collection, for DataFrames built and run in this block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@dataclass(frozen=True)
class Workspace:
    """Temporary storage for the intermediate results of a single operator call."""

    folder: ManagedFolder

    def store(self, df: DataFrame) -> DataFrame:
        with freeing_shuffles(df.sparkSession):
            return stored(df, self.folder.path)

    def arrays(self) -> ArrayStore:
        return ArrayStore.make(self.folder.spark, "arrays", self.folder.path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Create a temporary workspace. It is deleted on exit, so results must be checkpointed inside the block.

    These blocks run many jobs, so unused native memory is released before and after.
    """
    release_native_memory(spark)
    folder = ManagedFolder.make(spark, shared_folder(spark), label)
    try:
        yield Workspace(folder)
    finally:
        folder.remove()
    release_native_memory(spark)
