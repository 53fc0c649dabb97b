"""Run vectorised Python functions over a DataFrame's Arrow batches, with a bounded amount of text per batch."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.runtime import IntSetting, scratch_folder
from tillroll.sources.folders import qualify_path, write_file

BLOCK_BYTES = 4 * 1024 * 1024
# Several copies of each batch are held off-heap, so batches of long texts must be kept small.
BATCH_BYTES = IntSetting("spark.tillroll.textBatchBytes", 6 * 1024 * 1024)

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield columns, as arrays or lists, in ``schema`` order."""
    spark_schema, arrow_schema = _prepare_execution(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
            # Otherwise Arrow's memory pool retains its peak allocation, even after the task ends.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    spark_schema, arrow_schema = _prepare_execution(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), spark_schema
    )


def schema_with_row(df: DataFrame, schema: str) -> StructType:
    """Return ``schema`` with the ``row`` field of ``df`` prepended."""
    return StructType([df.schema["row"], *StructType.fromDDL(schema)])


def _prepare_execution(
    spark: SparkSession, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES.of(spark))
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package so executors need not install it. If it was imported from an archive, they already have it."""
    package_dir = Path(tillroll.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = qualify_path(spark, f"{scratch_folder(spark, 'library')}.zip")
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def text_blocks(
    batches: Batches, target_bytes: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of about ``target_bytes`` of text. Individual texts are never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        byte_bounds = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // target_bytes) + 1
        )
        row_bounds = np.unique(np.searchsorted(end_offsets, byte_bounds, side="right"))
        for start, stop in zip(row_bounds, row_bounds[1:]):
            yield batch.slice(start, stop - start)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``hashes[codes]`` is the flattened sequence and ``counts`` the word count per text."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    dictionary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return TokenizedTexts(
        hashes, codes[is_word], np.bincount(text_indices, minlength=len(texts))
    )
