"""Read a delivery folder of CSV files, splitting each file across tasks.

Files are read as text and parsed by ``records``. Spark's CSV reader would skip blank lines that should
fail validation, and cannot split a file that has line breaks inside quotes.

A producer that writes in parallel may deliver a file as a folder of the same name with a ``_SUCCESS`` marker, as Spark
and Hadoop jobs do. The part file names differ only by an increasing number, each part ends on a line boundary, and only
the first has the header.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll import schemas
from tillroll.functions.spellings import has_valid_quoting, count_occurrences
from tillroll.operators.joins import lookup, union_all
from tillroll.runtime import checkpoint, checkpoint_and_measure, create_small_frame
from tillroll.sources.folders import (
    exists,
    is_folder,
    list_files,
    list_folders,
    no_glob,
)
from tillroll.sources.names import table_for_file
from tillroll.sources.records import parse_records

_SUCCESS_MARKER = "_SUCCESS"


class InvalidFileError(ValueError):
    """Raised when a file that must be entirely valid contains invalid records."""


@dataclass(frozen=True)
class CsvDialect:
    """CSV options: the line terminator (``auto`` detects it from each file's header) and whether event files allow
    ``line_breaks`` inside quotes. Catalog files always do. Allowing them requires checkpointing the file.
    """

    newline: Literal["\n", "\r\n", "auto"] = "\n"
    line_breaks: bool = False


@dataclass(frozen=True)
class CsvFile:
    spark: SparkSession
    parts: Sequence[str]
    newline: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, newline: str = "\n") -> CsvFile:
        parts = [path]
        if is_folder(spark, path):
            names = (
                name
                for name in list_files(spark, path)
                if not name.startswith(("_", "."))
            )
            parts = [
                f"{path}/{name}"
                for name in sorted(names, key=lambda name: (len(name), name))
            ]
        if newline == "auto":
            header = spark.read.text(
                list(map(no_glob, parts[:1])), lineSep="\n"
            ).first()
            newline = "\r\n" if header and header.value.endswith("\r") else "\n"
        return cls(spark, parts, newline)

    def lines(self) -> DataFrame:
        """Read the ``line_text`` of every line after the header in one scan. ``split`` and ``place`` give the order."""
        # The splits of a single part file are numbered in order, so only the header has place 0.
        first_part = self._scan(self.parts[:1]).filter(F.col("place") > 0)
        return (
            first_part.union(self._scan(self.parts[1:]))
            if self.parts[1:]
            else first_part
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``line_text`` with a ``seq`` that increases in file order but is not consecutive."""
        lines, position = self.lines(), F.col("place")
        if len(self.parts) == 1:
            return lines.select(position.alias("seq"), "line_text")
        split_stats = lines.groupBy("split").agg(
            F.count("*").alias("lines"), F.max(position).alias("last")
        )
        split_offsets = split_stats.select(
            "split",
            (F.sum("lines").over(_cumulative_split_window()) - F.col("last")).alias(
                "shift"
            ),
        )
        return lookup(lines, split_offsets, ["split"]).select(
            (position + F.col("shift")).alias("seq"), "line_text"
        )

    def records(self) -> DataFrame:
        """Return each record's ``line_text``, including quoted line breaks, and its 1-based position ``seq``.

        A multiline record with a stray or unclosed quote is never reassembled, since it could span the rest of the
        file. Its text is replaced with one quote character, which also fails validation.
        """
        text = F.col("line_text")
        starts_in_quotes = F.col("starts_open")
        ends_in_quotes = F.col("ends_open")
        lines = self._lines_in_records()
        fragments = lines.filter(starts_in_quotes | ends_in_quotes)
        balanced_text = F.concat_ws(
            "", F.when(starts_in_quotes, '"'), text, F.when(ends_in_quotes, '"')
        )
        is_malformed = F.bool_or(~has_valid_quoting(balanced_text)) | F.bool_and(
            ends_in_quotes
        )
        malformed = checkpoint_and_measure(
            fragments.groupBy("seq")
            .agg(is_malformed.alias("broken"))
            .filter("broken")
            .select("seq")
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", text)))[
            "line_text"
        ]
        multiline_records = (
            lookup(fragments, malformed, ["seq"], "anti")
            .groupBy("seq")
            .agg(F.array_join(sorted_lines, self.newline))
        )
        single_line_records = lines.filter(~starts_in_quotes & ~ends_in_quotes).select(
            "seq", text
        )
        return single_line_records.union(multiline_records).union(
            malformed.frame.select("seq", F.lit('"'))
        )

    def _lines_in_records(self) -> DataFrame:
        """Tag each line with its record's ``seq`` and its quote state (``starts_open`` and ``ends_open``).

        A line ends inside quotes if the cumulative quote count is odd. Quotes are counted within each split, and a
        lookup table with one row per split supplies the offsets from all preceding splits.
        """
        # Another scan could produce different split boundaries, so checkpoint the lines with their splits.
        lines = checkpoint(_add_split_running_counts(self.lines()))
        completed_records = F.when(
            F.col("inherited") == 1, F.col("odd_ends")
        ).otherwise(F.col("lines") - F.col("odd_ends"))
        split_offsets = (
            lines.groupBy("split")
            .agg(
                *(
                    F.max_by(name, "place").alias(name)
                    for name in ("parity", "lines", "odd_ends")
                )
            )
            .withColumn(
                "inherited",
                (F.sum("parity").over(_cumulative_split_window()) - F.col("parity"))
                % 2,
            )
            .select(
                "split",
                "inherited",
                (
                    F.sum(completed_records).over(_cumulative_split_window())
                    - completed_records
                ).alias("ended_before"),
            )
        )
        quote_parity = (F.col("inherited") + F.col("parity")) % 2
        return lookup(lines, split_offsets, ["split"]).withColumns(
            {
                "seq": F.col("ended_before") + completed_records + quote_parity,
                "starts_open": quote_parity != F.col("odd"),
                "ends_open": quote_parity == 1,
            }
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        # A task reads each of its splits sequentially, so the place column is deterministic across task retries.
        return self.spark.read.text(
            list(map(no_glob, parts)), lineSep=self.newline
        ).select(
            F.struct(
                F.length("_metadata.file_name").alias("digits"),
                "_metadata.file_name",
                "_metadata.file_block_start",
            ).alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )


def list_delivered_files(spark: SparkSession, folder: str) -> list[str]:
    """List the file names in ``folder`` in byte order, including multipart files but no other subfolders."""
    multipart_names = (
        name
        for name in list_folders(spark, folder)
        if exists(spark, f"{folder}/{name}/{_SUCCESS_MARKER}")
    )
    return sorted([*list_files(spark, folder), *multipart_names])


def read_folder(
    spark: SparkSession, folder: str, dialect: CsvDialect = CsvDialect()
) -> tuple[DataFrame, DataFrame]:
    """Return the folder listing and the data lines of its event files. ``seq`` orders the lines within a file."""

    def read_file(name: str) -> DataFrame:
        file = CsvFile.open(spark, f"{folder}/{name}", dialect.newline)
        return (
            file.records() if dialect.line_breaks else file.numbered_lines()
        ).withColumn("file_name", F.lit(name))

    names = list_delivered_files(spark, folder)
    listing = create_small_frame(spark, [(name,) for name in names], "file_name string")
    return listing, union_all(
        [
            create_small_frame(spark, [], schemas.RAW_LINES),
            *map(read_file, filter(table_for_file, names)),
        ]
    )


def stream_lines(spark: SparkSession, folder: str, newline: str = "\n") -> DataFrame:
    """Stream the lines of files as they arrive in ``folder``.

    A stream has no line numbers, so ``seq`` is null and headers are treated like any other invalid line.
    """
    return spark.readStream.text(no_glob(folder), lineSep=newline).select(
        F.lit(None).cast("long").alias("seq"),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
    )


def read_catalog(
    spark: SparkSession, folder: str, file_name: str, newline: str = "\n"
) -> DataFrame:
    """Read a catalog file into typed records with their position ``seq``. Any invalid record fails the whole read."""
    if file_name not in list_delivered_files(spark, folder):
        raise FileNotFoundError(f"There is no {file_name} in {folder}.")
    records = CsvFile.open(spark, f"{folder}/{file_name}", newline).records()
    parsed = parse_records(records, schemas.PRODUCTS, line_breaks=True).select(
        *schemas.CATALOG.names, "is_valid"
    )
    invalid_seq = F.when(~F.col("is_valid"), F.col("seq"))
    measured = checkpoint_and_measure(
        parsed, invalid=F.count(invalid_seq), first=F.min(invalid_seq)
    )
    if measured.totals["invalid"]:
        raise InvalidFileError(
            f"{file_name} has {measured.totals['invalid']} invalid record(s), "
            f"the first at position {measured.totals['first']}."
        )
    return measured.frame.drop("is_valid")


def _add_split_running_counts(lines: DataFrame) -> DataFrame:
    """Flag lines with an ``odd`` number of quotes and add three running counts per split.

    The counts are ``parity`` (quote count modulo 2), ``lines`` (line count) and ``odd_ends`` (lines ending at parity 1).
    They are computed in the task that reads the split, since a window function would shuffle and sort all the text.
    """
    flagged = lines.withColumn("odd", count_occurrences(F.col("line_text"), '"') % 2)
    count_columns = ["parity", "lines", "odd_ends"]

    def add_running_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split, prev_counts = None, (0, 0, 0)
        for batch in filter(len, batches):
            split_changes = [
                np.asarray(pc.not_equal(field[1:], field[:-1]))
                for field in batch["split"].flatten()
            ]
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.any(split_changes, axis=0)) + 1), len(batch)]
            ):
                chunk = batch.slice(start, stop - start)
                if (chunk_split := chunk["split"][0].as_py()) != current_split:
                    current_split = chunk_split
                    prev_counts = (0, 0, 0)
                parity = (
                    prev_counts[0] + np.cumsum(chunk["odd"].to_numpy(), dtype=np.int64)
                ) % 2
                counts = (
                    parity,
                    prev_counts[1] + np.arange(1, len(chunk) + 1, dtype=np.int64),
                    prev_counts[2] + np.cumsum(parity),
                )
                prev_counts = [values[-1] for values in counts]
                yield pa.record_batch(
                    [*chunk.columns, *counts],
                    names=[*chunk.schema.names, *count_columns],
                )

    return flagged.mapInArrow(
        add_running_counts,
        StructType(
            [
                *flagged.schema,
                *(StructField(name, LongType()) for name in count_columns),
            ]
        ),
    )


def _cumulative_split_window() -> WindowSpec:
    """Return a cumulative window over splits. It is unpartitioned, but processes only one row per split."""
    return Window.orderBy("split").rowsBetween(Window.unboundedPreceding, 0)
