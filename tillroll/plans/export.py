"""Export enriched events as paginated Parquet, or as CSV files for bulk loading into a database."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillroll import schemas
from tillroll.functions.shop import sum_money
from tillroll.functions.spellings import quote, format_timestamp
from tillroll.operators.ordered import number_rows
from tillroll.operators.products import enrich
from tillroll.sources.delivery import CsvFile
from tillroll.sources.folders import ManagedFolder, exists, rename

PAGE_ROWS = 100_000
CURRENT_EXPORT = "current"

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_TASK = 2**33
_PAGES_SCHEMA = StructType(
    [*schemas.EVENT_LOG, *(schemas.PRODUCTS[name] for name in schemas.ATTRIBUTES)]
).add("page", "long")


def export_pages(
    event_log: DataFrame, catalog: DataFrame, folder: str, page_rows: int = PAGE_ROWS
) -> None:
    """Enrich ``event_log`` and write it to a new ``folder``, partitioned into pages of ``page_rows`` rows.

    Pages follow load order and are numbered from 1; all but the last are full. They are joined and written in parallel.
    """
    page = F.call_function("div", F.col("row_id") - 1, F.lit(page_rows)) + 1
    paged_df = enrich(
        number_rows(event_log, ["seq"], "row_id"), catalog, skew_from=event_log
    ).withColumn("page", page)
    sorted_df = (
        paged_df.select(*_PAGES_SCHEMA.names)
        .repartition("page")
        .sortWithinPartitions("page", "seq")
    )
    sorted_df.write.partitionBy("page").option("maxRecordsPerFile", page_rows).parquet(
        folder
    )


def read_pages(
    spark: SparkSession, folder: str, start: int = 1, stop: int | None = None
) -> DataFrame:
    """Read exported pages from ``start`` (inclusive) to ``stop`` (exclusive), pruning all other partitions."""
    pages = (
        spark.read.schema(_PAGES_SCHEMA).parquet(folder).filter(F.col("page") >= start)
    )
    return pages if stop is None else pages.filter(F.col("page") < stop)


def page_manifest(pages: DataFrame) -> DataFrame:
    """Return each page's ``seq`` range and control totals for downstream reconciliation."""
    return pages.groupBy("page").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("row_count"),
        F.count("brand").alias("branded_rows"),
        sum_money().alias("price_total"),
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``<folder>/current`` as lossless CSV files, each with a header.

    Nulls are written as empty fields and empty strings as ``""``. Files are staged and then renamed into place, so a
    failed job exposes no partial output. The previous export is moved to ``replaced-<id>`` for its owner to delete.
    """
    spark = df.sparkSession
    current_path = f"{folder}/{CURRENT_EXPORT}"
    header = F.concat_ws(",", *(quote(F.lit(name)) for name in df.columns))
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    record = F.concat_ws(",", *map(_format_csv_field, df.schema))
    lines = df.select(
        F.explode(
            F.when(is_first_row, F.array(header, record)).otherwise(F.array(record))
        )
    )
    # The first task writes a file even if it has no rows, so give it a header-only partition.
    output_df = (
        spark.range(1, numPartitions=1).select(header.alias("value")).union(lines)
    )

    staging = ManagedFolder.make(spark, folder, "_staging")
    try:
        output_df.write.mode("append").option("maxRecordsPerFile", 0).text(staging.path)
    except Exception:
        staging.remove()
        raise
    if exists(spark, current_path):
        rename(spark, current_path, f"{folder}/replaced-{uuid.uuid4().hex}")
    rename(spark, staging.path, current_path)


def read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record of the current export as ``record_text``, excluding headers."""
    records = CsvFile.open(spark, f"{folder}/{CURRENT_EXPORT}").records()
    header = records.filter(F.col("seq") == 1).select("line_text").scalar()
    return records.filter(F.col("line_text") != header).select(
        F.col("line_text").alias("record_text")
    )


def _format_csv_field(column: StructField) -> Column:
    value = F.col(column.name)
    if isinstance(column.dataType, StringType):
        return quote(value)
    text = (
        format_timestamp(value)
        if isinstance(column.dataType, TimestampType)
        else value.cast("string")
    )
    return F.coalesce(text, F.lit(""))
