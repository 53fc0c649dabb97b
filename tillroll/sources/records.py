"""Parse raw CSV records into typed rows and report validation errors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions import spellings
from tillroll.runtime import evaluate_once, shared_folder, stored
from tillroll.schemas import EVENT_COLUMNS, EVENTS
from tillroll.sources.folders import ManagedFolder

LAYOUT_FAULT = "layout"

# Spark has no UUID type, so these string columns are validated and normalized as UUIDs.
_UUID_COLUMNS = ("user_session",)


def parse_records(
    records: DataFrame, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Parse the ``line_text`` column, mapping its fields to ``schema`` by position.

    The result has the input columns, the typed columns, ``is_valid``, and ``faults``, an array of
    (``field``, ``raw_value``) that is empty for a valid record. A record that cannot be split into fields
    has a single ``layout`` error. Values that fail to parse are null.
    """
    fields = F.col("_fields")
    raw_values = {field.name: F.col(f"_text_{field.name}") for field in schema}
    split_df = records.withColumn(
        "_fields", spellings.split_fields(F.col("line_text"), len(schema), line_breaks)
    )
    unquoted_df = split_df.select(
        *records.columns,
        fields.isNotNull().alias("_well_formed"),
        *(
            spellings.unquote(F.get(fields, index)).alias(f"_text_{name}")
            for index, name in enumerate(schema.names)
        ),
    )
    parsed_df = evaluate_once(
        unquoted_df,
        records.columns,
        F.col("_well_formed"),
        *raw_values.values(),
        *(
            _parse_value(raw_values[field.name], field).alias(field.name)
            for field in schema
        ),
    )

    checks = [(LAYOUT_FAULT, F.col("line_text"), ~F.col("_well_formed"))]
    checks += [
        (name, raw_value, raw_value.isNotNull() & F.col(name).isNull())
        for name, raw_value in raw_values.items()
    ]
    errors = (
        F.when(
            failed, F.struct(F.lit(name).alias("field"), raw_value.alias("raw_value"))
        )
        for name, raw_value, failed in checks
    )
    return parsed_df.select(
        *records.columns,
        *schema.names,
        (~F.greatest(*(failed for _, _, failed in checks))).alias("is_valid"),
        F.array_compact(F.array(*errors)).alias("faults"),
    )


@contextmanager
def sorted_out_lines(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse raw event lines once and yield two DataFrames: valid typed events and unmodified invalid lines.

    Both keep ``seq`` and ``file_name``. Invalid lines list the fields that failed validation in ``reason``.
    """
    is_invalid = ~F.col("is_valid")
    parsed_df = parse_records(lines, EVENTS).select(
        "seq",
        "file_name",
        *EVENT_COLUMNS,
        F.when(is_invalid, F.col("line_text")).alias("line_text"),
        F.when(is_invalid, F.array_join("faults.field", ",")).alias("reason"),
    )
    folder = ManagedFolder.make(
        lines.sparkSession, shared_folder(lines.sparkSession), "lines"
    )
    try:
        materialized_df = stored(parsed_df, folder.path)
        yield (
            materialized_df.filter(F.isnull("reason")).drop("line_text", "reason"),
            materialized_df.filter(F.isnotnull("reason")).drop(*EVENT_COLUMNS),
        )
    finally:
        folder.remove()


def _parse_value(raw_value: Column, field: StructField) -> Column:
    if field.name in _UUID_COLUMNS:
        return spellings.parse_uuid(raw_value)
    if isinstance(field.dataType, TimestampType):
        return spellings.parse_timestamp(raw_value)
    if isinstance(field.dataType, IntegralType):
        return spellings.parse_integer(raw_value, field.dataType)
    if isinstance(field.dataType, DecimalType):
        return spellings.parse_decimal(raw_value, field.dataType)
    return raw_value.try_cast(field.dataType)
