"""Data quality checks for raw event files and monthly tables before consolidation."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import safe_divide
from tillroll.functions.spellings import matches, parse_uuid, split_fields, unquote
from tillroll.functions.times import epoch_day, to_micros, utc_month
from tillroll.operators.joins import lookup, union_all
from tillroll.runtime import evaluate_once, checkpoint_and_measure
from tillroll.schemas import EVENT_COLUMNS, EVENTS, PRODUCTS
from tillroll.sources.names import EVENT_FILE_PATTERN, is_monthly_table
from tillroll.sources.records import parse_records

# Maximum number of ranges in a date filter. Beyond this, ranges merge across the shortest gaps, reading extra days.
_DAY_RANGES = 16


def validate_event_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report whether a load would accept, reject or skip each file, along with its first invalid line.

    The line number (the header is line 1) is computed by counting rows, which avoids a sort.
    """
    invalid_seq = F.when(~F.col("is_valid"), F.col("seq"))
    file_stats = checkpoint_and_measure(
        parse_records(lines, EVENTS)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count(invalid_seq).alias("invalid"),
            F.min(invalid_seq).alias("first_seq"),
        )
    )
    first_invalid_lines = (
        lookup(lines.select("file_name", "seq"), file_stats, ["file_name"], "inner")
        .filter(F.col("seq") <= F.col("first_seq"))
        .groupBy("file_name")
        .agg((F.count("*") + 1).alias("first_invalid_line"))
    )
    verdict = (
        F.when(~matches(F.col("file_name"), EVENT_FILE_PATTERN), "skipped")
        .when(F.col("invalid") > 0, "rejected")
        .otherwise("accepted")
    )
    return (
        files.join(file_stats.frame, "file_name", "left")
        .join(first_invalid_lines, "file_name", "left")
        .select(
            "file_name",
            F.zeroifnull("lines").alias("data_lines"),
            F.zeroifnull("invalid").alias("invalid_lines"),
            "first_invalid_line",
            verdict.alias("verdict"),
        )
    )


def find_event_line_errors(lines: DataFrame) -> DataFrame:
    """List validation errors in the raw event lines, by line and field, so they can be fixed upstream."""
    return (
        parse_records(lines, EVENTS)
        .filter(~F.col("is_valid"))
        .select("seq", "file_name", F.inline("faults"))
    )


def find_catalog_line_errors(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """List validation errors in the raw catalogue tables, by record and field, so they can be fixed upstream."""
    records = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in raw_tables.items()
    )
    invalid = parse_records(records, PRODUCTS, line_breaks=True).filter(
        ~F.col("is_valid")
    )
    return invalid.select("table_name", "seq", F.inline("faults"))


def count_session_id_variants(lines: DataFrame) -> DataFrame:
    """Count the raw format variants of each session ID and the lines that use a non-canonical one."""
    session_field = F.get(
        split_fields(F.col("line_text"), len(EVENTS)),
        EVENT_COLUMNS.index("user_session"),
    )
    raw_ids = lines.select(session_field.alias("field")).select(
        unquote(F.col("field")).alias("text")
    )
    variant_counts = raw_ids.groupBy("text").agg(F.count("*").alias("lines"))
    sessions = evaluate_once(
        variant_counts,
        ["text", "lines"],
        parse_uuid(F.col("text")).alias("user_session"),
    )
    non_canonical_lines = F.when(
        F.col("text") != F.col("user_session"), F.col("lines")
    ).otherwise(0)
    return (
        sessions.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("spellings"),
            F.sum(non_canonical_lines).alias("respelled_lines"),
        )
    )


def audit_monthly_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report whether each table will be consolidated, and count its exact duplicates and out-of-month rows."""
    return union_all(_audit_table(name, events) for name, events in tables.items())


def count_redelivered_rows(
    combined: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows of each table that already exist in ``combined``, matching on every event column.

    Consolidation appends without deduplicating, and cleaning cannot fix that for rows with a null timestamp. A share
    near 1 means the table was already consolidated; it is null for an empty table. The scan of ``combined`` is
    pruned to date ranges that cover the incoming rows.
    """
    incoming = union_all(
        df.select(*EVENT_COLUMNS, F.lit(name).alias("table_name"))
        for name, df in tables.items()
    )
    existing = combined.select(*EVENT_COLUMNS).filter(
        _build_date_pushdown_filter(incoming)
    )
    count_cols = {name: f"copies_{index}" for index, name in enumerate(tables)}
    row_counts = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.bool_or(F.isnull("table_name")).alias("held"),
            *(
                F.count_if(F.col("table_name") == name).alias(column)
                for name, column in count_cols.items()
            ),
        )
    )
    totals = (
        F.struct(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum(column)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("held"), F.col(column)))).alias(
                "already_held"
            ),
        )
        for name, column in count_cols.items()
    )
    by_table = row_counts.agg(F.array(*totals).alias("tables")).select(
        F.inline("tables")
    )
    return by_table.withColumn(
        "held_share", safe_divide(F.col("already_held"), F.col("row_count"))
    )


def _build_date_pushdown_filter(events: DataFrame) -> Column:
    """Build an ``event_time`` predicate that covers every day in ``events`` and can be pushed down to Parquet."""
    event_time = F.col("event_time")
    distinct_days = {
        day for (day,) in events.select(epoch_day("event_time")).distinct().collect()
    }
    days = sorted(distinct_days - {None})
    largest_gaps = sorted(
        sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[: _DAY_RANGES - 1]
    )
    start_days = days[:1] + [after for _, after in largest_gaps]
    end_days = [before for before, _ in largest_gaps] + days[-1:]

    def start_of_day(day: int) -> Column:
        return F.timestamp_micros(F.lit(to_micros(timedelta(days=day))))

    range_filters = (
        (event_time >= start_of_day(start)) & (event_time < start_of_day(end + 1))
        for start, end in zip(start_days, end_days)
    )
    return reduce(
        operator.or_,
        range_filters,
        event_time.isNull() if None in distinct_days else F.lit(False),
    )


def _audit_table(name: str, events: DataFrame) -> DataFrame:
    monthly_counts = (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(utc_month("event_time").alias("month"))
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    row_count = F.col("rows")
    has_timestamp = F.col("month").isNotNull()
    timestamped_count = F.when(has_timestamp, row_count)
    return monthly_counts.agg(
        F.lit(name).alias("table_name"),
        F.lit(is_monthly_table(name)).alias("picked_up"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.zeroifnull(F.sum(row_count - F.col("distinct_rows"))).alias("surplus_copies"),
        F.zeroifnull(F.sum(F.when(~has_timestamp, row_count))).alias("untimed_rows"),
        F.min_by("month", F.when(has_timestamp, F.struct(-row_count, "month"))).alias(
            "main_month"
        ),
        F.zeroifnull(F.sum(timestamped_count) - F.max(timestamped_count)).alias(
            "stray_rows"
        ),
    )
