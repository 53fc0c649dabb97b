"""Replay historical data through a streaming job for testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import scratch_folder
from tillroll.streaming.job import StreamJob

ROWS_PER_DELIVERY = 10_000_000_000


def replay(history_df: DataFrame, job: StreamJob, min_deliveries: int = 2) -> DataFrame:
    """Stream ``history_df`` through ``job`` in ``seq`` order and return the job's output table.

    Rows are written to an input directory in deliveries of roughly equal size. Like a scheduled run, the job
    starts for each delivery and stops once it is processed, so every run after the first resumes from the checkpoint.
    """
    spark, seq = history_df.sparkSession, F.col("seq")
    num_deliveries = max(
        min_deliveries, math.ceil(history_df.count() / ROWS_PER_DELIVERY)
    )
    quantiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    upper_bounds = (
        history_df.agg(
            F.percentile_approx(seq, quantiles, 100 * num_deliveries)
        ).first()[0]
        or []
    )

    input_dir = scratch_folder(spark, "inbox")
    remaining_df = history_df
    for upper_bound in sorted(set(upper_bounds[:-1])):
        _process_delivery(remaining_df.filter(seq <= upper_bound), input_dir, job)
        remaining_df = history_df.filter(seq > upper_bound)
    return _process_delivery(remaining_df, input_dir, job)


def _process_delivery(df: DataFrame, input_dir: str, job: StreamJob) -> DataFrame:
    df.write.mode("append").parquet(input_dir)
    return job.catch_up(df.sparkSession.readStream.schema(df.schema).parquet(input_dir))
