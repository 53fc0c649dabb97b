"""Data quality checks for the product catalogue and its join with the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import PURCHASE, count_non_null, is_event_type, sum_money
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import following, min_before, with_ordered_scans
from tillroll.operators.products import best_records, merge_best_records, record_rank
from tillroll.schemas import ATTRIBUTES


def summarize_completeness(catalog: DataFrame) -> DataFrame:
    """Count total, null-key and best records for each combination of non-null attributes."""
    completeness_cols = {
        f"has_{name}": F.col(name).isNotNull() for name in ATTRIBUTES
    } | {"score": count_non_null(*ATTRIBUTES)}
    record_counts = (
        catalog.withColumns(completeness_cols)
        .groupBy(*completeness_cols)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("product_id").isNull()).alias("keyless_records"),
        )
    )
    best_counts = (
        best_records(catalog)
        .withColumns(completeness_cols)
        .groupBy(*completeness_cols)
        .agg(F.count("*").alias("best_records"))
    )
    return record_counts.join(best_counts, list(completeness_cols), "left").fillna(
        0, ["best_records"]
    )


def trace_best_record_history(catalog: DataFrame) -> DataFrame:
    """Track each product's running best record in load order, flagging the records that became the new best."""
    ranked = _drop_null_product_ids(catalog).select(
        "seq",
        "product_id",
        count_non_null(*ATTRIBUTES).alias("score"),
        record_rank().alias("rank"),
    )
    rank = F.col("rank")
    best_prior_rank = F.col("best_earlier")
    return with_ordered_scans(
        ranked,
        ["product_id"],
        ["seq"],
        next_seq=following(F.col("seq")),
        best_earlier=min_before(rank),
    ).select(
        "seq",
        "product_id",
        "score",
        "next_seq",
        (best_prior_rank.isNull() | (rank < best_prior_rank)).alias("takes_lead"),
        F.least(rank, best_prior_rank)["seq"].alias("leader_seq"),
    )


def find_attribute_conflicts(catalog: DataFrame) -> DataFrame:
    """Find product attributes that have conflicting values, or are null in the best record but set in another."""
    string_attributes = (F.col(name).cast("string").alias(name) for name in ATTRIBUTES)
    problem = F.when(
        F.col("chosen_value").isNull() & (F.col("distinct_values") > 0), "lost"
    ).when(F.col("distinct_values") > 1, "conflict")
    return (
        _drop_null_product_ids(catalog)
        .select("product_id", record_rank().alias("rank"), *string_attributes)
        .unpivot(["product_id", "rank"], list(ATTRIBUTES), "attribute", "value")
        .groupBy("product_id", "attribute", "value")
        .agg(F.min("rank").alias("rank"))
        .groupBy("product_id", "attribute")
        .agg(
            F.count("value").alias("distinct_values"),
            F.min_by("value", "rank").alias("chosen_value"),
        )
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def find_unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find products that have events but no catalogue record, and summarize their unenriched traffic."""
    return (
        lookup(
            _drop_null_product_ids(events),
            catalog.select("product_id").distinct(),
            ["product_id"],
            "anti",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def find_idle_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best record for each catalogue product that has no events."""
    products = best_records(catalog).select("product_id", *ATTRIBUTES, "records")
    return products.join(events.select("product_id").distinct(), "product_id", "anti")


def compute_join_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the extra rows and price total per product if the catalogue were joined without deduplication.

    Both sides are aggregated first, so the fan-out join itself is never executed.
    """
    event_totals = events.groupBy("product_id").agg(
        F.count("*").alias("event_rows"), sum_money().alias("total")
    )
    catalog_counts = catalog.groupBy("product_id").agg(
        F.count("*").alias("catalog_rows")
    )
    extra_matches = F.col("catalog_rows") - 1
    return event_totals.join(
        catalog_counts.filter(extra_matches > 0), "product_id"
    ).select(
        "product_id",
        "event_rows",
        "catalog_rows",
        (F.col("event_rows") * extra_matches).alias("surplus_rows"),
        (F.col("total") * extra_matches.cast("decimal(19,0)")).alias("surplus_total"),
    )


def compute_change_impact(
    events: DataFrame, catalog: DataFrame, additions: DataFrame
) -> DataFrame:
    """List the attributes that merging the newer ``additions`` would change, with the number of events affected.

    ``change`` is ``filled``, ``altered`` or ``emptied``; the last is possible because whole records are
    replaced. Products without events are included with a count of 0.
    """
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    attribute_structs = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in ATTRIBUTES
    )
    return (
        merge_best_records(best_records(catalog), best_records(additions))
        .select("product_id", F.inline(F.array(*attribute_structs)))
        .filter(~old_value.eqNullSafe(new_value))
        .withColumn(
            "change",
            F.when(old_value.isNull(), "filled")
            .when(new_value.isNull(), "emptied")
            .otherwise("altered"),
        )
        .join(
            events.groupBy("product_id").agg(F.count("*").alias("events")),
            "product_id",
            "left",
        )
        .fillna(0, ["events"])
    )


def _drop_null_product_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("product_id").isNotNull())
