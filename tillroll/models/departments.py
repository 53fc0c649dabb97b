"""Department imputation for products whose best catalogue record has no department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import all_not_null, department
from tillroll.operators.joins import lookup
from tillroll.operators.products import best_records

# Name of the constant feature present on every record, used for the majority-class fallback.
_FALLBACK = "any_record"


def infer_departments(catalog: DataFrame) -> DataFrame:
    """Return ``predicted_department`` and ``confidence`` for each product whose best record has no department.

    Each category id and brand is a feature that predicts the most frequent department among its records.
    A product uses the highest-confidence feature across its records, falling back to the most frequent department.
    """
    features = _extract_features(catalog)
    rules = (
        features.filter(all_not_null("department"))
        .groupBy("kind", "clue", "department")
        .agg(F.count("*").alias("votes"))
        .groupBy("kind", "clue")
        .agg(
            F.min_by("department", F.struct(-F.col("votes"), "department")).alias(
                "predicted_department"
            ),
            # Smooth by adding 1 to the denominator, so a feature value seen once does not get full confidence.
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        )
    )
    predictions = (
        lookup(features, rules, ["kind", "clue"], "inner")
        .groupBy("product_id")
        .agg(
            F.max(
                F.struct(
                    F.col("kind") != _FALLBACK, "confidence", "predicted_department"
                )
            ).alias("surest")
        )
    )
    unlabelled_products = (
        best_records(catalog).filter(department().isNull()).select("product_id")
    )
    return unlabelled_products.join(predictions, "product_id", "left").select(
        "product_id",
        "surest.predicted_department",
        F.coalesce("surest.confidence", F.lit(0.0)).alias("confidence"),
    )


def with_later_departments(predictions: DataFrame, additions: DataFrame) -> DataFrame:
    """Add the department of each product's best record in later ``additions``, as ground truth for evaluation."""
    labels = best_records(additions).select(
        "product_id", department().alias("later_department")
    )
    return predictions.join(labels, "product_id", "left")


def _extract_features(catalog: DataFrame) -> DataFrame:
    feature_cols = {
        "category": F.col("category_id").cast("string"),
        "brand": F.col("brand"),
        _FALLBACK: F.lit(""),
    }
    return (
        catalog.withColumns({"department": department(), **feature_cols})
        .unpivot(["product_id", "department"], list(feature_cols), "kind", "clue")
        .filter(all_not_null("clue"))
    )
