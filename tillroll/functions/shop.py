"""Column expressions for the shop domain: event types, monetary amounts, completeness and departments."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"

MONEY_TYPE = "decimal(18,2)"


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def count_non_null(*columns: str) -> Column:
    """Count the non-null values across ``columns`` in each row. Empty strings count as non-null."""
    return reduce(
        operator.add, (F.col(name).isNotNull().cast("int") for name in columns)
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort by ``columns`` with nulls last, since structs sort nulls first by default."""
    return [
        field
        for name in columns
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]


def sum_money(amount: Column | str = "price") -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def department(category_code: Column | str = "category_code") -> Column:
    """Return the first segment of a dot-separated category code, or null if that segment is empty."""
    return F.nullif(F.substring_index(category_code, ".", 1), F.lit(""))
