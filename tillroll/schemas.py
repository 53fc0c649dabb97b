"""Explicit schemas for the shop's data. Schemas are never inferred, and every column is nullable."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Load order: unique and never null, but not consecutive.
SEQ = StructField("seq", LongType())

EVENTS = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", IntegerType()),
        StructField("price", DecimalType(8, 2)),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)
EVENT_LOG = StructType([SEQ, *EVENTS])

PRODUCTS = StructType(
    [
        StructField("product_id", IntegerType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
    ]
)
CATALOG = StructType([SEQ, *PRODUCTS])
# Catalog delivery number: null for the initial load, then counting from 1 for later deliveries.
DELIVERY = "delivery"

RAW_LINES = StructType(
    [
        SEQ,
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)
RAW_RECORDS = StructType([SEQ, StructField("line_text", StringType())])

EVENT_COLUMNS = tuple(EVENTS.names)
ATTRIBUTES = ("category_id", "category_code", "brand")
ENRICHED_COLUMNS = (*EVENT_COLUMNS, *ATTRIBUTES)

SESSION_KEY = ("user_id", "user_session")
# Identifies a product within a session.
JOURNEY_KEY = (*SESSION_KEY, "product_id")
