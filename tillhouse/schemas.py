"""Table schemas and column names shared across jobs. All columns are nullable."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 2)
MONEY_TYPE = DecimalType(28, 2)

EVENT_SCHEMA = (
    StructType()
    .add("event_time", TimestampNTZType())
    .add("event_type", StringType())
    .add("product_id", LongType())
    .add("price", PRICE_TYPE)
    .add("user_id", LongType())
    .add("user_session", StringType())
)

ATTRIBUTE_SCHEMA = (
    StructType()
    .add("category_id", LongType())
    .add("category_code", StringType())
    .add("brand", StringType())
)

# Source location of each raw input line. Line numbers are 1-based.
LINEAGE_SCHEMA = (
    StructType()
    .add("folder", StringType())
    .add("file_name", StringType())
    .add("line_no", LongType())
)

PRODUCT_SCHEMA = StructType([EVENT_SCHEMA["product_id"], *ATTRIBUTE_SCHEMA])
ENRICHED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, *ATTRIBUTE_SCHEMA])
EVENT_WITH_LINEAGE_SCHEMA = StructType([*LINEAGE_SCHEMA, *EVENT_SCHEMA])
LINE_SCHEMA = StructType([*LINEAGE_SCHEMA]).add("line_text", StringType())
QUARANTINE_SCHEMA = StructType([*LINE_SCHEMA]).add("reason", StringType())

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
ATTRIBUTE_COLUMNS = tuple(ATTRIBUTE_SCHEMA.names)
LINEAGE_COLUMNS = tuple(LINEAGE_SCHEMA.names)
FILE_COLUMNS = ("folder", "file_name")

ACTIVITY_FEATURES = ("visit_count", "purchase_count", "total_spent")
RFM_FEATURES = ("recency_days", "frequency", "monetary")
