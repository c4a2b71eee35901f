"""The record layouts that dropped files are checked against. Fields bind by position."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from tillhouse.functions.fields import INTEGER, TIME, UUID, FieldType, decimal, text


@dataclass(frozen=True)
class RecordLayout:
    """The named and typed fields of a record, in file order."""

    name: str
    fields: Mapping[str, FieldType]

    @property
    def columns(self) -> list[str]:
        """The field names."""
        return list(self.fields)

    @property
    def schema(self) -> StructType:
        """The schema of a table of such records."""
        return StructType(
            [StructField(name, kind.data_type) for name, kind in self.fields.items()]
        )


# The per-file tables are strict about sessions but keep product ids as text.
MONTHLY_LAYOUT = RecordLayout(
    "monthly",
    {
        "event_time": TIME,
        "event_type": text(50),
        "product_id": text(50),
        "price": decimal(10),
        "user_id": INTEGER,
        "user_session": UUID,
    },
)

FACT_LAYOUT = RecordLayout(
    "fact",
    {
        "event_time": TIME,
        "event_type": text(255),
        "product_id": INTEGER,
        "price": decimal(18),
        "user_id": INTEGER,
        "user_session": text(255),
    },
)

IMPORT_LAYOUT = RecordLayout(
    "import",
    {
        "product_id": INTEGER,
        "category_id": INTEGER,
        "category_code": text(100),
        "brand": text(100),
    },
)

DIMENSION_LAYOUT = RecordLayout(
    "dimension",
    {
        "product_id": INTEGER,
        "category_id": INTEGER,
        "category_code": text(255),
        "brand": text(255),
    },
)
