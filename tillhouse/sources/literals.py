"""Build small DataFrames from literal rows, such as a model's centroids.

``createDataFrame`` would route the rows through Python workers and hide their size from the
optimizer. Literal expressions stay in the JVM, and the optimizer knows the result is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Return an all-nullable copy of a schema given as a ``StructType`` or DDL string."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, casting each value to its column's type."""
    fields = to_nullable_schema(schema).fields

    def row_to_struct(row: Sequence[object]) -> Column:
        pairs = zip(row, fields, strict=True)
        return F.struct(
            *(F.lit(value).cast(f.dataType).alias(f.name) for value, f in pairs)
        )

    structs = F.array(*map(row_to_struct, rows or [[None] * len(fields)]))
    df = spark.range(1, numPartitions=1).select(F.inline(structs))
    return df if rows else df.limit(0)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
