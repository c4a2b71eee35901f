"""Global ranking and prefix sums without a single-partition sort.

Rows are range-partitioned, so each partition holds a contiguous range of the sort order. Only the
partition sizes go to a single task, where their running total gives each partition's offset. The
partitions are checkpointed because Spark would sample new boundaries on each recomputation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add a 1-based row number as ``output_col``.

    ``order_by`` should be unique per row, since tied rows cannot be split across partitions.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_id").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    offsets = sizes.select("_range", (rows_before + 1 - F.col("first")).alias("_shift"))
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def add_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in ``sums``.

    Rows are range-partitioned by ``order_by``, which must be unique per row, and ``checkpoint``
    fixes the boundaries. Only one row of totals per partition goes to one task and is broadcast.
    """
    ranged = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    def sum_before(value: Column | str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    totals = ranged.groupBy("_range").agg(
        *(F.sum(v).alias(col) for col, v in sums.items())
    )
    offsets = totals.withColumns(
        {col: sum_before(col, Window.orderBy("_range")) for col in sums}
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumns(
            {col: F.col(col) + sum_before(v, range_window) for col, v in sums.items()}
        )
        .drop("_range")
    )


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank the distinct non-null values of a column within each group.

    Returns ``group`` (the ``by`` columns as a struct), ``value``, ``copies`` (its frequency),
    ``below`` (the count of rows with a smaller value) and ``n`` (the group size). Equal values are
    counted before the shuffle. A large group spans many partitions, identified by ``part``.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("everything"))
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("copies"))
        .select(group.alias("group"), F.col(column).alias("value"), "copies")
    )
    partitioned = materialize(
        counts.repartitionByRange("group", "value").withColumn(
            "part", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy("group")
    offsets = (
        partitioned.groupBy("group", "part")
        .agg(F.sum("copies").alias("size"))
        .select(
            "group",
            "part",
            (F.sum("size").over(group_window.orderBy("part")) - F.col("size")).alias(
                "start"
            ),
            F.sum("size").over(group_window).alias("n"),
        )
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("group", "part").orderBy("value")
    )
    rows_below = F.col("start") + running_count - F.col("copies")
    return partitioned.join(offsets, ["group", "part"]).select(
        "group", "part", "value", "copies", rows_below.alias("below"), "n"
    )


def value_up_to(position: Column) -> Column:
    """Return the value if its 0-based rank in its group is at most ``position``, else null.

    The maximum of this expression over a group is the value at that position.
    """
    return F.when(F.col("below") <= position, F.col("value"))


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based row number in ``output_col``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )
