"""Shared DataFrame helpers for the operators. None of them runs Python on the executors."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.session import session_settings
from tillhouse.sources.scratch import spool, spooled

# Rows can be several megabytes each, so check the row group size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_INTERMEDIATE_TABLES: ContextVar[ExitStack | None] = ContextVar(
    "interim_tables", default=None
)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files.

    The table survives executor loss, so later failures never recompute its lineage. Any
    nondeterministic row numbers and range boundaries are fixed once it is written.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        if (cleanup_stack := _INTERMEDIATE_TABLES.get()) is not None:
            return cleanup_stack.enter_context(spooled(df, _PARQUET_OPTIONS))
        return spool(df, _PARQUET_OPTIONS)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it wrote."""
    with ExitStack() as cleanup_stack:
        context = copy_context()
        context.run(_INTERMEDIATE_TABLES.set, cleanup_stack)
        return stored(context.run(build_fn))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)


def iter_query_blocks(queries: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct query rows in blocks small enough to broadcast.

    Each block holds at most ``max_bytes`` of the binary ``text`` column, or a single oversized row.
    Blocks are fetched one at a time, so the query set need not fit in driver memory.
    """
    row_overhead = 64
    queries = stored(queries.distinct())
    total_bytes = (
        queries.agg(F.sum(F.octet_length("text") + row_overhead)).first()[0] or 1
    )
    block, block_bytes = [], 0
    for row in queries.repartition(
        math.ceil(4 * total_bytes / max_bytes)
    ).toLocalIterator():
        if block and block_bytes + len(row.text) + row_overhead > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(row)
        block_bytes += len(row.text) + row_overhead
    if block:
        yield block
