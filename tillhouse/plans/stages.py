"""Stages of restartable jobs. Each stage writes one table and records its input fingerprint."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import StageError
from tillhouse.sources.tables import Check, Table

log = logging.getLogger(__name__)


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, including duplicates."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    count, digest = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count} rows, digest {digest}"


def is_up_to_date(table: Table, input_fingerprint: str) -> bool:
    """Return whether the table is complete and was built from inputs with this fingerprint."""
    return table.built_from() == input_fingerprint


def run_stage(
    table: Table,
    input_fingerprint: str,
    build_df: Callable[[], DataFrame],
    check: Check | None = None,
) -> None:
    """Overwrite the table with ``build_df()`` unless it is up to date for ``input_fingerprint``."""
    if is_up_to_date(table, input_fingerprint):
        log.info("Table %s is up to date.", table.name)
        return
    try:
        table.replace(build_df(), check, built_from=input_fingerprint)
    except Exception as error:
        raise StageError(f"could not build table {table.name!r}: {error}") from error
    log.info("Built table %s.", table.name)
