"""File-level validation for loads: one invalid record rejects its whole file, but no other file."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.schemas import FILE_COLUMNS
from tillhouse.sources.layouts import RecordLayout
from tillhouse.sources.records import (
    BAD_ENCODING,
    HIDDEN_FILE,
    MALFORMED,
    clear_valid_line_text,
    is_record,
    parse_lines,
    select_valid_records,
)
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

VALIDATION_SCHEMA = (
    "folder string, file_name string, accepted boolean, records bigint, invalid_records bigint, "
    "first_invalid_line bigint, reason string, misencoded_lines bigint, "
    "first_misencoded_line bigint"
)
_REJECTIONS_LOGGED = 20


def stage_parsed_records(
    lines: DataFrame, layout: RecordLayout
) -> AbstractContextManager[DataFrame]:
    """Parse lines into a staging table, so that validation and loading read the same records."""
    return spooled(clear_valid_line_text(parse_lines(lines, layout)))


def validate_files(parsed_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return each file's validation result, with the line and reason of its first failure, if any."""
    reasons = [MALFORMED, BAD_ENCODING, HIDDEN_FILE, *layout.columns]
    invalid_line = F.when(F.isnotnull("reason"), F.col("line_no"))
    misencoded_line = F.when(F.col("reason") == BAD_ENCODING, F.col("line_no"))
    # Aggregate the reason's index instead of its string to avoid sorting all the lines.
    first_reason_index = F.min_by(
        F.find_in_set("reason", F.lit(",".join(reasons))), invalid_line
    )
    return parsed_df.groupBy(*FILE_COLUMNS).agg(
        (F.count("reason") == 0).alias("accepted"),
        F.count_if(is_record()).alias("records"),
        F.count_if(is_record() & F.isnotnull("reason")).alias("invalid_records"),
        F.min(invalid_line).alias("first_invalid_line"),
        F.element_at(F.lit(reasons), first_reason_index).alias("reason"),
        F.count(misencoded_line).alias("misencoded_lines"),
        F.min(misencoded_line).alias("first_misencoded_line"),
    )


def accepted_records(
    parsed_df: DataFrame, validation_results: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Return the records of the accepted files, and log the first few rejected files."""
    rejected_files = validation_results.filter(~F.col("accepted"))
    rejected_sample = rejected_files.orderBy(*FILE_COLUMNS).take(_REJECTIONS_LOGGED + 1)
    for file in rejected_sample[:_REJECTIONS_LOGGED]:
        file_path = f"{file.folder}/{file.file_name}"
        log.warning(
            "Rejected %s at line %d: %s.",
            file_path,
            file.first_invalid_line,
            file.reason,
        )
    if len(rejected_sample) > _REJECTIONS_LOGGED:
        log.warning(
            "More files were rejected; the load's table of files lists them all."
        )
    records = select_valid_records(parsed_df, layout)
    if not rejected_sample:
        return records
    return lookup_join(
        records,
        measured(rejected_files.select(*FILE_COLUMNS)),
        FILE_COLUMNS,
        "left_anti",
    )


def require_accepted_file(validation_results: DataFrame, report_name: str) -> None:
    """Stop a load that has nothing to load, so that a mistyped name cannot empty a table."""
    if not validation_results.filter("accepted").take(1):
        raise IntegrityError(
            f"no file was accepted; {report_name} lists those that were found"
        )


@contextmanager
def validated(
    lines: DataFrame, layout: RecordLayout, report: Table, allow_empty: bool = True
) -> Iterator[DataFrame]:
    """Write per-file validation results to ``report``, then yield the accepted files' records."""
    with stage_parsed_records(lines, layout) as parsed_df:
        report.replace(validate_files(parsed_df, layout))
        if not allow_empty:
            require_accepted_file(report.read(), report.name)
        yield accepted_records(parsed_df, report.read(), layout)
