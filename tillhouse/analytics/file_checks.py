"""Data quality checks on the raw lines of incoming CSV files, run before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.operators.cleaning import clean_prices
from tillhouse.schemas import FILE_COLUMNS, LINEAGE_COLUMNS
from tillhouse.sources.layouts import FACT_LAYOUT, MONTHLY_LAYOUT, RecordLayout
from tillhouse.sources.records import (
    is_invalid_field,
    is_record,
    is_valid,
    raw_field,
    split_lines,
)

# Monthly files are named like data_2022_oct.csv.
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_MONTHLY_FILE_PATTERN = rf"\Adata_(\d{{4}})_({'|'.join(_MONTHS)})\.csv\z"


def _parse_file_month() -> Column:
    year, month = (
        F.regexp_extract("file_name", _MONTHLY_FILE_PATTERN, group) for group in (1, 2)
    )
    month_number = F.find_in_set(month, F.lit(",".join(_MONTHS)))
    return F.when(year != "", F.make_date(year.try_cast("int"), month_number, F.lit(1)))


def event_file_audit(lines: DataFrame) -> DataFrame:
    """Return each file's time range and total, invalid (per layout) and out-of-month counts."""
    fact_time = FACT_LAYOUT.fields["event_time"].convert(raw_field("event_time"))
    validated = split_lines(lines, FACT_LAYOUT.columns).select(
        *LINEAGE_COLUMNS,
        (is_record() & ~is_valid(MONTHLY_LAYOUT)).alias("bad_monthly"),
        (is_record() & ~is_valid(FACT_LAYOUT)).alias("bad_fact"),
        fact_time.alias("time"),
    )
    event_time = F.when(is_record() & ~F.col("bad_fact"), F.col("time"))
    invalid_line_no = F.when(F.col("bad_monthly") | F.col("bad_fact"), F.col("line_no"))
    monthly_stats = validated.groupBy(
        *FILE_COLUMNS, month_of(event_time).alias("month")
    ).agg(
        F.count_if(is_record()).alias("records"),
        F.count_if("bad_monthly").alias("invalid_monthly"),
        F.count_if("bad_fact").alias("invalid_fact"),
        F.min(invalid_line_no).alias("first_invalid_line"),
        F.min(event_time).alias("min_time"),
        F.max(event_time).alias("max_time"),
    )
    file_month = _parse_file_month()
    out_of_month = F.when(F.col("month") != file_month, F.col("records")).when(
        file_month.isNotNull(), 0
    )
    return monthly_stats.groupBy(*FILE_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "invalid_monthly", "invalid_fact")
        ),
        *(F.min(name).alias(name) for name in ("first_invalid_line", "min_time")),
        F.max("max_time").alias("max_time"),
        F.sum(out_of_month).alias("out_of_month"),
    )


def column_violations(lines: DataFrame, layouts: Sequence[RecordLayout]) -> DataFrame:
    """Count null and invalid values per column in well-formed records.

    The layouts must have the same columns; they are all checked in one pass.
    """
    records = split_lines(lines.filter(is_record()), layouts[0].columns).filter(
        "well_formed"
    )
    counts = [
        F.struct(
            F.lit(layout.name).alias("schema_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("checked"),
            F.count_if(raw_field(name).isNull()).alias("null_values"),
            F.count_if(is_invalid_field(layout, name)).alias("violations"),
        )
        for layout in layouts
        for name in layout.columns
    ]
    return records.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def extract_valid_prices(lines: DataFrame) -> DataFrame:
    """Return the parsed and raw price of each well-formed event record with a parseable price."""
    records = split_lines(lines.filter(is_record()), FACT_LAYOUT.columns)
    return clean_prices(
        records.select(*LINEAGE_COLUMNS, raw_field("price")), "price_text"
    )
