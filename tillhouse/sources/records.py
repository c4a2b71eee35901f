"""Parse lines of landing CSV files into typed records, with a rejection reason for invalid ones.

Line 1 of a file is the header and each subsequent line is one record. A field is either unquoted
or fully double-quoted, with ``""`` escaping a quote. An unquoted empty field is null, a quoted one
is an empty string, and whitespace is preserved. Spark's CSV reader silently repairs stray quotes
and checks only the columns that a query uses, so it cannot validate a file for loading.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import LINEAGE_COLUMNS, QUARANTINE_SCHEMA
from tillhouse.sources.layouts import RecordLayout

MALFORMED = "malformed"
BAD_ENCODING = "bad_encoding"
HIDDEN_FILE = "hidden_file"
# Spark skips files prefixed with an underscore. Each gets a placeholder with this line number.
HIDDEN_FILE_LINE = 0

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def is_record() -> Column:
    """Check whether a line is a record rather than the file header."""
    return F.col("line_no") != 1


def raw_field(name: str) -> Column:
    """Return the ``split_lines`` output column that holds a field's unquoted text."""
    return F.col(f"{name}_text")


def _add_columns_without_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator to block predicate pushdown.

    A filter pushed below a plain projection would repeat the parsing for every field it uses.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def split_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``well_formed`` and, for well-formed lines, the text of each field (``raw_field``)."""
    line = F.col("line_text")
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )
    well_formed = F.array_size("_fields").eqNullSafe(len(columns))
    raw_columns = {
        f"{name}_text": F.when(well_formed, _unquote(F.get("_fields", position)))
        for position, name in enumerate(columns)
    }
    split_df = _add_columns_without_pushdown(lines_df, {"_fields": fields})
    return split_df.withColumns({"well_formed": well_formed, **raw_columns}).drop(
        "_fields"
    )


def is_invalid_field(layout: RecordLayout, name: str) -> Column:
    """Check whether a field of a split line fails type conversion. Null is always valid."""
    return (
        raw_field(name).isNotNull()
        & layout.fields[name].convert(raw_field(name)).isNull()
    )


def is_valid(layout: RecordLayout) -> Column:
    """Check whether a split line is well-formed, is valid UTF-8 and conforms to the layout."""
    valid = F.col("well_formed") & F.is_valid_utf8("line_text")
    for name in layout.columns:
        valid &= ~is_invalid_field(layout, name)
    return valid


def parse_lines(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add the typed fields and a rejection ``reason``, which is null for valid lines.

    Any line with invalid UTF-8, including a header, gets ``bad_encoding``. Otherwise, a record
    gets ``malformed`` for invalid quoting or a wrong field count, or else the name of the first
    field that fails type conversion.
    """
    typed_columns = {
        name: field_type.convert(raw_field(name))
        for name, field_type in layout.fields.items()
    }
    typed_df = _add_columns_without_pushdown(
        split_lines(lines_df, layout.columns), typed_columns
    )
    reason = (
        F.when(F.col("line_no") == HIDDEN_FILE_LINE, HIDDEN_FILE)
        .when(~F.is_valid_utf8("line_text"), BAD_ENCODING)
        .when(~is_record(), None)
        .when(~F.col("well_formed"), MALFORMED)
    )
    for name in layout.columns:
        reason = reason.when(raw_field(name).isNotNull() & F.col(name).isNull(), name)
    return typed_df.select(*lines_df.columns, *layout.columns, reason.alias("reason"))


def select_valid_records(parsed_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the valid records with their lineage columns and typed fields."""
    valid_df = parsed_df.filter(is_record() & F.col("reason").isNull())
    return valid_df.select(*LINEAGE_COLUMNS, *layout.columns)


def invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their lineage columns, raw text and rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(QUARANTINE_SCHEMA.names)


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Null out ``line_text`` for non-quarantined lines to halve the size of the persisted data."""
    return parsed_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
