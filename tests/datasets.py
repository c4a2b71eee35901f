"""Builders for small test datasets. All rows, including malformed ones, are synthetic.

The edge-case dataset samples from a small pool of mostly boundary values, so ties, duplicates,
nulls and events exactly on a boundary are common.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import EVENT_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA
from tillhouse.settings import MONTHLY_FILES
from tillhouse.sources.literals import to_nullable_schema

SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "event_delivery": EVENT_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "catalog_refresh": PRODUCT_SCHEMA,
    "event_csv_lines": LINE_SCHEMA,
    "catalog_csv_lines": LINE_SCHEMA,
}
# Force large-data query plans on small inputs by disabling auto-broadcast and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
EVENT_HEADER = ",".join(EVENT_SCHEMA.names)
CATALOG_HEADER = ",".join(PRODUCT_SCHEMA.names)
SESSION_ID = "0a1b2c3d-0000-4000-8000-00000000abcd"

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "ends\r\n",
    "lone\rreturn",
    "#hash",
    "tab\t",
    "é공방",
    "￮",
    "🌿",
]

_BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:59.5",
    "2022-09-30 23:59:59",
    "2022-10-01 00:00:00",
    "2022-10-31 23:30:00",
    "2022-11-06 01:30:00",
    "2022-12-31 23:59:59",
    "2023-02-21 23:59:59",
    "2023-02-28 23:59:59",
    "2023-03-01 12:00:00",
    "2023-03-12 02:30:00",
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(seconds=1),
    timedelta(minutes=30),
    timedelta(hours=168),
]
_EVENT_TYPES = 4 * ["view", "cart", "purchase"] + [
    "remove_from_cart",
    None,
    "",
    "Purchase",
    "purchase ",
]
_PRICES = [
    None,
    "-12.50",
    "0.00",
    "0.10",
    "1.50",
    "1.50",
    "5.90",
    "50.00",
    "250.00",
    "99999.99",
]

_VALID_FIELDS = [
    [
        "2022-10-01 00:00:00",
        '"2022-11-30 23:59:59.000001 UTC"',
        "2023-03-12 02:30:00.5",
        "",
    ],
    ["view", "purchase", '"a,""b"""', '""', "", "NULL", " x\\", "🌿" * 50],
    ["1", "+2", "0003", '"4"', "-9223372036854775808", ""],
    ["1.5", '"1.50"', "1.005", "-1.005", "+7", "99999999.994", "0." + "9" * 60, ""],
    ["1", "9223372036854775807", "-0", ""],
    [SESSION_ID, SESSION_ID.upper(), ""],
]
_INVALID_FIELDS = [
    [
        "2023-02-29 00:00:00",
        "2022-10-01 24:00:00",
        "2022-10-01",
        "0000-01-01 00:00:00",
        '""',
    ],
    ["x" * 51, "x" * 256, 'a"b', '"open', '"a"b', '"' + '""' * 3000 + '"'],
    ["sku-1", "9223372036854775808", "1.0", " 1", "١", '""'],
    ["99999999.995", "9" * 17, "NaN", "1e3", ".5", "5.", '"1,5"', "1.5 ", '""'],
    ["1 ", "one", "1,2"],
    ["not-a-uuid", '""', "s" * 256, SESSION_ID + " "],
]


def event(
    time: str | None = "2022-10-01 10:00:00",
    kind: str | None = "purchase",
    product: int | None = 1,
    price: str | float | None = "1.00",
    user: int | None = 1,
    session: str | None = "s",
) -> tuple:
    """Build an event row, parsing ``time`` as a datetime and ``price`` as a decimal."""
    timestamp = None if time is None else datetime.fromisoformat(time)
    amount = None if price is None else Decimal(str(price)).quantize(Decimal("0.01"))
    return timestamp, kind, product, amount, user, session


def month(year: int, month_of_year: int) -> int:
    """Return the first day of the month as an epoch day, matching ``month_start_epoch_day``."""
    return (datetime(year, month_of_year, 1) - datetime(1970, 1, 1)).days


def csv_record(row: tuple) -> str:
    """Format a row as a CSV record. Values must not contain commas or quotes."""
    return ",".join("" if value is None else str(value) for value in row)


def make_line_rows(folder: str, file_name: str, lines: Sequence[str]) -> list[tuple]:
    """Build one row per line of an input file, numbering lines from 1."""
    return [
        (folder, file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str = EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the event schema by default."""
    schema = to_nullable_schema(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_csv_files(folder: Path, records_by_file: Mapping[str, Sequence[str]]) -> str:
    """Write each named CSV file with a placeholder header followed by its records."""
    for name, records in records_by_file.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in ["header", *records]), "utf-8"
        )
    return str(folder)


def write_table(
    path: Path, rows: Sequence[tuple], table_name: str = "shop_events"
) -> str:
    """Write rows as one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all six input tables, leaving any missing from ``tables`` empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", tables.get(name, []), name)
    return str(folder)


def make_edge_case_events(seed: int, count: int, users: int = 60) -> list[tuple]:
    """Generate events with many boundary values, skewed so about a third belong to one user."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        user = 0 if rng.random() < 1 / 3 else int(users * rng.random() ** 2)
        time = datetime.fromisoformat(
            rng.choice(_BOUNDARY_TIMESTAMPS[: len(_BOUNDARY_TIMESTAMPS) - user % 8])
        )
        time += rng.choice(_TIME_OFFSETS) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1])
        )
        rows.append(
            event(
                None if rng.random() < 0.05 else str(time),
                rng.choice(_EVENT_TYPES),
                rng.choice([None, 1, 1, 1, *range(2, 16)]),
                rng.choice(_PRICES),
                None if rng.random() < 0.05 else user * 2**33,
                (
                    rng.choice(EDGE_CASE_STRINGS)
                    if rng.random() < 0.2
                    else rng.choice(["s", "S"])
                ),
            )
        )
    return rows + rng.choices(rows, k=count // 5)


def _make_edge_case_catalog(seed: int, products: range) -> list[tuple]:
    rng = random.Random(seed)
    codes = [
        None,
        "",
        ".",
        "a",
        "a.",
        ".b",
        "a.b",
        "a.b.c",
        "A.b",
        "unknown.b",
        " a .b\n",
    ]
    category_ids = [None, 10**17 + 1, 10**17 + 2, -1]
    rows = [
        (
            product,
            rng.choice(category_ids),
            rng.choice(codes),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for product in [None, *products]
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    code_point_order_rows = [(2, -2, "a.b", "￮"), (2, -2, "a.b", "🌿")]
    return rows + rng.choices(rows, k=5) + code_point_order_rows


def _make_edge_case_event_lines() -> list[tuple]:
    rng = random.Random(5)

    def make_record(field_index: int | None = None, value: str = "") -> str:
        fields = [rng.choice(choices) for choices in _VALID_FIELDS]
        if field_index is not None:
            fields[field_index] = value
        return ",".join(fields)

    malformed_lines = [
        make_record(i, value)
        for i, values in enumerate(_INVALID_FIELDS)
        for value in values
    ]
    malformed_lines += ["", EVENT_HEADER, ",,,,", ",,,,,,"]
    rows = []
    for index, line in enumerate(malformed_lines):
        name = MONTHLY_FILES[index % len(MONTHLY_FILES)]
        rows += make_line_rows(
            f"damaged_{index}", name, [EVENT_HEADER, make_record(), line, make_record()]
        )
    other_names = [
        "007.csv",
        "events.csv",
        "Data.csv",
        "old/data_2022_oct.csv",
        "a.csv.bak",
    ]
    for folder in ("sound_a", "sound_b"):
        for name in (*MONTHLY_FILES, *other_names):
            rows += make_line_rows(
                folder,
                name,
                [make_record(), ",,,,,", *(make_record() for _ in range(12))],
            )
    return rows + make_line_rows(
        "sound_a", "data_2023_mar.csv", ["\ufeff" + EVENT_HEADER]
    )


def _make_edge_case_catalog_lines() -> list[tuple]:
    valid_lines = [
        "1,100000000000000001,a.b,acme",
        '1,,"",',
        '2,7,"x,""y""", b ',
        ",,,",
        "3,,,NULL",
    ]
    files = {
        ("a", "item.csv"): valid_lines,
        ("b", "item.csv"): [*valid_lines, "4,1,c," + "é" * 101],
        ("c", "item.csv"): ["4,0,c,d", "5,1.0,c,d"],
        ("d", "item.csv"): ["4,0,c,d", "5,1,c"],
        ("e", "item.csv"): [],
        ("a", "item.csv.bak"): ["4,0,c,d"],
    }
    return [
        row
        for path_parts, lines in files.items()
        for row in make_line_rows(*path_parts, [CATALOG_HEADER, *lines])
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build edge-case rows for all six input tables."""
    null_field_events = [
        event(time=None, user=-1),
        event(price=None, user=-2),
        event(kind=None, price=None, user=-3),
        event(None, None, None, None, None, None),
    ]
    events = make_edge_case_events(seed=1, count=1500) + 2 * null_field_events
    returning_user_events = [
        event("2023-03-20 00:00:00", "view", user=-1),
        event(kind="view", user=-2),
    ]
    return {
        "shop_events": events,
        "event_delivery": make_edge_case_events(seed=2, count=300, users=80)
        + events[::20]
        + returning_user_events,
        "product_catalog": _make_edge_case_catalog(seed=3, products=range(1, 13)),
        "catalog_refresh": _make_edge_case_catalog(seed=4, products=range(8, 15)),
        "event_csv_lines": _make_edge_case_event_lines(),
        "catalog_csv_lines": _make_edge_case_catalog_lines(),
    }
