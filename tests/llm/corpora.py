"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ba", "ké", "lo", "mi", "nu", "ra", "so", "te", "vi", "zü")
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_no id size text_key text_no bundle component place found point number _range a.b"
).split()

Doc = tuple[int | None, str | None]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random edits, each replacing one word with zero, one or two random words."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(VOCABULARY, k=rng.randrange(3))
    return " ".join(words)


def make_edge_case_docs(first_id: int, text: str) -> list[Doc]:
    """Build documents with nulls, blanks, duplicate rows and IDs, and very long texts.

    Several of the documents contain ``text``.
    """
    long_text = f"{random_text(random.Random(first_id), 30_000)} {text}"
    texts = [None, None, "", " \t\r\n\v\f", "...", "\0", "É É", text.upper(), long_text]
    rows = list(enumerate([*texts, "la " * 3000, "la " * 2000], first_id))
    duplicate_id = first_id + len(rows)
    return [
        *rows,
        (duplicate_id, text),
        (duplicate_id, text),
        (duplicate_id, "so"),
        (None, text),
        (None, None),
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, using a map type that cannot be sorted or hashed."""
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def reference_tokenize(text: str | None) -> list[bytes]:
    return utf8(text).lower().split()
