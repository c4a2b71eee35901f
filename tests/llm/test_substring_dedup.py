"""Check suffix order against ``sorted``, and substring deduplication against a sliding-window reference."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    mutate_text,
    make_df,
    make_edge_case_docs,
    random_text,
    utf8,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.prefix_free import PrefixFreeParse
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.suffix_array import suffix_ranks
from tillhouse.llm.texts import Texts

repetitive_texts = st.lists(st.text("ab\0", max_size=60).map(str.encode), max_size=6)


def reference_substring_dedup(rows, min_bytes=50):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        data = utf8(text)
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), spans, deduped


def run_substring_dedup(docs, **options):
    rows = remove_repeats(docs, **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


def list_suffixes(texts):
    return [text[start:] for text in texts for start in range(len(text))]


@given(repetitive_texts)
@settings(deadline=None)
def test_suffix_ranks_count_smaller_suffixes(texts):
    flattened = Texts.of(pa.array(texts * 2, pa.binary()))
    suffixes = list_suffixes(texts * 2)
    sorted_suffixes = sorted(suffixes)
    assert suffix_ranks(flattened.data, flattened.offsets).tolist() == list(
        map(sorted_suffixes.index, suffixes)
    )


@given(repetitive_texts, st.integers(1, 5), st.integers(1, 7))
@settings(deadline=None, max_examples=300)
def test_prefix_free_parse_sorts_all_suffixes(texts, window, modulus):
    suffixes = list_suffixes(texts)
    parse = PrefixFreeParse.of(Texts.of(pa.array(texts, pa.binary())), window, modulus)
    order = parse.suffix_order(np.arange(len(suffixes)))
    assert [suffixes[position] for position in order] == sorted(suffixes)


def test_prefix_free_parse_compresses_repetitive_text():
    rng = random.Random(1)
    base = random_text(rng, 500)
    texts = Texts.of(pa.array([mutate_text(rng, base, 1) for _ in range(200)]))
    parse = PrefixFreeParse.of(texts)
    assert len(parse.dictionary.data) + len(parse.parse) < len(texts.data) / 8


@pytest.mark.parametrize("options", [{}, {"bundle_bytes": 3000, "crowded_texts": 5}])
def test_handles_shared_passages_near_duplicates_and_edge_case_rows(
    spark, as_if_large, options
):
    rng = random.Random(2)
    passage = random_text(rng, 30)
    base = random_text(rng, 120)
    texts = [
        f"{random_text(rng, n % 9)} {passage} {random_text(rng, n % 7)}"
        for n in range(60)
    ]
    texts += [mutate_text(rng, base, 6) for _ in range(30)] + [
        random_text(rng, 40) for _ in range(30)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_docs(1000, random_text(rng, 20))]
    assert_rows(
        run_substring_dedup(with_conflicting_columns(make_df(spark, rows)), **options),
        reference_substring_dedup(rows),
    )


def test_handles_short_windows_over_two_letter_alphabet(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("aé", k=rng.randrange(40)))) for n in range(120)]
    actual = run_substring_dedup(
        make_df(spark, rows), min_bytes=17, bundle_bytes=600, crowded_texts=30
    )
    assert_rows(actual, reference_substring_dedup(rows, 17))


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    line = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = [
        (1, line[:25]),
        (2, line[25:]),
        (3, line),
        (4, f"<{line[:49]}>"),
        (5, f"({line})"),
    ]
    spans = {
        doc_id: spans
        for doc_id, _, spans, _ in run_substring_dedup(make_df(spark, rows))
    }
    assert spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 51)]}


def test_handles_empty_input(spark):
    assert run_substring_dedup(make_df(spark, [])) == []


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_substring_dedup(rows)
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)
