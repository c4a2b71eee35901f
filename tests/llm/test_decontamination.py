"""Test suffix-array matching against an n-gram index and a brute-force scan of position pairs."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product
from os.path import commonprefix

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    random_text,
    utf8,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import decontaminate, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower()))


def reference_overlaps(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in set(map(tuple, rows)):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 400}]
)
def test_matches_reference_on_injected_passages_and_edge_cases(spark, options):
    rng = random.Random(1)
    question = random_text(rng, 30)
    passage = random_text(rng, 14)
    items = [
        (2, question),
        (2, question),
        (10, f"{question} {passage}"),
        (None, "É, É"),
        (3, None),
    ]
    items += [(4, "?!"), (5, "so"), (6, "la " * 12)]
    words = question.split()
    texts = [
        " ".join(words[:9]),
        "-".join(words[3:13]),
        " ".join(words[:5]),
        " ".join(words[5:11]),
    ]
    texts += [
        f"{random_text(rng, n)} {passage}. {random_text(rng, n)}" for n in range(10)
    ]
    rows = [*enumerate(texts), *make_edge_case_docs(100, question)]
    docs = with_conflicting_columns(make_df(spark, rows))
    benchmark = with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))

    expected = list(reference_overlaps(rows, items))
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted({match.item_id for match in row.matches}),
        )
        for row in find_overlaps(docs, benchmark, **options).collect()
    ]
    assert_rows(actual, expected)
    decontaminated_df = decontaminate(docs, benchmark, **options)
    assert decontaminated_df.columns == docs.columns
    clean_rows = [row for row in rows if not next(reference_overlaps([row], items))[2]]
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_finds_maximal_matches_with_offsets(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(46)]
    rows = list(enumerate(texts[:40]))
    items = [*enumerate(texts[40:]), (9, "a b a")]

    def find_maximal_matches(doc, item):
        for i, j in product(range(len(doc)), range(len(item))):
            length = len(commonprefix([doc[i:], item[j:]]))
            if length >= min(5, len(item)) and not (
                i and j and doc[i - 1] == item[j - 1]
            ):
                yield i, length, j

    expected = [
        (doc_id, i, length, str(item_id), j)
        for (doc_id, doc), (item_id, item) in product(rows, items)
        for i, length, j in find_maximal_matches(doc.split(), item.split())
    ]
    actual = find_overlaps(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), window=5
    )
    assert_rows(actual.selectExpr("doc_id", "inline(matches)"), expected)


def test_handles_document_with_many_matches(spark):
    docs = make_df(spark, [(1, "w " * 200_000)])
    items = make_df(spark, [(1, "w w w")], BENCHMARK_SCHEMA)
    assert_rows(find_overlaps(docs, items).drop("matches"), [(1, 200_000, 200_000, 3)])


def test_empty_tables(spark):
    docs = make_df(spark, [(1, "a b"), (2, None)])
    items = make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert_rows(
        find_overlaps(docs, items.limit(0)), [(1, 2, [], 0, 0), (2, 0, [], 0, 0)]
    )
    assert_rows(find_overlaps(docs.filter("doc_id = 2"), items), [(2, 0, [], 0, 0)])
    assert find_overlaps(docs.limit(0), items).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_overlaps(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, sample_dir).drop("longest_match"), expected
    )
