"""Check sharded block-max WAND against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    VOCABULARY,
    make_df,
    make_edge_case_docs,
    utf8,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.search import build_index
from tillhouse.llm.texts import Texts
from tillhouse.llm.wand import SCORE_UNIT, Bm25, InvertedIndex, Searcher

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", utf8(text).lower()))


def reference_search(rows, query_rows, k=10):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_length = sum(terms.total() for _, terms in docs) / len(docs)
    length_norms = [
        1.2 * (0.25 + 0.75 * terms.total() / avg_length) for _, terms in docs
    ]
    for query_id, text in set(map(tuple, query_rows)):
        query_terms, scored = count_terms(text).keys(), []
        for (doc_id, terms), length_norm in zip(docs, length_norms, strict=True):
            term_scores = [
                idf[t] * 2.2 * terms[t] / (terms[t] + length_norm)
                for t in query_terms & terms.keys()
            ]
            scored += [(-math.fsum(term_scores), doc_id is None, doc_id)] * bool(
                term_scores
            )
        for rank, (neg_score, _, doc_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, doc_id, -neg_score


def make_skewed_texts(rng, count, word_limit):
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    sizes = (rng.randrange(1, word_limit) for _ in range(count))
    return [" ".join(rng.choices(VOCABULARY, weights, k=size)) for size in sizes]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (15_000, 4000)]
)
def test_handles_ties_duplicates_and_edge_case_rows(spark, shard_bytes, block_bytes):
    rng = random.Random(1)
    texts = make_skewed_texts(rng, 900, 80)
    texts += 500 * texts[:1]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_docs(5000, "Rare, words")]
    rng.shuffle(rows)
    query_rows = [
        *enumerate(make_skewed_texts(rng, 20, 5) + texts[:20]),
        *make_edge_case_docs(100, "rare absent"),
    ]
    index = build_index(with_conflicting_columns(make_df(spark, rows)), shard_bytes)
    actual = index.search(
        with_conflicting_columns(make_df(spark, query_rows, QUERIES_SCHEMA)),
        k=7,
        block_bytes=block_bytes,
    )
    assert_rows(actual, reference_search(rows, query_rows, k=7))


def test_short_query_fully_scores_few_documents(monkeypatch):
    index = InvertedIndex.of(
        Texts.of(pa.array(make_skewed_texts(random.Random(2), 4000, 100)))
    )
    doc_freqs = np.diff(index.offsets)
    bm25 = Bm25(4000, index.lengths.mean(), 1.2, 0.75)
    searcher = Searcher(index, index.terms, bm25.idf(doc_freqs), bm25)
    seek_calls, original_seek = [], searcher._seek
    monkeypatch.setattr(
        searcher, "_seek", lambda *args: seek_calls.append(args) or original_seek(*args)
    )
    docs, _ = searcher.top(
        np.argsort(doc_freqs)[[300, 500, -3, -2, -1]], k=10, threshold=0
    )
    assert len(docs) == 10 and all(
        len(lagging_terms) == 3 for lagging_terms, _ in seek_calls
    )
    assert sum(len(pivots) for _, pivots in seek_calls) < 50


def test_long_query_fully_scores_few_documents(monkeypatch):
    index = InvertedIndex.of(
        Texts.of(pa.array(make_skewed_texts(random.Random(3), 4000, 300)))
    )
    doc_freqs = np.diff(index.offsets)
    bm25 = Bm25(4000, index.lengths.mean(), 1.2, 0.75)
    searcher = Searcher(index, index.terms, bm25.idf(doc_freqs), bm25)
    seek_calls, original_seek = [], searcher._seek
    monkeypatch.setattr(
        searcher, "_seek", lambda *args: seek_calls.append(args) or original_seek(*args)
    )
    docs, _ = searcher.top(np.argsort(doc_freqs)[::3], k=10, threshold=0)
    assert len(docs) == 10 and sum(len(pivots) for _, pivots in seek_calls) < 50


@pytest.mark.parametrize("impact_bytes", [0, 3000, 1 << 20])
def test_scores_are_exact_regardless_of_impact_budget(monkeypatch, impact_bytes):
    monkeypatch.setattr("tillhouse.llm.wand._MAX_IMPACT_BYTES", impact_bytes)
    index = InvertedIndex.of(
        Texts.of(pa.array(2 * make_skewed_texts(random.Random(4), 300, 3000)))
    )
    doc_freqs = np.diff(index.offsets)
    bm25 = Bm25(600, index.lengths.mean(), 1.2, 0.75)
    weights = np.repeat(bm25.idf(doc_freqs) / SCORE_UNIT, doc_freqs)
    term_scores = np.ceil(
        bm25.saturation(index.frequencies, index.lengths[index.docs]) * weights
    )
    doc_scores = np.bincount(index.docs, term_scores)
    expected_docs = np.argsort(-doc_scores, kind="stable")[:9]
    searcher = Searcher(index, index.terms, bm25.idf(doc_freqs), bm25)
    for threshold in (0, doc_scores[expected_docs[-1]]):
        docs, scores = searcher.top(np.argsort(doc_freqs), 9, threshold)
        assert (
            docs.tolist() == expected_docs.tolist()
            and scores.tolist() == doc_scores[expected_docs].tolist()
        )


def test_empty_inputs_return_no_results(spark):
    queries_df = make_df(spark, [(1, "word")], QUERIES_SCHEMA)
    assert build_index(make_df(spark, [])).search(queries_df).collect() == []
    empty_index = build_index(make_df(spark, [(1, None)]))
    assert (
        empty_index.search(queries_df).collect()
        == empty_index.search(queries_df.limit(0)).collect()
        == []
    )
    assert (
        empty_index.search(make_df(spark, [(1, "...")], QUERIES_SCHEMA)).collect() == []
    )


def test_similar_documents_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_search(rows, [row for row in rows if row.doc_id % 50 == 0])
    assert_rows(queries.similar_documents(spark, sample_dir), expected)
