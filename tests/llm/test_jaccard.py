"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    mutate_text,
    make_df,
    make_edge_case_docs,
    reference_tokenize,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import JaccardJoin


def shingles(text, width=5):
    words = reference_tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, threshold_pct=80):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def find_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for i, j, *_ in edges:
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return components


def reference_components(rows, width=5, threshold_pct=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = find_components(
        len(rows), find_similar_pairs(shingle_sets, threshold_pct)
    )
    for (doc_id, _), doc_shingles, members in zip(
        rows, shingle_sets, components, strict=True
    ):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, len(doc_shingles), min(ids, default=None)


def make_near_duplicate_corpus(seed):
    """Build a corpus with near-threshold clusters, a chain of edits and shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    for num_words in (12, 40, 90, 150):
        base = random_text(rng, num_words)
        texts += [mutate_text(rng, base, rng.randrange(5)) for _ in range(30)]
    for _ in range(30):
        texts.append(mutate_text(rng, texts[-1], 2))
    boilerplate = random_text(rng, 50)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(4, 14))}" for _ in range(30)
    ]
    texts += [random_text(rng, rng.randrange(1, 7)) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_handle_edge_cases_with_small_bundles_and_tiles(spark, as_if_large):
    rows = make_near_duplicate_corpus(1)
    rows += make_edge_case_docs(1000, max(text for _, text in rows))
    actual = JaccardJoin(bundle_bytes=4000, tile_rows=4).components(
        with_conflicting_columns(make_df(spark, rows))
    )
    assert_rows(actual, reference_components(rows))


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(1, 14)))) for n in range(250)
    ]
    actual = JaccardJoin(width=2, threshold=0.55, tile_rows=8).components(
        make_df(spark, rows)
    )
    assert_rows(actual, reference_components(rows, 2, 55))


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_corpus(3)
    distinct_docs = sorted(
        (doc_id, text) for text, doc_id in {t: n for n, t in reversed(rows)}.items()
    )
    pairs = find_similar_pairs([shingles(text) for _, text in distinct_docs])
    expected = [
        (distinct_docs[i][0], distinct_docs[j][0], similarity)
        for i, j, similarity in pairs
    ]
    assert_rows(JaccardJoin(tile_rows=8).pairs(make_df(spark, rows)), expected)


def test_deduplicate_keeps_one_row_per_component(spark):
    at_threshold = [(7, "a b c d e f g h"), (3, "A b c d e f g h i")]
    below_threshold = [(8, "p q r s t u v"), (9, "p q r s t u v w")]
    blank_docs = [(20, None), (21, ""), (21, ""), (22, " ")]
    null_or_duplicate_ids = [(None, "x"), (30, "x"), (30, "x"), (None, "y")]
    rows = [*at_threshold, *below_threshold, *blank_docs, *null_or_duplicate_ids]
    docs = with_conflicting_columns(make_df(spark, rows))
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (3, 8, 9, 20, 21, 22, 30, None)],
    )


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    base = random_text(rng, 200)
    rows = [(n, mutate_text(rng, base, 1)) for n in range(800)]
    candidate_counts = []
    verify = JaccardJoin._verified

    def count_and_verify(self, pairs, members):
        candidate_counts.append(pairs.count())
        return verify(self, pairs, members)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    actual = JaccardJoin().components(make_df(spark, rows))
    assert_rows(actual.select("component_id").distinct(), [(0,)])
    assert sum(candidate_counts) < 20 * len(rows)


def test_empty_input(spark):
    assert JaccardJoin().components(make_df(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(5)
    path_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(399, n) for n in range(200, 300)]
    edges = (
        path_edges
        + star_edges
        + [(rng.randrange(300, 399), rng.randrange(300, 399)) for _ in range(60)]
    )
    labels = dict(
        connected_components(make_df(spark, edges, "a long, b long"), 80).collect()
    )
    expected_components = find_components(400, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    for node, label in labels.items():
        assert {
            other for other in labels if labels[other] == label
        } == expected_components[node]


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.near_duplicate_components(spark, sample_dir), reference_components(rows)
    )
