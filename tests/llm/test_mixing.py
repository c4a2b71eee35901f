"""Check mix targets against iterative reallocation, and mix order against a sorted list of all copies."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, get_physical_plan, stored_plans
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    reference_tokenize,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import cycling_weights, plan_mix
from tillhouse.llm.texts import word_count

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = cycling_weights(1, 2, 3)


def make_corpus():
    rng = random.Random(1)
    counts = {"Web": 300, "books": 4, "code": 25, "é": 90, "￮": 60, "🌿": 2, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, random_text(rng, rng.randrange(1, 40)), source)
        for n, source in enumerate(sources)
    ]


def reference_targets(rows, share=1.0):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(reference_tokenize(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + rank % 3 for rank, name in enumerate(names)}, {}
    while True:
        words_per_weight = (share * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(usage, rows, share=1.0):
    by_source = defaultdict(list)
    targets = reference_targets(rows, share)
    for row in usage:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row["size"] and row.copies <= 3
        assert row.target == pytest.approx(targets[row.source])
    expected = [(doc_id, len(reference_tokenize(text))) for doc_id, text, _ in rows]
    assert_rows([(row.doc_id, row["size"]) for row in usage], expected)
    for source, source_rows in by_source.items():
        sizes = [row["size"] for row in source_rows]
        assert {row.source_size for row in source_rows} == {sum(sizes)}
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            sizes
        )


@pytest.mark.parametrize("share", [0.4, 1.0])
def test_sources_meet_targets_with_edge_case_rows(spark, as_if_large, share):
    rows = (
        make_corpus()
        + [(*doc, "odd") for doc in make_edge_case_docs(1000, "a b c")]
        + [(-1, "", "void")]
    )
    mix = plan_mix(
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA)),
        word_count(),
        WEIGHTS,
        share,
    )
    assert_meets_targets(mix.usage().drop("text").collect(), rows, share)


def test_sequence_orders_copies_by_finish_time_up_to_budget(spark):
    rows = make_corpus()
    docs = make_df(spark, rows, DOCS_SCHEMA)
    targets = reference_targets(rows)
    sort_keys = dict(docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id")).collect())
    emitted_words, copies = Counter(), []
    for epoch in range(3):
        for doc_id, text, source in sorted(rows, key=lambda row: sort_keys[row[0]]):
            if emitted_words[source] < targets[source]:
                emitted_words[source] += len(reference_tokenize(text))
                finish_time = emitted_words[source] / targets[source]
                copies.append((finish_time, (source is None, source), doc_id, epoch))
    expected = []
    remaining_budget = sum(len(reference_tokenize(text)) for _, text, _ in rows)
    for _, _, doc_id, epoch in sorted(copies):
        if remaining_budget > 0:
            expected.append((doc_id, len(expected), epoch))
            remaining_budget -= len(reference_tokenize(rows[doc_id][1]))
    assert len(expected) < len(copies)
    mix = plan_mix(docs.repartition(7), word_count(), WEIGHTS)
    assert_rows(mix.sequence().select("doc_id", "position", "epoch"), expected)
    assert_rows(mix.documents(), [rows[doc_id] for doc_id, _, _ in expected])


def test_excludes_sources_with_null_weight(spark):
    def code_only_weight(source, rank):
        return F.when(source == "code", 1)

    mixed = plan_mix(
        make_df(spark, make_corpus(), DOCS_SCHEMA), word_count(), code_only_weight
    ).documents()
    assert_rows(mixed.groupBy("source").count(), [("code", 75)])


def test_handles_empty_input_and_null_text(spark):
    assert (
        plan_mix(make_df(spark, [], DOCS_SCHEMA), word_count(), WEIGHTS)
        .usage()
        .collect()
        == []
    )
    null_text_mix = plan_mix(
        make_df(spark, [(1, None, "a")], DOCS_SCHEMA), word_count(), WEIGHTS
    )
    assert_rows(null_text_mix.usage(), [(1, None, "a", 0, 0, 0.0, 0, 0)])


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    with stored_plans() as plans:
        usage = queries.source_mix(spark, sample_dir)
    assert_meets_targets(
        usage.collect(), docs.select("doc_id", "text", "source").collect()
    )
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans[""], get_physical_plan(usage)]
    )
