"""Test gradients against finite differences, and scores using unigram counts and held-out text."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    reference_tokenize,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.attention import Architecture, AttentionNetwork, make_windows
from tillhouse.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tillhouse.llm.subword_classes import SubwordClasses
from tillhouse.llm.tokenized import Subwords, tokenize

SMALL_ARCHITECTURE = Architecture(width=4, hidden=6, classes=4, context=5, overlap=2)
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture(scope="module")
def subwords():
    return Subwords()


def reference_baseline_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*reference_tokenize(text), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        log_probs = (
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, math.fsum(log_probs)


@given(st.lists(st.integers(1, 40), max_size=5), st.integers(1, 9), st.integers(0, 8))
def test_windows_predict_each_token_once_with_overlap_as_context(
    doc_lengths, stride, overlap
):
    offsets = lengths_to_offsets(np.array(doc_lengths, int))
    positions = np.arange(offsets[-1])
    architecture = Architecture(context=stride + overlap, overlap=overlap)
    windows = make_windows(positions, positions, offsets, architecture)
    assert windows.targets[windows.targets >= 0].tolist() == positions.tolist()
    for row, col in np.argwhere(windows.targets >= 0):
        target = windows.targets[row, col]
        start = offsets[offsets <= target].max()
        expected_context = np.arange(target - col - overlap, target + 1).clip(start)
        assert (
            windows.ids[row, : len(expected_context)].tolist()
            == expected_context.tolist()
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    windows = make_windows(
        rng.integers(0, 7, 20),
        rng.integers(0, 4, 20),
        np.array([0, 4, 20]),
        SMALL_ARCHITECTURE,
    )
    parameters = rng.normal(
        0, 0.7, len(AttentionNetwork(SMALL_ARCHITECTURE, 7).parameters)
    )

    def loss(delta):
        return (
            -AttentionNetwork(SMALL_ARCHITECTURE, 7, parameters + delta)
            .log_probabilities(windows)
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(parameters))
    ]
    gradient = AttentionNetwork(SMALL_ARCHITECTURE, 7, parameters).gradient(windows)
    assert np.allclose(gradient, numerical_gradient, atol=1e-5)


def test_subwords_are_clustered_by_context():
    context_ids = np.random.default_rng(4).integers(0, 2, 40)
    counts = np.eye(2)[context_ids] * np.arange(100, 140)[:, None]
    classes = SubwordClasses.fit(counts, np.arange(40) < 20, 4).classes
    assert set(classes[context_ids == 0]).isdisjoint(classes[context_ids == 1])


@given(arrays(int, (12, 3), elements=st.sampled_from([0, 1, 50, 10**12])))
def test_within_class_probabilities_sum_to_one_in_every_context(counts):
    subword_classes = SubwordClasses.fit(counts, np.arange(12) % 2 == 1, 4)
    probs = np.exp(subword_classes.log_shares[subword_classes.rows])
    assert np.allclose(np.eye(4)[subword_classes.classes].T @ probs, 1)


@pytest.mark.parametrize("contexts", [1, 3])
def test_next_subword_distribution_is_normalized_and_causal(contexts):
    totals, eos_id = [9, 0, 4, 1, 0, 7, 3, 2], 7
    counts = np.random.default_rng(5).multinomial(
        totals, np.full(contexts, 1 / contexts)
    )
    model = LanguageModel.untrained(counts, np.arange(8) % 2 == 1, SMALL_ARCHITECTURE)
    prefix = [0, 2, 5, 5, 1, 3, 6]

    def log10_probability(ids, next_ids):
        stream = np.array([*ids, *next_ids, eos_id])
        return model.log10_probabilities(stream, np.array([0, len(ids), len(stream)]))[
            0
        ]

    marginal_prob = sum(
        10 ** log10_probability([*prefix, token], [token]) for token in range(8)
    )
    assert math.log10(marginal_prob) == pytest.approx(
        log10_probability(prefix, [4, 4]), abs=1e-5
    )


def test_attention_learns_dependency_two_words_back(spark, subwords):
    rng = random.Random(2)
    colour_to_number = {"red": "one", "blue": "two", "green": "three", "black": "four"}

    def make_text(aligned):
        colours = rng.choices(list(colour_to_number), k=60)
        answers = colours if aligned else rng.sample(colours, len(colours))
        return " ".join(
            f"{c} and {colour_to_number[a]}"
            for c, a in zip(colours, answers, strict=True)
        )

    docs = make_df(
        spark, [(n, make_text(aligned=n >= 50)) for n in range(8000)]
    ).coalesce(1)
    corpus = tokenize(docs, F.col("doc_id") >= 100, subwords, bundle_bytes=1 << 20)
    scores = (
        score_documents(corpus, train_language_model(corpus))
        .filter("NOT training")
        .collect()
    )
    shuffled_rows, aligned_rows = (
        [r for r in scores if (r.doc_id >= 50) == is_aligned]
        for is_aligned in (False, True)
    )
    assert (
        min(row.score for row in aligned_rows)
        > max(row.score for row in shuffled_rows) + 20
    )
    assert all(row.score > row.base_score / 2 for row in aligned_rows)


@pytest.mark.parametrize("folds", [1, 3])
def test_baseline_matches_reference_on_edge_cases_across_bundles(
    spark, subwords, folds
):
    rng = random.Random(3)
    rows = [(n, random_text(rng, n)) for n in range(80)] + make_edge_case_docs(
        100, "A <|endoftext|> b  c"
    )
    docs = with_conflicting_columns(make_df(spark, rows))
    corpus = tokenize(docs, F.col("doc_id") % folds > 0, subwords, bundle_bytes=2000)
    scores = score_documents(corpus, train_language_model(corpus)).collect()
    actual = [[row[name] for name in BASELINE_COLUMNS] for row in scores]
    assert_rows(
        actual,
        reference_baseline_scores(rows, lambda doc_id: (doc_id or 0) % folds > 0),
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in scores
    )


def test_empty_input(spark, subwords):
    corpus = tokenize(make_df(spark, []), F.lit(True), subwords)
    assert score_documents(corpus, train_language_model(corpus)).collect() == []


def test_query_baseline_and_perplexity_on_sample_documents(spark, sample_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 > 0

    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert_rows(
        [[r[name] for name in BASELINE_COLUMNS] for r in scores],
        reference_baseline_scores(rows, is_training),
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scores)
    held_out_totals = np.array(
        [(row.score, row.n_subwords) for row in scores if row.held_out]
    ).sum(axis=0)
    assert 10 ** (-held_out_totals[0] / held_out_totals[1]) < 70


def test_beats_unigram_baseline_on_held_out_text_with_10k_documents(spark):
    scores = queries.language_model_scores(
        spark, Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    assert (
        scores.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )
