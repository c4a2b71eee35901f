"""Test the toxicity and quality classifiers on held-out data. Insults and junk are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import forward_backward, train_quality
from tillhouse.llm.toxicity import remove_toxic, train_toxicity
from tillhouse.llm.training import labelled_sample

LABELS_SCHEMA = "doc_id long, toxic int, quality int"
INSULTS = ["grumphawk", "dwizzlefrog", "pykkwhelp"]
MISSPELLINGS = ["Grumphawwk", "dw1zzlefrog", "pykkwhelps"]


def sentence(rng):
    return random_text(rng, rng.randrange(8, 30)).capitalize() + "."


def junk(rng):
    return rng.choice([" | ", "### "]).join(
        random_text(rng, rng.randrange(8, 30)).split()
    )


def make_toxic_text(rng, insults):
    return f"{random_text(rng, 20)} {rng.choice(insults)} {random_text(rng, 10)} {rng.choice(insults)}"


def make_labelled_docs(spark, texts, targets):
    labels = [(doc_id, target, target) for doc_id, target in enumerate(targets)]
    return with_conflicting_columns(
        make_df(spark, enumerate(texts))
    ), with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))


def evaluate_column(spark, column, texts):
    rows = make_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def toxicity(docs, labels):
    return train_toxicity(docs, labels).score()


def quality(docs, labels):
    return train_quality(docs, labels).assess()["score"]


def test_remove_toxic_drops_unseen_misspellings_and_keeps_clean_texts(spark):
    rng = random.Random(1)
    targets = [int(n % 5 == 0) for n in range(300)]
    texts = [
        (
            make_toxic_text(rng, INSULTS) + " " + random_text(rng, 40)
            if is_toxic
            else random_text(rng, 70)
        )
        for is_toxic in targets
    ]
    model = train_toxicity(*make_labelled_docs(spark, texts, targets))
    unseen_texts = [make_toxic_text(rng, MISSPELLINGS) for _ in range(30)] + [
        random_text(rng, n) for n in range(60)
    ]
    docs = with_conflicting_columns(make_df(spark, enumerate(unseen_texts)))
    filtered_df = remove_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(30, 90)])


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(2)
    targets = [int(rng.random() < 0.7) for _ in range(300)]
    texts = [
        "\n".join((sentence if is_good else junk)(rng) for _ in range(5))
        for is_good in targets
    ]
    model = train_quality(*make_labelled_docs(spark, texts, targets))
    line_factories = [sentence, sentence, junk, junk, junk, sentence, junk, sentence]
    lines = [factory(rng) for factory in line_factories]
    result, blank_result = evaluate_column(
        spark, model.assess(), ["\r\n\n".join(lines), "\n"]
    )
    assert [score > 0.5 for score in result.lines] == [
        factory is sentence for factory in line_factories
    ]
    weights = [len(line.encode()) for line in lines]
    assert result.score == pytest.approx(np.average(result.lines, weights=weights))
    assert tuple(blank_result) == (0.0, [])


@pytest.mark.parametrize("switch_cost", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(switch_cost):
    offsets = np.array([0, 0, 1, 7, 7, 10])
    evidence = np.random.default_rng(3).normal(0, 2, offsets[-1])
    expected_marginals, expected_switches = [], 0.0
    for start, stop in pairwise(np.unique(offsets)):
        labellings = np.array(list(product((0, 1), repeat=stop - start)))
        switch_counts = np.abs(np.diff(labellings)).sum(axis=1)
        weights = np.exp(
            labellings @ evidence[start:stop] - switch_cost * switch_counts
        )
        expected_marginals += list(np.average(labellings, axis=0, weights=weights))
        expected_switches += np.average(switch_counts, weights=weights)
    marginals, switches = forward_backward(evidence, switch_cost, offsets)
    assert np.allclose(marginals, expected_marginals) and switches == pytest.approx(
        expected_switches
    )


def test_labelled_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs = make_df(
        spark, [(n, f"{n:010}") for n in range(100)] + [(0, "z" * 10), (None, "x")]
    )
    rows = [(n, n % 2 if n < 50 else None, 0) for n in range(100)] + [
        (None, 1, 1),
        (60, 7, 1),
    ]
    labels = make_df(spark, 2 * rows, LABELS_SCHEMA)
    for max_rows, max_bytes, expected in [
        (1000, 9999, 50),
        (20, 9999, 20),
        (1000, 75, 7),
    ]:
        sample = labelled_sample(docs, labels, "toxic", max_rows, max_bytes).collect()
        assert len(sample) == expected and all(
            int(row.text) % 2 == row.label for row in sample
        )
    assert_rows(labelled_sample(docs.repartition(5), labels, "toxic", 1000, 75), sample)


@pytest.mark.parametrize("train", [toxicity, quality])
@pytest.mark.parametrize("flags", [(), (0,), (1,), (0, 1)])
def test_scores_edge_case_rows_for_any_label_distribution(spark, train, flags):
    rows = make_edge_case_docs(0, "Some words.")
    labels = [
        (n, flags[n % len(flags)], flags[n % len(flags)]) for n in range(12) if flags
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    scores = docs.select(train(docs, make_df(spark, labels, LABELS_SCHEMA))).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize(("train", "prior"), [(toxicity, 1 / 3), (quality, 0.5)])
def test_model_trained_on_empty_input_returns_prior(spark, train, prior):
    score = train(make_df(spark, []), make_df(spark, [(1, 1, 1)], LABELS_SCHEMA))
    assert evaluate_column(spark, score, ["Some words."]) == [pytest.approx(prior)]
    assert evaluate_column(spark, score, []) == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_sample_documents(spark, sample_dir, query, label):
    scores = query(spark, sample_dir)
    assert scores.count() == queries.read_table(spark, sample_dir, "documents").count()
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    y_pred, y_true = np.array(held_out_df.select("predicted", label).collect()).T
    assert (y_pred == y_true).mean() >= 0.95
    assert min((y_pred[y_true == target] == target).mean() for target in (0, 1)) >= 0.8
    assert (
        queries.training_labels(spark, sample_dir).join(held_out_df, "doc_id").isEmpty()
    )
