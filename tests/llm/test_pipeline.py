"""Test the pipeline on a synthetic corpus with one case for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    mutate_text,
    make_df,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.frames import stored
from tillhouse.llm.queries import read_table

DOCS_SCHEMA = "doc_id long, text string, source string"
CLEAN, TOXIC = range(200), range(200, 250)
COPY, NEAR_COPY, LEAK = 250, 251, 252


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(make_df(spark, docs, DOCS_SCHEMA)),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rng = random.Random(1)
    question = random_text(rng, 25)
    texts = [random_text(rng, 100) for _ in CLEAN]
    texts += [
        f"{random_text(rng, 50)} grumphawk {random_text(rng, 50)} pykkwhelp"
        for _ in TOXIC
    ]
    texts += [
        texts[0],
        mutate_text(rng, texts[1], 1),
        f"{random_text(rng, 80)} {question}",
    ]
    docs = [(n, text, "web" if n % 4 else "wiki") for n, text in enumerate(texts)]
    docs += [(*doc, None) for doc in make_edge_case_docs(1000, random_text(rng, 30))]
    labels = [(n, int(n in TOXIC)) for n in range(240)]
    return write_corpus(spark, tmp_path, docs, labels, [(1, question)])


def test_stages_remove_targeted_documents_and_keep_clean_ones(spark, corpus_dir):
    docs = original = read_table(spark, corpus_dir, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = stored(stage(spark, docs, corpus_dir))
        id_counts[name] = Counter(
            n for (n,) in docs.filter("doc_id < 1000").select("doc_id").collect()
        )
    assert id_counts["toxicity"] == Counter([*CLEAN, COPY, NEAR_COPY, LEAK])
    assert id_counts["near_duplicates"] == Counter([*CLEAN, LEAK])
    assert id_counts["decontamination"] == Counter(CLEAN)
    assert all(
        id_counts["mixing"][n] == 3 if n % 4 == 0 else id_counts["mixing"][n] <= 1
        for n in CLEAN
    )
    assert (
        set(id_counts["mixing"]) < set(CLEAN)
        and id_counts["sharding"] == id_counts["mixing"]
    )
    shard_sizes = [count for _, count in docs.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
