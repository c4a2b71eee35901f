"""Test corpus-wide counts against a ``Counter``, and cleanup of materialized intermediates."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import make_df, random_text
from tillhouse.llm.bundles import (
    corpus_counts,
    deduplicate_texts,
    map_bundles_with_counts,
)
from tillhouse.llm.frames import stored, materialize_with_cleanup
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.texts import Texts
from tillhouse.sources.scratch import get_shared_folder


@pytest.mark.parametrize("team_size", [1000, 7])
def test_each_bundle_receives_global_counts_for_its_keys(
    spark, configure, monkeypatch, team_size
):
    monkeypatch.setattr("tillhouse.llm.bundles._BUNDLES_PER_TEAM", team_size)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = random.Random(1)
    texts = ["", *(f"everywhere only{n} {random_text(rng, 6)}" for n in range(300))]
    doc_freqs = Counter(word for text in texts for word in set(text.split()))
    shared_freqs = Counter(
        {word: count for word, count in doc_freqs.items() if count >= 2}
    )

    def count_texts_per_key(rows):
        return shingle_sets(Texts.of(rows["text"]), 1).texts_per_key()

    def sum_counts_per_text(rows, totals):
        sets = shingle_sets(Texts.of(rows["text"]), 1)
        sums = np.bincount(sets.owners, totals.of(sets.keys)[sets.members], len(rows))
        return pa.table({"first_id": rows["first_id"], "total": sums.astype(int)})

    bundles = deduplicate_texts(make_df(spark, enumerate(texts)), bundle_bytes=1000)
    counts = corpus_counts(bundles, count_texts_per_key, bytes_per_key=6, at_least=2)
    actual = map_bundles_with_counts(
        bundles, counts, sum_counts_per_text, "first_id long, total long"
    )
    assert_rows(
        actual,
        enumerate(sum(shared_freqs[word] for word in set(t.split())) for t in texts),
    )
    assert counts.agg(F.sum("n_keys")).first()[0] == len(shared_freqs)


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    input_df = stored(spark.range(5))
    paths_before = set(scratch_dir.glob("spool-*"))
    result = materialize_with_cleanup(
        lambda: stored(materialize_with_cleanup(lambda: stored(input_df))).filter(
            "id > 2"
        )
    )
    assert len(set(scratch_dir.glob("spool-*")) ^ paths_before) == 1
    assert_rows(result, [(3,), (4,)])
