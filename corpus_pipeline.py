"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory containing the labels and benchmark. Each stage's output is
materialized as Parquet, so losing an executor requires recomputing at most part of one stage.

Null and empty texts pass all three filters unless the classifier rejects them. A null source is
treated as a separate source, and empty input produces empty output. Extra columns are preserved
regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.frames import materialize_with_cleanup
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table, training_labels
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.texts import word_count
from tillhouse.llm.toxicity import remove_toxic, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop the documents it flags."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return remove_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest document ID."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share, using a document at most three times."""
    return plan_mix(docs, word_count(), SOURCE_WEIGHTS).documents()


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including repeated documents."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs
