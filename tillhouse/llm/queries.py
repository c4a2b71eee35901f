"""Entry points that run each corpus operator on ``(spark, data_dir)`` with default settings.

``data_dir`` contains these Parquet tables, each stored as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``source`` and any other columns
- ``benchmark``: ``item_id``, ``text``
- ``labels``: ``doc_id`` with 0/1 ``toxic`` and ``quality`` labels, for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_overlaps
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.mixing import cycling_weights, plan_mix
from tillhouse.llm.quality import train_quality
from tillhouse.llm.search import build_index
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.texts import utf8, word_count
from tillhouse.llm.tokenized import Subwords, tokenize
from tillhouse.llm.toxicity import train_toxicity
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.sources.scratch import new_scratch_path

LABEL_FOLDS = 5
TEXT_FOLDS = 10
SHARDS = 24
SOURCE_WEIGHTS = cycling_weights(1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout fold. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier training labels, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_sort(F.array_distinct("matches.item_id"))
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicting toxic at 0.5 or above."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, training_labels(spark, data_dir))
    return _predictions(docs, model.score(), 0.5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates at 0.8 Jaccard similarity of 5-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, capped at three copies."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    usage = plan_mix(sizes, F.col("size"), SOURCE_WEIGHTS).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return each document's removal counts and output digest."""
    span_lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the self-attention and unigram models."""
    corpus = tokenize(
        read_table(spark, data_dir, "documents"), ~held_out(TEXT_FOLDS), Subwords()
    )
    scores = score_documents(corpus, train_language_model(corpus))
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    is_held_out = (~F.col("training")).alias("held_out")
    return scores.select(
        "doc_id", is_held_out, *count_cols, "base_score", "score", "n_subwords"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for each document whose id is divisible by 50."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return build_index(docs).search(queries)


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(utf8()).cast("long") + 8).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(docs, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each document in high-quality lines; predict good at 0.3 or above."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, training_labels(spark, data_dir))
    return _predictions(docs, model.assess()["score"], 0.3)
