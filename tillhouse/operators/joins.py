"""Skew-tolerant joins for large tables, with size-checked broadcasts."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillhouse.sources.scratch import spool

# Number of salts a skewed key gets for each partition its rows would fill.
_SALTS_PER_PARTITION = 4
# A task can group and sort this many events in a few hundred megabytes, avoiding spills.
_ROWS_PER_TASK = 500_000
# The Bloom filter's false positive rate is 0.5% at 4 keys per 64-bit word and 17% at 16.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_MAX_FILTER_WORDS = 4_000_000
# Storing one word per row would double the filter's broadcast size.
_WORDS_PER_ROW = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def measured(lookup: DataFrame) -> DataFrame:
    """Spool a lookup that is estimated too large to broadcast, so Spark uses its actual size.

    Spark's estimate ignores filters and aggregations, so a small subset of a large table would
    otherwise force a full shuffle of the facts. Stored tables already have a known size.
    """
    is_table = lookup._jdf.queryExecution().optimizedPlan().children().isEmpty()
    return (
        lookup
        if is_table or fits_broadcast(lookup)
        else spool(lookup.hint("rebalance"))
    )


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )


def find_skewed_keys(df: DataFrame, key: Column, min_partitions: int = 1) -> DataFrame:
    """Find the values of ``key`` that have more rows than an average shuffle partition.

    Returns each as ``_busy``, with ``_salts`` proportional to its row count. There are fewer
    skewed keys than partitions, and they total at most five salts per partition. The partition
    count is the greater of the session setting and ``min_partitions``.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, min_partitions)
    counts = df.groupBy(key.alias("_busy")).count()
    total = counts.agg(F.sum("count")).scalar()
    shares = counts.select(
        "_busy", (F.col("count") / total * num_partitions).alias("filled")
    )
    num_salts = F.ceil(F.col("filled") * _SALTS_PER_PARTITION).cast("int")
    return shares.filter(F.col("filled") > 1).select("_busy", num_salts.alias("_salts"))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` that has at most one row per join key.

    The lookup is broadcast if it is small enough. Otherwise, facts with skewed keys (including
    null) are salted, and only those keys' lookup rows are replicated. Non-skewed keys are not
    salted. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    ``find_skewed_keys`` rescans the facts. If they are expensive to compute, spool them or pass a
    cheaper DataFrame with the same skew as ``skew_like``, which does not affect the result.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)

    key_hash = _key_hash(facts, keys)
    skewed_keys = find_skewed_keys(facts if skew_like is None else skew_like, key_hash)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Include the input partition ID in the salt so exact duplicates are distributed too.
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    hashed_salt = F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_salts)
    fact_salt = F.when(num_salts > 1, hashed_salt).otherwise(0)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(skewed_keys), key_hash == F.col("_busy"), "left")

    salted_facts = add_salt_counts(facts).select(
        *facts.columns, fact_salt.alias("_salt")
    )
    salted_lookup = add_salt_counts(lookup).select(
        *lookup.columns, lookup_salts.alias("_salt")
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def aggregate_and_join(
    facts: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    lookup: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the left ``lookup_join`` of ``agg_fn(facts)``, shuffling the facts only once.

    ``agg_fn`` must group by ``keys`` plus other columns, as deduplication does. Unless the lookup
    is broadcast, the facts are repartitioned by key for both the aggregation and the join. Hot
    keys from ``find_skewed_keys`` are aggregated normally instead: duplicates collapse before the
    shuffle, the remaining rows spread across all tasks, and their few lookup rows are broadcast.

    The facts are scanned several times. Spool them if they are expensive to compute.
    """
    if fits_broadcast(lookup):
        return lookup_join(agg_fn(facts), lookup, keys)

    # Spark would size tasks by compressed bytes, which is a poor estimate of their memory use.
    cores = facts.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(facts.count() / _ROWS_PER_TASK))
    key_hash = _key_hash(facts, keys)
    hot_keys = find_skewed_keys(facts, key_hash, min_partitions=tasks).collect()
    is_hot = key_hash.isin([row["_busy"] for row in hot_keys])
    normal = agg_fn(facts.filter(~is_hot).repartition(tasks, *keys)).join(
        lookup, list(keys), "left"
    )
    hot = agg_fn(facts.filter(is_hot)).join(
        F.broadcast(lookup.filter(is_hot)), list(keys), "left"
    )
    return normal.unionByName(hot)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows matching ``keys_df`` plus some false positives.

    Builds a Bloom filter on all columns of ``keys_df``, sized by row count up to a fixed limit.
    If the keys would saturate it, a hash-only shuffle first narrows them to those in ``df``.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    hashes = keys_df.select(key_hash.alias("_hash"))
    num_keys = hashes.count()
    if num_keys > _MAX_KEYS_PER_WORD * _MAX_FILTER_WORDS:
        existing_hashes = df.select(key_hash.alias("_hash")).distinct()
        hashes = spool(hashes.distinct().join(existing_hashes, "_hash", "left_semi"))
        num_keys = hashes.count()
    num_words = min(math.ceil((num_keys + 1) / _KEYS_PER_WORD), _MAX_FILTER_WORDS)

    def locate_bits(hash_value: Column) -> tuple[Column, Column, Column]:
        """Return a hash's filter row, word index within the row and bitmask within the word."""
        shifts = (
            F.shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        word = F.shiftrightunsigned(hash_value, 24) % num_words
        row = F.floor(word / _WORDS_PER_ROW)
        word_index = (word % _WORDS_PER_ROW).cast("int")
        return row, word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)

    row, word_index, mask = locate_bits(F.col("_hash"))
    probes = hashes.select(
        row.alias("_row"), word_index.alias("_place"), mask.alias("_bits")
    )
    word_masks = (
        F.when(probes["_place"] == i, probes["_bits"]) for i in range(_WORDS_PER_ROW)
    )
    words = F.array(*(F.bit_or(word_mask.otherwise(0)) for word_mask in word_masks))
    bloom = probes.groupBy("_row").agg(words.alias("_words"))
    row, word_index, mask = locate_bits(key_hash)
    unset_bits = mask.bitwiseAND(F.bitwise_not(F.get(bloom["_words"], word_index)))
    might_contain = (row == bloom["_row"]) & (unset_bits == 0)
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


def distinct_anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` with no null-safe match in ``other`` on ``df``'s columns.

    A single aggregation both deduplicates and compares, whereas ``subtract`` would shuffle twice
    and send all duplicates of a row to one task.
    """
    columns = df.columns
    other = other.select(columns)
    tagged = df.withColumn("_new", F.lit(True)).unionByName(
        other.withColumn("_new", F.lit(False))
    )
    return (
        tagged.groupBy(columns)
        .agg(F.bool_and("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )
