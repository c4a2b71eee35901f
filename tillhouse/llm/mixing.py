"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents, repeated if its token target exceeds its size. Each
queued copy has a virtual finish time of (cumulative source tokens) / (source target). All copies
are range-sorted by finish time and truncated at the token budget, so every prefix of the mix also
has the target proportions. No step collects a whole source, or all sources, into a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored, unpack_row, pack_row
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_prefix_sums

WeightFn = Callable[[Column, Column], Column]


def cycling_weights(*weights: float) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources in name order."""
    return lambda _, rank: F.get(
        F.lit(list(weights)), (rank % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixPlan:
    """A data mix plan: numbered input rows, per-source targets and the scheduled row copies."""

    inputs: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return one input row per scheduled copy, in no particular order."""
        return unpack_row(self.inputs.join(self.schedule, "row_no"))

    def sequence(self) -> DataFrame:
        """Return ``documents`` with each row's consecutive ``position`` in the mix and ``epoch``.

        Both columns are zero-based and replace input columns of the same name.
        """
        return unpack_row(
            self.inputs.join(self.schedule, "row_no"), "position", "epoch"
        )

    def usage(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

        ``taken`` is the number of tokens the row contributes to the mix. These columns replace
        input columns of the same name.
        """
        copies = self.schedule.groupBy("row_no").agg(F.count("*").alias("copies"))
        df = lookup_join(self.inputs, self.targets, ["queue"]).join(
            copies, "row_no", "left"
        )
        df = df.fillna(0, "copies").withColumn("taken", F.col("size") * F.col("copies"))
        return unpack_row(df, "size", "source_size", "target", "taken", "copies")


def plan_mix(
    docs: DataFrame,
    token_count: Column,
    weight_fn: WeightFn,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_fraction`` times the total tokens in ``docs``.

    ``docs`` needs ``doc_id`` and ``source`` columns, and ``token_count`` gives each row's size.
    ``weight_fn`` takes a source and its zero-based rank (code point order, nulls last) and returns
    its weight. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Each source ends up within one of its documents of its target.

    Null is treated as a separate source. Null or negative sizes and weights count as 0, and sources
    with no weight or tokens are excluded. Zero-size rows are included whenever the queue reaches
    them. Duplicate rows and null ids are queued normally. The mix is deterministic for a given seed
    regardless of partitioning, except that rows with the same source, id and size may swap places.
    """
    inputs = stored(
        docs.select(
            pack_row(),
            F.monotonically_increasing_id().alias("row_no"),
            F.struct("source").alias("queue"),
            F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
            F.greatest(token_count.cast("long"), F.lit(0)).alias("size"),
        )
    )
    sources = _weighted_sources(inputs, weight_fn)
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_token_budget(sources, budget, max_epochs)
    copies = _schedule_copies(inputs.drop("row"), targets, max_epochs)
    ordered_copies = add_prefix_sums(
        stored(copies),
        ["finish", "rank", "epoch", "turn", "row_no"],
        {"spent": F.col("size"), "position": F.lit(1)},
        stored,
    )
    schedule = ordered_copies.filter(F.col("spent") < budget).select(
        "row_no", "epoch", "position"
    )
    return MixPlan(inputs, targets, schedule)


def _weighted_sources(inputs: DataFrame, weight_fn: WeightFn) -> DataFrame:
    """Compute each source's size, rank, weight and cumulative token offset (``source_start``)."""
    sizes = inputs.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source = F.col("queue.source")
    prefix_sum_cols = {"rank": F.lit(1), "source_start": F.col("source_size")}
    ranked = add_prefix_sums(sizes, [source.asc_nulls_last()], prefix_sum_cols, stored)
    weight = F.greatest(weight_fn(source, F.col("rank")).cast("double"), F.lit(0.0))
    return stored(ranked.withColumn("weight", weight))


def _allocate_token_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, subject to per-source caps (water-filling).

    Sources saturate in order of cap / weight. For each source, assuming that all earlier ones are
    saturated gives a candidate tokens-per-weight level for the rest. The true level is the maximum.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    ranked = add_prefix_sums(
        sources.filter(weight > 0),
        [F.try_divide(cap, weight), "rank"],
        {"full_tokens": cap, "full_weight": weight},
        stored,
    )
    active_weight = sources.agg(F.sum(weight)).scalar() - F.col("full_weight")
    levels = ranked.select(
        F.try_divide(budget - F.col("full_tokens"), active_weight).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return stored(
        sources.withColumn("target", F.least(cap.cast("double"), weight * level))
    )


def _schedule_copies(
    inputs: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Return row copies that start before their source hits its target, with ``finish`` times."""
    sort_keys = [F.col("queue.source").asc_nulls_last(), "turn", "size", "row_no"]
    shuffled = add_prefix_sums(inputs, sort_keys, {"start": F.col("size")}, stored)
    token_offset = (
        F.col("epoch") * F.col("source_size") + F.col("start") - F.col("source_start")
    )
    finish_time = F.try_divide(token_offset + F.col("size"), "target")
    return (
        lookup_join(shuffled, targets, ["queue"], "inner", skew_like=inputs)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(token_offset < F.col("target"))
        .select("row_no", "rank", "epoch", "turn", "size", finish_time.alias("finish"))
    )
