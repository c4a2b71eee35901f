"""Market basket analysis of product pairs that co-occur in at least two baskets.

A naive self-join would let one huge basket produce billions of pairs that occur nowhere else.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this while keeping results exact.
With baskets ordered by size, each product is excluded from its own last (largest) basket. Two
products that share two baskets still co-occur in the earlier one, while the largest basket overall
generates no pairs. One lookup per candidate pair then accounts for the excluded basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_double
from tillhouse.operators.cleaning import filter_present, purchases
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_number
from tillhouse.sources.scratch import spool

_SESSION_KEYS = ("user_id", "user_session")


def products_bought_together(events: DataFrame, block_size: int = 128) -> DataFrame:
    """Compute support and lift for each product pair that co-occurs in at least two baskets.

    A basket is the set of products that a user bought in one session. Baskets with more than
    ``block_size`` products are split into blocks to spread the self-join across tasks. Duplicate
    events do not affect the result.
    """
    session_products = spool(
        filter_present(purchases(events), *_SESSION_KEYS, "product_id")
        .select(*_SESSION_KEYS, "product_id")
        .distinct()
    )
    basket_sizes = session_products.groupBy(*_SESSION_KEYS).agg(
        F.count("*").alias("size")
    )
    baskets = add_row_number(basket_sizes, ["size", *_SESSION_KEYS], "basket")
    basket_items = spool(
        lookup_join(session_products, baskets, _SESSION_KEYS).drop(*_SESSION_KEYS)
    )
    basket_count = basket_items.agg(F.max("basket")).first()[0]

    frequent_products = (
        basket_items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"), F.max("basket").alias("last"))
        .filter(F.col("baskets") >= 2)
    )
    prefixes = lookup_join(
        basket_items, frequent_products, ["product_id"], "inner"
    ).filter(F.col("basket") < F.col("last"))
    membership = basket_items.select("basket", "product_id", F.lit(1).alias("restored"))
    candidates = spool(_count_candidate_pairs(prefixes, block_size))
    pairs = lookup_join(candidates, membership, ["basket", "product_id"])

    support = F.col("met") + F.coalesce("restored", F.lit(0))
    lift = (
        as_double(support)
        * F.lit(basket_count)
        / (as_double("baskets_a") * F.col("baskets_b"))
    )
    return pairs.filter(support >= 2).select(
        "product_a",
        "product_b",
        support.alias("baskets_both"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _count_candidate_pairs(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Count each pair's co-occurrences and add a join key for the one the prefix filter may miss.

    The key is the earlier of the two products' last baskets, plus the id of the other product.
    """
    num_blocks = F.ceil(F.col("size") / block_size)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return prefixes.select(
            "basket",
            F.pmod(F.xxhash64("product_id"), num_blocks).alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
                f"block_{other_suffix}"
            ),
            F.col("product_id").alias(f"product_{suffix}"),
            F.col("baskets").alias(f"baskets_{suffix}"),
            F.col("last").alias(f"last_{suffix}"),
        )

    a_ends_first = F.col("last_a") < F.col("last_b")
    lookup_product = F.when(a_ends_first, F.col("product_b")).otherwise(
        F.col("product_a")
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["basket", "block_a", "block_b"])
        .filter(F.col("product_a") < F.col("product_b"))
        .withColumns(
            {"basket": F.least("last_a", "last_b"), "product_id": lookup_product}
        )
        .groupBy(
            "product_a", "product_b", "baskets_a", "baskets_b", "basket", "product_id"
        )
        .agg(F.count("*").alias("met"))
    )
