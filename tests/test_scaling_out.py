"""Test the optimizations needed at scale: scan pruning, minimal shuffles and skew handling."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    stored_plans,
)
from tests.datasets import event, make_df, write_dataset
from tillhouse.analytics.affinity import products_bought_together
from tillhouse.operators.joins import (
    find_skewed_keys,
    fits_broadcast,
    bloom_prefilter,
    lookup_join,
    measured,
    distinct_anti_join,
)
from tillhouse.plans.build import dedup_and_enrich_events
from tillhouse.plans.exports import export_by_month
from tillhouse.plans.increments import find_new_events
from tillhouse.queries import (
    customers,
    estimates,
    merchandise,
    prices,
    quality,
    sales,
    traffic,
)
from tillhouse.queries.exports import EXPORT_WAREHOUSE_CSV_SQL, export_warehouse_csv
from tillhouse.queries.inputs import ShopDataset
from tillhouse.queries.warehouse import REENRICH_EVENTS_SQL, reenrich_events


@pytest.fixture
def skewed_facts(spark):
    """Return a fact DataFrame in which a third of the join keys are 0 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(9000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, lookup, as_if_large, how):
    expected = skewed_facts.join(lookup, "key", how).collect()
    assert_rows(lookup_join(skewed_facts, lookup, ["key"], how), expected)


def test_salted_join_reduces_partition_skew(skewed_facts, lookup, as_if_large):
    def get_max_partition_size(df):
        return max(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(skewed_facts.join(lookup, "key", "left")) > 3000
    assert get_max_partition_size(lookup_join(skewed_facts, lookup, ["key"])) < 2000


def test_only_keys_above_average_partition_size_are_salted(spark, skewed_facts):
    assert_rows(find_skewed_keys(skewed_facts, F.col("key")), [(0, 11), (None, 11)])
    assert find_skewed_keys(spark.range(9000), F.col("id") % 9).isEmpty()


@pytest.mark.parametrize("most_words", [4_000_000, 500])
def test_bloom_prefilter_has_few_false_positives_when_all_timestamps_overlap(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr("tillhouse.operators.joins._MAX_FILTER_WORDS", most_words)
    event_time = (
        F.timestamp_seconds(F.col("id") % 20_000)
        .cast("timestamp_ntz")
        .alias("event_time")
    )
    history = spark.range(100_000).select(event_time, "id")
    incoming = spark.range(99_000, 120_000).select(event_time, "id")
    candidates = bloom_prefilter(history, incoming)
    assert candidates.filter("id >= 99000").count() == 1000
    assert candidates.count() < 1000 + 0.007 * 99_000
    assert "SortMergeJoin" not in get_physical_plan(candidates)


def test_lookup_is_broadcast_only_below_threshold(skewed_facts, lookup, configure):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(skewed_facts, lookup, ["key"])
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed_facts, lookup, ["key"])
    )


def test_filtered_lookup_is_broadcast_based_on_measured_size(lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 5000)
    filtered_lookup = lookup.filter("key < 10")
    assert not fits_broadcast(filtered_lookup)
    assert fits_broadcast(measured(filtered_lookup))
    assert not fits_broadcast(measured(lookup))


def test_distinct_anti_join_is_null_safe(spark):
    existing_row = event(user=None)
    new_row = event(user=None, session=None)
    actual = distinct_anti_join(
        make_df(spark, [existing_row, new_row, new_row]),
        make_df(spark, [existing_row, event()]),
    )
    assert_rows(actual, [new_row])


def test_purchase_filters_are_pushed_down_through_deduplication(spark, sample_dir):
    plan = get_physical_plan(sales.user_purchase_stats(spark, sample_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    for predicate in (
        "(event_type,purchase)",
        "GreaterThanOrEqual(event_time",
        "IsNotNull(price)",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (traffic.rolling_active_users, ["event_time", "user_id"]),
        (prices.product_price_history, ["event_time", "product_id", "price"]),
        (estimates.approx_frequent_keys, ["product_id", "user_id"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, sample_dir, query, columns):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(query(spark, sample_dir))
    )
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.remove_near_duplicates, 1),
        (estimates.approx_price_quartiles, 2),
        (customers.rfm_features, 2),
        (customers.customer_metrics, 3),
    ],
)
def test_rows_are_aggregated_before_every_shuffle(spark, sample_dir, query, shuffles):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(query(spark, sample_dir)), re.MULTILINE
    )
    shuffle_inputs = [
        nodes[i - 1] for i, node in enumerate(nodes) if node == "Exchange"
    ]
    assert len(shuffle_inputs) == shuffles
    assert all(node.endswith("HashAggregate") for node in shuffle_inputs)


def test_oversized_basket_is_not_self_joined(spark):
    """All 100,000 products also appear in other baskets, so a self-join would yield 5B rows."""
    products = spark.range(100_000).select(F.col("id").alias("product_id"))
    user_id = F.explode(F.array(F.lit(-1), F.greatest("product_id", F.lit(1)))).alias(
        "user_id"
    )
    events = products.select("*", user_id).withColumns(
        {"event_type": F.lit("purchase"), "user_session": F.lit("s")}
    )
    assert_rows(products_bought_together(events), [(0, 1, 2, 2, 2, 50_000.0)])


def test_basket_self_join_runs_once_even_without_broadcast(
    spark, awkward_dir, as_if_large
):
    with stored_plans() as plans:
        pairs = products_bought_together(ShopDataset(spark, awkward_dir).log())
    plan_text = "".join([*plans[""], get_physical_plan(pairs)])
    assert (
        len(re.findall(r"Join condition: \(product_a#\w+ < product_b", plan_text)) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_price_quartiles,
        estimates.approx_user_quartiles,
        estimates.approx_active_users,
        estimates.approx_frequent_keys,
        prices.product_price_history,
        traffic.abandoned_carts,
    ],
)
def test_plan_has_no_coalesce_or_sort_aggregate(spark, sample_dir, query):
    with stored_plans() as plans:
        result = query(spark, sample_dir)
    assert not re.search(
        "Coalesce|SortAggregate", "".join([*plans[""], get_physical_plan(result)])
    )


def test_splitting_baskets_into_blocks_preserves_pairs(spark, awkward_dir):
    pairs = products_bought_together(
        ShopDataset(spark, awkward_dir).log(), block_size=2
    )
    assert_matches_sql(pairs, merchandise.PRODUCTS_BOUGHT_TOGETHER_SQL, awkward_dir)


def test_matched_product_events_are_dropped_before_deduplication(
    spark, awkward_dir, as_if_large
):
    with stored_plans() as plans:
        plan = get_physical_plan(quality.unmatched_products(spark, awkward_dir))
    assert "user_session" not in "".join(plans[""])
    assert "Join type: LeftSemi" in plan[: re.search(r"Keys \[6\]", plan).start()]


@pytest.mark.parametrize(("stored", "filtered"), [(5, False), (60, True)])
def test_bloom_filter_is_not_broadcast_for_small_history(
    spark, warehouse, stored, filtered
):
    rows = [event(user=user) for user in range(100)]
    warehouse.events().replace(make_df(spark, rows[:stored]))
    new_events = find_new_events(make_df(spark, 2 * rows), warehouse.events().read)
    assert ("BroadcastExchange" in get_physical_plan(new_events)) == filtered
    assert_rows(new_events, rows[stored:])


@pytest.fixture
def repetitive_catalog_dir(tmp_path, configure):
    """Write catalogs that exceed the broadcast threshold but fit easily once deduplicated."""
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    catalog = [(i % 5, i, f"code.{i}", f"brand {i}") for i in range(20_000)]
    tables = {
        "shop_events": 2 * [event(product=product) for product in (1, 2, 9, None)],
        "product_catalog": catalog,
        "catalog_refresh": catalog[6::5],
    }
    return write_dataset(tmp_path, tables)


def test_events_are_not_shuffled_when_large_catalog_has_few_distinct_products(
    spark, repetitive_catalog_dir
):
    with stored_plans() as plans:
        events = reenrich_events(spark, repetitive_catalog_dir)
    assert "_salt" not in "".join(plans[""])
    assert_matches_sql(events, REENRICH_EVENTS_SQL, repetitive_catalog_dir)


def test_warehouse_export_shuffles_events_once(spark, repetitive_catalog_dir):
    with stored_plans() as plans:
        exported = export_warehouse_csv(spark, repetitive_catalog_dir)
    assert len(re.findall(r"^\(\d+\) Exchange", plans[""][-1], re.MULTILINE)) == 1
    assert_matches_sql(exported, EXPORT_WAREHOUSE_CSV_SQL, repetitive_catalog_dir)


@pytest.fixture
def skewed_shop_dir(tmp_path):
    """Write a dataset of 8000 events with skewed product IDs.

    A quarter share one hot key, a quarter have a null key, a quarter are duplicates of a single
    event, and a quarter are evenly distributed.
    """
    events = [
        event(product=product, user=user)
        for product in (0, None)
        for user in range(2000)
    ]
    events += 2000 * [event(product=1)]
    events += 2 * [event(product=2 + user % 100, user=user) for user in range(1000)]
    catalog = [
        (product, product, "a.b", f"brand {product}") for product in range(0, 100, 2)
    ]
    return write_dataset(tmp_path, {"shop_events": events, "product_catalog": catalog})


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the total shuffle records written by its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, Spark evicts skipped stages from the status store almost immediately.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    return result, sum(
        store.lastStageAttempt(info.stageId).shuffleWriteRecords()
        for info in executed_stages
    )


def test_warehouse_export_shuffles_events_once_without_broadcast(
    spark, skewed_shop_dir, as_if_large
):
    exported, shuffled_rows = measure_shuffled_rows(
        spark, lambda: export_warehouse_csv(spark, skewed_shop_dir)
    )
    assert exported.count() <= shuffled_rows < 1.5 * exported.count()
    assert_matches_sql(exported, EXPORT_WAREHOUSE_CSV_SQL, skewed_shop_dir)


def test_enriched_event_partitions_scale_with_row_count_and_are_balanced(
    spark, skewed_shop_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins._ROWS_PER_TASK", 200, raising=False)
    dataset = ShopDataset(spark, skewed_shop_dir)
    enriched = dedup_and_enrich_events(dataset.log(), dataset.products())
    partition_sizes = [len(partition) for partition in enriched.rdd.glom().collect()]
    assert len(partition_sizes) >= 8000 / 200
    assert max(partition_sizes) < 1000
    assert_matches_sql(enriched, EXPORT_WAREHOUSE_CSV_SQL, skewed_shop_dir)


def test_monthly_export_limits_split_size_for_sorting(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("tillhouse.session._SORTED_SPLIT_BYTES", 8 << 20)
    configure("spark.sql.files.minPartitionNum", 1)
    rows = [event(user=user) for user in range(80)]
    log_path = str(tmp_path / "log")
    make_df(spark, rows).repartition(8).write.parquet(log_path)
    assert_rows(
        export_by_month(spark.read.parquet(log_path), str(tmp_path / "export")), rows
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 4


def test_events_table_write_limits_split_size_for_sorting(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("tillhouse.session._SORTED_SPLIT_BYTES", 8 << 20, raising=False)
    configure("spark.sql.files.minPartitionNum", 1)
    rows = [event(user=user) for user in range(80)]
    log_path = str(tmp_path / "log")
    make_df(spark, rows).repartition(8).write.parquet(log_path)
    events_table = warehouse.events()
    for _ in ("first written", "replaced"):
        events_table.replace(spark.read.parquet(log_path))
        assert len(list(Path(events_table.path).rglob("*.parquet"))) == 4
    assert_rows(events_table.read(), rows)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
