"""Test event and product deduplication, invalid row filtering and catalog enrichment."""

import math
import re
from datetime import timedelta

import pytest

from tests.compare import assert_rows, get_physical_plan
from tests.datasets import make_edge_case_events, event, make_df
from tillhouse.analytics.customers import rfm_features
from tillhouse.errors import IntegrityError
from tillhouse.operators import cleaning
from tillhouse.operators.catalog import dedup_products, enrich_events, require_key
from tillhouse.schemas import ENRICHED_EVENT_SCHEMA, EVENT_SCHEMA, PRODUCT_SCHEMA


def test_dedup_removes_only_exact_duplicates_and_preserves_extra_columns(spark):
    later_event = event("2022-10-01 10:00:00.000001")
    distinct_events = [event(), later_event, event(session=""), event(session=None)]
    rows = [(*row, 1, "a.b", "acme") for row in distinct_events]
    assert_rows(
        cleaning.dedup_events(make_df(spark, 3 * rows, ENRICHED_EVENT_SCHEMA)), rows
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    events = make_df(spark, [event(product=2, user=3)])
    combined = cleaning.union_events(events, events.select(EVENT_SCHEMA.names[::-1]))
    assert_rows(combined, 2 * [event(product=2, user=3)])


@pytest.mark.parametrize("seconds", [1, 1800])
def test_drop_double_clicks_matches_pairwise_reference(spark, seconds):
    rows = {
        (time, "view", 1, None, user, None)
        for time, *_, user, _ in make_edge_case_events(4, 400, 5)
    }

    def is_double_click(row, other):
        is_comparable = row[0] and other[0] and row[1:] == other[1:]
        return is_comparable and timedelta(0) < row[0] - other[0] <= timedelta(
            seconds=seconds
        )

    expected = [
        row for row in rows if not any(is_double_click(row, other) for other in rows)
    ]
    cleaned = cleaning.drop_double_clicks(make_df(spark, 2 * list(rows)), seconds)
    assert len(expected) < len(rows)
    assert_rows(cleaned, expected)
    assert_rows(cleaning.drop_double_clicks(cleaned, seconds), expected)


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_only_events_preceding_a_double_click_are_shuffled_twice(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = [event(user=user) for user in range(500)] + [
        event("2022-10-01 10:00:01.5", user=99)
    ]
    double_clicks = [event("2022-10-01 10:00:01", user=user) for user in range(10)]
    cleaned = cleaning.drop_double_clicks(make_df(spark, expected + double_clicks))
    assert_rows(cleaned, expected)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(cleaned)
    )
    assert 500 < max(map(float, shuffle_row_counts)) < 550


def test_compaction_reduces_row_count_and_preserves_rfm_features(spark):
    events = make_df(spark, make_edge_case_events(seed=5, count=500))
    compacted = cleaning.compact_event_log(events)
    deduped = cleaning.dedup_events(events)
    assert compacted.count() < deduped.count() / 2
    assert_rows(rfm_features(compacted), rfm_features(deduped).collect())


def test_clean_features_drops_null_and_nan_rows_and_zeroes_infinities(spark):
    rows = [(1, None), (2, math.nan), (3, math.inf), (4, -math.inf), (None, 1.5)]
    cleaned = cleaning.clean_features(make_df(spark, rows, "id int, x double"), ["x"])
    assert_rows(cleaned, [(3, 0.0), (4, 0.0), (None, 1.5)])


def test_dedup_products_keeps_first_row_in_sort_order(spark):
    expected = [(1, 5, None, None), (2, None, "", None), (3, 1, "a", "Z")]
    duplicates = [
        (1, 6, "a", "b"),
        (1, None, "a", "b"),
        (2, None, "a", "a"),
        (3, 1, "a", "a"),
    ]
    dimension = dedup_products(
        make_df(spark, [*duplicates, (None, 1, "a", "a"), *expected], PRODUCT_SCHEMA)
    )
    assert_rows(dimension, expected)
    assert_rows(dedup_products(dimension), expected)
    require_key(dimension)


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(IntegrityError, match="null or repeated"):
        require_key(make_df(spark, [(value,) for value in ids], "product_id bigint"))


def test_enrichment_overwrites_matches_even_with_null_and_preserves_unmatched_rows(
    spark,
):
    existing_rows = [
        (*event(product=product), 1, "old", "old") for product in (3, 9, None)
    ]
    products = make_df(spark, [(3, 2, "new", None)], PRODUCT_SCHEMA)
    enriched = enrich_events(
        make_df(spark, existing_rows, ENRICHED_EVENT_SCHEMA), products
    )
    assert_rows(enriched, [(*event(product=3), 2, "new", None), *existing_rows[1:]])
