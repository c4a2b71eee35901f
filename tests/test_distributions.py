"""Tests for ranks, histograms, scatter grids and box plot statistics (checked against NumPy)."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.datasets import make_df
from tillhouse.operators.distributions import (
    box_outliers,
    box_stats,
    histograms,
    scatter_grid,
)
from tillhouse.operators.ranking import top_n_rows, add_row_number, rank_values


def make_single_column_df(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


def numpy_box_stats(values):
    values = np.array(values, dtype=float)
    q1, q2, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    stddev = values.std(ddof=1) if len(values) > 1 else None
    summary = (
        len(values),
        values.mean(),
        stddev,
        values.min(),
        q1,
        q2,
        q3,
        values.max(),
    )
    return (
        *summary,
        inliers.min(initial=q1),
        inliers.max(initial=q3),
        len(values) - len(inliers),
    )


_AMOUNTS = st.lists(
    st.integers(-3, 8) | st.integers(-(10**6), 10**6), min_size=1, max_size=60
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(groups=st.lists(_AMOUNTS, min_size=1, max_size=12))
@example(
    groups=[[1, 2, 3, 100], [7], [5, 5, 5, 5, 6], [0, 3, 4, 5, 8], list(range(500))]
)
def test_box_stats_match_numpy(spark, as_if_large, groups):
    rows = [
        (key or None, float(x)) for key, values in enumerate(groups) for x in values
    ]
    actual_df = box_stats(
        make_df(spark, [*rows, (-1, None)], "key int, x double"), "x", by=["key"]
    )
    assert_rows(
        actual_df,
        [(key or None, *numpy_box_stats(values)) for key, values in enumerate(groups)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert box_outliers(
        make_single_column_df(spark, [0.0, 0.3, 0.4, 0.5, 0.8]), "x"
    ).isEmpty()
    outliers_df = box_outliers(
        make_single_column_df(spark, [-0.01, 0.3, 0.4, 0.5, 0.81, None]), "x"
    )
    assert_rows(outliers_df, [(-0.01, "low"), (0.81, "high")])


def test_only_last_bin_includes_upper_edge(spark):
    df = make_single_column_df(spark, [-1, 0, 9, 10, 39, 40, 41, None])
    bins = histograms(df, {"x": [0, 10, 20, 30, 40]}).collect()
    assert [row.row_count for row in bins] == [2, 1, 0, 2]
    with pytest.raises(ValueError, match="increasing"):
        histograms(df, {"x": [0, 10, 10]})


def test_scatter_grid_aggregates_nearby_points_and_preserves_counts(spark):
    rows = [
        ("a", 0, 5),
        ("a", 2, 5),
        ("b", 2, 5),
        ("a", 96, 5),
        ("a", 100, 5),
        ("a", None, 5),
    ]
    points_df = scatter_grid(
        make_df(spark, rows, "g string, u int, v int"), "u", "v", ["g"], cells=10
    )
    assert_rows(
        points_df, [("a", 1.0, 5.0, 2), ("b", 2.0, 5.0, 1), ("a", 98.0, 5.0, 2)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = make_single_column_df(
        spark, [None, *random.Random(1).sample(range(2000), 2000)]
    )
    order_by = [F.desc_nulls_last("x")]
    expected = [*((float(2000 - n), n) for n in range(1, 2001)), (None, 2001)]
    assert_rows(add_row_number(df, order_by, "n"), expected)
    assert_rows(top_n_rows(df, 3, order_by, "n"), expected[:3])


def test_large_group_is_ranked_across_multiple_partitions(spark, as_if_large):
    ranked = rank_values(
        make_single_column_df(spark, [*range(1000), *500 * [0]]), "x"
    ).collect()
    assert len({row.part for row in ranked}) == 8
    assert {row.value: row.below for row in ranked} == {
        x: x and x + 500 for x in range(1000)
    }
