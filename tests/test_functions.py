"""Tests for column expressions: elapsed time, date and number formatting, and strict parsing."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.datasets import SESSION_ID, event, make_df
from tillhouse.functions import dates, fields, measures, numbers
from tillhouse.settings import ALL_TIME, Period


def timestamp_lit(text):
    return dates.timestamp_literal(datetime.fromisoformat(text))


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("start", "end", "seconds", "days"),
    [
        ("2023-01-01 18:00", "2023-01-03 06:00", 129_600, 1),
        ("2023-01-01 00:00:00.5", "2023-01-02 00:00", 86_399, 0),
        ("2023-01-03 06:00:00.9", "2023-01-01 18:00", -129_600, -1),
        ("2023-03-11 02:30", "2023-03-12 02:30", 86_400, 1),
        ("2022-11-06 00:00", "2022-11-06 23:30", 84_600, 0),
    ],
)
def test_elapsed_time_truncates_and_ignores_daylight_saving(
    spark, start, end, seconds, days
):
    bounds = timestamp_lit(start), timestamp_lit(end)
    assert evaluate(
        spark, dates.seconds_between(*bounds), dates.full_days_between(*bounds)
    ) == (seconds, days)


def test_calendar_keys_and_labels(spark):
    timestamp = timestamp_lit("2022-12-31 23:59:59.999999")
    date_funcs = (
        dates.day_of,
        dates.month_of,
        dates.day_label,
        dates.month_label,
        dates.month_name,
    )
    expected = (date(2022, 12, 31), date(2022, 12, 1), "2022-12-31", "2022-12", "Dec")
    assert evaluate(spark, *(func(timestamp) for func in date_funcs)) == expected


def test_period_bounds_are_inclusive(spark):
    period = Period(datetime(2023, 1, 1), datetime(2023, 1, 2))
    times = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-01-02",
        "2023-01-02 00:00:00.000001",
    ]
    actual = evaluate(
        spark, *(dates.in_period(timestamp_lit(time), period) for time in times)
    )
    assert actual == (False, True, True, False)
    assert evaluate(spark, dates.in_period(F.lit(None), ALL_TIME)) == (True,)


def test_ratios_handle_division_by_zero(spark):
    one, zero = F.lit(1), F.lit(0)
    assert evaluate(spark, numbers.ratio(one, zero), numbers.safe_ratio(one, zero)) == (
        None,
        0.0,
    )


def test_labels_round_half_to_even_and_use_thousands_separators(spark):
    labels = [
        numbers.percent_label(F.lit(value)) for value in (6.25, 6.75, 0.15, 100.0)
    ]
    actual = evaluate(spark, *labels, numbers.count_label(F.lit(1234567)))
    assert actual == ("6.2%", "6.8%", "0.2%", "100.0%", "1,234,567")


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            fields.TIME,
            {
                "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
                "2023-03-12 02:30:00.12": datetime(2023, 3, 12, 2, 30, 0, 120_000),
            },
            [
                "2023-02-29 00:00:00",
                "2023-01-01T00:00:00",
                "2023-01-01 00:00:00.1234567",
                "",
            ],
        ),
        (
            fields.INTEGER,
            {"+007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1\n", "1L", "-"],
        ),
        (
            fields.decimal(4),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99.994": Decimal("99.99"),
            },
            ["99.995", "1e1", ".5", "5.", "NaN", "1,5"],
        ),
        (fields.text(2), {"🌿🌿": "🌿🌿", "": ""}, ["abc", "ab "]),
        (
            fields.UUID,
            {SESSION_ID.upper(): SESSION_ID},
            [SESSION_ID.replace("-", ""), f"{{{SESSION_ID}}}"],
        ),
    ],
    ids=["time", "integer", "decimal", "text", "uuid"],
)
def test_conversions_parse_valid_input_and_return_null_otherwise(
    spark, kind, fitting, unfit
):
    raw_df = make_df(spark, [(text,) for text in (*fitting, *unfit)], "raw string")
    converted = dict(raw_df.select("raw", kind.convert(F.col("raw"))).collect())
    assert converted == fitting | dict.fromkeys(unfit)


def test_decimal_and_named_label_formatting(spark):
    values = [4.9323264, 1234567.5, -79.37, 0.0078125, 0.0]
    labels = [numbers.decimal_label(F.lit(value)) for value in values]
    assert evaluate(spark, *labels) == tuple(f"{value:.6f}" for value in values)
    percent_label = numbers.percent_label(F.lit(54.58))
    assert evaluate(
        spark,
        numbers.named_label(F.lit("view"), percent_label),
        numbers.named_label(F.lit(None), percent_label),
        numbers.named_label(F.lit("Mean"), labels[0], ": "),
    ) == ("view\n54.6%", "54.6%", "Mean: 4.932326")


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        (
            [("1969-01-01 00:00:00.000001", "-1.00"), ("1969-01-01", "5"), (None, "9")],
            "-1.00",
        ),
        (
            [("9999-01-01", None), ("9999-01-01", "-9999999999999999.99")],
            "-9999999999999999.99",
        ),
        (
            [("0001-01-02", "9999999999999999.99"), ("0001-01-02", "3")],
            "9999999999999999.99",
        ),
        ([("2023-01-02", None), ("2023-01-01", "3")], None),
    ],
)
def test_last_price_orders_by_time_and_breaks_ties_by_price(spark, prices, expected):
    events_df = make_df(spark, [event(time, price=price) for time, price in prices])
    (actual,) = events_df.agg(measures.last_price(F.col("event_time"))).first()
    assert actual == (expected and Decimal(expected))
