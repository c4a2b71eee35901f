"""Tests for typed CSV reads and lossless exports. Edge-case and malformed data is synthetic."""

import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.datasets import (
    EDGE_CASE_STRINGS,
    make_edge_case_events,
    csv_record,
    event,
    make_df,
    write_csv_files,
)
from tillhouse.errors import TillhouseError
from tillhouse.plans.exports import export_by_month, export_purchases
from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.sources.csv_files import (
    describe_columns,
    export_csv,
    read_catalog_csv,
    read_csv,
    read_csv_inferred,
    read_csv_text,
    read_events_csv,
)


def test_edge_case_strings_round_trip_in_any_column(spark, tmp_path):
    values = [*EDGE_CASE_STRINGS, "\\", '\\"', '",', "\ufeffmark", "\0", "x" * 100_000]
    rows = [(first, second, first) for first in values for second in values]
    df = make_df(spark, rows, "a string, b string, c string")
    export_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows)


def test_typed_reader_maps_columns_by_position_and_keeps_duplicates(spark, tmp_path):
    record = "2022-10-01 10:00:00 UTC,purchase,1,1.0,1,s"
    landing_dir = write_csv_files(
        tmp_path, {"a.csv": [record], "b.csv": [record, ',"",,,,']}
    )
    actual_df = read_events_csv(spark, [f"{landing_dir}/a.csv", f"{landing_dir}/b.csv"])
    assert_rows(actual_df, [event(), event(), (None, "", None, None, None, None)])


def test_crlf_is_stripped_from_last_field(spark, tmp_path):
    (tmp_path / "item.csv").write_bytes(b"header\r\n1,2,a.b,acme\r\n2,,,\r\n")
    expected = [(1, 2, "a.b", "acme"), (2, None, None, None)]
    assert_rows(read_catalog_csv(spark, str(tmp_path)), expected)


def test_catalog_reader_accepts_custom_delimiter_and_preserves_precision(
    spark, tmp_path
):
    landing_dir = write_csv_files(
        tmp_path, {"item.csv": ["1;1000000000000000001;a,b;"]}
    )
    assert_rows(
        read_catalog_csv(spark, landing_dir, sep=";"), [(1, 10**18 + 1, "a,b", None)]
    )


def test_typed_reader_raises_on_malformed_record(spark, tmp_path):
    landing_dir = write_csv_files(
        tmp_path, {"a.csv": ["2022-10-01 10:00:00,view,one,1.0,1,s"]}
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_events_csv(spark, landing_dir).collect()


def test_purchase_part_files_have_headers_and_are_globally_sorted(
    spark, tmp_path, as_if_large
):
    exported_df = export_purchases(
        make_df(spark, make_edge_case_events(seed=3, count=600)), str(tmp_path)
    )
    part_files = sorted(tmp_path.glob("part-*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [int(row["row_position"]) for row in rows] == list(
        range(1, exported_df.count() + 1)
    )
    assert [row["event_time"] for row in rows] == sorted(
        row["event_time"] for row in rows
    )


def test_monthly_export_overwrites_all_existing_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    export_by_month(make_df(spark, [event("2022-09-01")]), str(tmp_path))
    new_events = [event("2022-10-01"), event(None)]
    assert_rows(export_by_month(make_df(spark, new_events), str(tmp_path)), new_events)
    partition_dirs = sorted(path.name for path in tmp_path.glob("month=*"))
    assert partition_dirs == ["month=2022-10", "month=undated"]


@pytest.mark.parametrize(
    "name", ["notes.csv", ".hidden", "part-0.parquet", "month=1/notes.txt"]
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    export_dir = write_csv_files(tmp_path, {name: ["keep me"]})
    with pytest.raises(TillhouseError, match=name):
        export_csv(make_df(spark, [event()]), export_dir)
    assert (tmp_path / name).exists()


def test_large_event_file_is_split_and_multiline_values_round_trip(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    landing_dir = write_csv_files(
        tmp_path / "drop", {"a.csv": 200 * [csv_record(event())]}
    )
    assert read_events_csv(spark, landing_dir).rdd.getNumPartitions() > 5
    assert_rows(read_events_csv(spark, landing_dir), 200 * [event()])
    multiline_events = 200 * [event(session="two\nlines")]
    export_dir = str(tmp_path / "export")
    export_csv(make_df(spark, multiline_events), export_dir)
    assert_rows(read_events_csv(spark, export_dir, multiLine=True), multiline_events)


def test_single_partition_export_is_read_back_in_parallel(spark, tmp_path):
    events_df = (
        make_df(spark, [event(session="two\nlines")]).drop("user_id").coalesce(1)
    )
    events_df = events_df.withColumn(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(600_000)))
    )
    export_csv(events_df.select(EVENT_SCHEMA.names), str(tmp_path))
    restored_df = read_events_csv(spark, str(tmp_path), multiLine=True)
    intact_df = restored_df.filter(F.col("user_session") == "two\nlines")
    partition_counts = [
        count
        for _, count in intact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 600_000 > max(partition_counts)


def test_type_inference_checks_format_of_all_values(spark, tmp_path):
    columns = {
        "suffixed": ("1d", "2f", "text", "string"),
        "long_ids": ("1" * 40, "2", "integer", "string"),
        "counts": ("-1", "", "integer", "bigint"),
        "prices": ("1", "2.50", "number", "double"),
        "times": (
            "2022-10-01 10:00:00",
            "+12023-01-01 00:00:00.5",
            "timestamp",
            "timestamp_ntz",
        ),
        "impossible": ("2023-02-29 10:00:00", "", "text", "string"),
        "nothing": ("", '""', "text", "string"),
    }
    first_row, second_row, kinds, dtypes = zip(*columns.values(), strict=True)
    (tmp_path / "a.csv").write_text(
        "\n".join(map(",".join, (columns, first_row, second_row)))
    )
    actual_df = describe_columns(read_csv_text(spark, str(tmp_path)))
    assert_rows(
        actual_df, zip(columns, range(1, 8), kinds, [2, 2, 1, 2, 2, 1, 0], strict=True)
    )
    assert read_csv_inferred(spark, str(tmp_path)).dtypes == list(
        zip(columns, dtypes, strict=True)
    )


def test_type_inference_scans_all_exported_files_in_parallel(spark, tmp_path):
    amount_col = F.when(F.col("id") < 599_999, "1").otherwise("1.5").alias("amount")
    export_csv(
        spark.range(600_000, numPartitions=1).select("id", amount_col), str(tmp_path)
    )
    raw_df = read_csv_text(spark, str(tmp_path))
    assert raw_df.rdd.getNumPartitions() > 1
    expected = [("id", 1, "integer", 600_000), ("amount", 2, "number", 600_000)]
    assert_rows(describe_columns(raw_df), expected)
