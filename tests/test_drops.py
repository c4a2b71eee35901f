"""Tests for reading text files from on-disk landing directories as numbered lines."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.datasets import make_line_rows, write_csv_files, write_table
from tillhouse.errors import TillhouseError
from tillhouse.sources.drops import list_landing_files, read_landing_lines


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    contents = {
        "big.csv": ["x" * (i % 40) for i in range(600)],
        "small.csv": ["a", "b"],
    }
    lines_df = read_landing_lines(spark, [write_csv_files(tmp_path, contents)])
    expected = [
        row
        for name, records in contents.items()
        for row in make_line_rows(f"file:{tmp_path}", name, ["header", *records])
    ]
    assert_rows(lines_df, expected)
    assert_rows(
        lines_df.filter("line_text = 'xx'"),
        [row for row in expected if row[-1] == "xx"],
    )
    assert_rows(lines_df.filter("file_name = 'small.csv'"), expected[-3:])
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 10


def test_line_numbering_tolerates_parallelism_change_but_raises_on_file_change(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.leafNodeDefaultParallelism", 7)
    records = [str(line_no) for line_no in range(2, 500)]
    lines_df = read_landing_lines(
        spark, [write_csv_files(tmp_path, {"a.csv": records})], ["a.csv"]
    )
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert_rows(
        lines_df.select("line_no", "line_text"),
        enumerate(["header", *records], start=1),
    )
    (tmp_path / "a.csv").write_text("\n" * (tmp_path / "a.csv").stat().st_size)
    with pytest.raises(SparkRuntimeException, match="changed while"):
        lines_df.select("line_no").collect()


def test_line_numbering_is_isolated_from_session_config(spark, tmp_path, configure):
    original_conf = spark.conf.getAll
    records = [str(line_no) for line_no in range(2, 500)]
    lines_df = read_landing_lines(
        spark, [write_csv_files(tmp_path, {"a.csv": records})]
    )
    assert spark.conf.getAll == original_conf and lines_df.sparkSession is spark
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert_rows(
        lines_df.select("line_no", "line_text"),
        enumerate(["header", *records], start=1),
    )


def test_reads_crlf_and_gzip_files(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b"h\r\na\rb\r\n\r\nlast")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"h\nz\n"))
    actual = (
        read_landing_lines(spark, [str(tmp_path)])
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [row.line_text for row in actual] == ["h", "z", "h", "a\rb", "", "last"]


def test_file_name_filter_matches_full_relative_path(spark, tmp_path):
    special_char_name = "a b+c%20[1]{x,y}é.csv"
    contents = {
        name: ["1"]
        for name in ("item.csv", "old/item.csv", "item.csv.bak", special_char_name)
    }
    landing_dir = write_csv_files(tmp_path / "drop [1] 100%", contents)
    assert_rows(
        list_landing_files(spark, [landing_dir]),
        [(f"file:{landing_dir}", name) for name in contents],
    )
    selected_df = (
        read_landing_lines(spark, [landing_dir], ["item.csv", special_char_name])
        .select("file_name")
        .distinct()
    )
    assert_rows(selected_df, [("item.csv",), (special_char_name,)])
    assert read_landing_lines(spark, [landing_dir], ["absent.csv"]).isEmpty()


def test_reads_mix_of_directories_files_and_line_tables(spark, tmp_path):
    landing_dir = write_csv_files(tmp_path / "one", {"a.csv": ["1"]})
    file_path = (
        write_csv_files(tmp_path / "two", {"b.csv": ["2"], "left_out.csv": ["0"]})
        + "/b.csv"
    )
    line_rows = make_line_rows("three", "c.csv", ["header", "3"])
    table_path = write_table(tmp_path / "lines.parquet", line_rows, "event_csv_lines")
    records_df = read_landing_lines(
        spark, [landing_dir, file_path, table_path, landing_dir + "/"]
    ).filter("line_no > 1")
    expected = [("a.csv", "1"), ("b.csv", "2"), ("c.csv", "3")]
    assert_rows(records_df.select("file_name", "line_text"), expected)


def test_file_in_overlapping_landing_paths_is_read_once(spark, tmp_path):
    landing_dir = write_csv_files(tmp_path, {"a.csv": ["1"], "inner/b.csv": ["2"]})
    lines_df = read_landing_lines(
        spark,
        [
            landing_dir,
            f"{landing_dir}/inner",
            f"{landing_dir}/a.csv",
            f"file:{landing_dir}",
        ],
    )
    assert_rows(
        lines_df.filter("line_no > 1").drop("folder"),
        [("a.csv", 2, "1"), ("b.csv", 2, "2")],
    )


def test_raises_on_missing_path_or_non_list_argument(spark, tmp_path):
    with pytest.raises(TillhouseError, match="nothing to load"):
        read_landing_lines(spark, [str(tmp_path / "absent")])
    with pytest.raises(ValueError, match="list"):
        read_landing_lines(spark, str(tmp_path))
