"""End-to-end tests of CLI command workflows. All test data is synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillhouse
from tests.compare import assert_rows
from tests.datasets import (
    SESSION_ID,
    csv_record,
    event,
    make_df,
    write_csv_files,
    write_table,
)
from tillhouse.cli.main import main
from tillhouse.cli.reports import REPORTS
from tillhouse.plans.maintenance import fuse_catalog
from tillhouse.schemas import ENRICHED_EVENT_SCHEMA, PRODUCT_SCHEMA
from tillhouse.sources.csv_files import read_csv, read_csv_inferred
from tillhouse.sources.tables import Warehouse

EVENT_LOG = [
    event(price=user_id, user=user_id, session=SESSION_ID) for user_id in (1, 2, 3)
]
LAMP_PRODUCT = (1, 7, "home.lamp", "acme")
ENRICHED = [(*row, *LAMP_PRODUCT[1:]) for row in EVENT_LOG]


def run(command, warehouse, *args):
    assert main([command, warehouse.folder, *map(str, args)]) == 0


@pytest.fixture
def drop(tmp_path):
    files = {
        "data_2022_oct.csv": list(map(csv_record, 2 * EVENT_LOG)),
        "item.csv": [csv_record(LAMP_PRODUCT)],
    }
    return write_csv_files(tmp_path / "drop", files)


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("filled")))
    warehouse.events().replace(make_df(spark, EVENT_LOG))
    warehouse.table("raw_catalog").replace(
        make_df(spark, [LAMP_PRODUCT], PRODUCT_SCHEMA)
    )
    fuse_catalog(warehouse, make_df(spark, [LAMP_PRODUCT], PRODUCT_SCHEMA))
    run("segment", warehouse)
    return warehouse


def test_individual_commands_build_enriched_events(warehouse, drop):
    run("load-events", warehouse, drop)
    run("remove-duplicates", warehouse)
    run("fuse-catalog", warehouse, drop)
    assert_rows(warehouse.events().read(), ENRICHED)


@pytest.mark.parametrize("mode", [[], ["--resumable"]])
def test_build_command_produces_enriched_events(warehouse, drop, mode):
    run("build", warehouse, "--events", drop, "--catalog", drop, *mode)
    assert_rows(warehouse.events().read(), ENRICHED)


def test_mistyped_file_name_does_not_truncate_table(filled, drop, caplog):
    build_command = ["build", filled.folder, "--events", drop, "--catalog", drop]
    for command in (
        ["load-events", filled.folder, drop],
        build_command,
        [*build_command, "--resumable"],
    ):
        assert main([*command, "--names", "data_2022_okt.csv"]) == 1
    assert caplog.text.count("no file was accepted") == 3
    assert_rows(filled.events().read(), ENRICHED)


def test_audit_and_raw_load_commands_populate_tables(warehouse, drop):
    run("audit-files", warehouse, drop, "--store", "files")
    run("audit-columns", warehouse, drop, "--catalog", "--store", "columns")
    run("load-monthly", warehouse, drop)
    run("combine-monthly", warehouse)
    run("import-catalog", warehouse, drop)
    run("salvage-events", warehouse, drop)
    run(
        "sql",
        warehouse,
        "FROM data_2022_oct SELECT *",
        "--sort",
        "price",
        "--store",
        "october",
    )
    assert warehouse.table("october").row_count() == 6
    expected = {
        "files": 2,
        "columns": 8,
        "events": 6,
        "raw_catalog": 1,
        "quarantined_lines": 1,
    }
    assert {name: warehouse.table(name).row_count() for name in expected} == expected


def test_incremental_merge_and_catalog_refresh(spark, warehouse, drop, tmp_path):
    warehouse.events().replace(make_df(spark, ENRICHED[:1], ENRICHED_EVENT_SCHEMA))
    warehouse.products().replace(make_df(spark, [LAMP_PRODUCT], PRODUCT_SCHEMA))
    run("merge-delivery", warehouse, drop, "--dry-run")
    assert warehouse.events().row_count() == 1
    run("merge-delivery", warehouse, drop)
    run("compact", warehouse)
    refresh_path = write_table(
        tmp_path / "refresh.parquet", [(1, 8, None, "new")], "catalog_refresh"
    )
    run("refresh-catalog", warehouse, refresh_path, "--typed")
    assert_rows(
        warehouse.events().read(), [(*row, 8, None, "new") for row in EVENT_LOG]
    )
    run("refresh-totals", warehouse, drop)
    run("report", warehouse, "running-sales", "--store", "sales")
    assert_rows(
        warehouse.table("sales").read().select("purchases", "revenue"), [(3, 6)]
    )


def test_erase_after_update_removes_user_from_events_and_metrics(warehouse, tmp_path):
    catalog_path = write_table(
        tmp_path / "catalog.parquet", [LAMP_PRODUCT], "product_catalog"
    )
    old_path, new_path = (
        write_table(tmp_path / f"{user}.parquet", [event(user=user)]) for user in (1, 2)
    )
    run("update", warehouse, old_path, catalog_path, "--first")
    run("update", warehouse, new_path, catalog_path)
    run("report", warehouse, "customers", "--store", "customer_metrics")
    run("erase", warehouse, old_path)
    for table in (warehouse.events(), warehouse.table("customer_metrics")):
        assert_rows(table.read().select("user_id"), [(2,)])


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_prints_a_table(filled, capsys, name):
    run("report", filled, name)
    assert capsys.readouterr().out.startswith("+--")


def test_report_accepts_date_range(filled, caplog):
    run("report", filled, "sales-trend", "--start", "2024-01-01", "--end", "2024-02-01")
    assert "no purchases from 2024-01-01" in caplog.text


def test_sql_and_export_commands_write_csv(spark, filled, tmp_path):
    run(
        "sql",
        filled,
        "SELECT brand, count(*) FROM events GROUP BY ALL",
        "--csv",
        tmp_path / "sql",
    )
    assert_rows(read_csv_inferred(spark, str(tmp_path / "sql")), [("acme", 3)])
    run("export-events", filled, tmp_path / "all")
    assert_rows(read_csv(spark, str(tmp_path / "all"), ENRICHED_EVENT_SCHEMA), ENRICHED)
    run("export-purchases", filled, tmp_path / "bought")
    assert read_csv_inferred(spark, str(tmp_path / "bought")).count() == 3


def test_segment_train_score_and_snapshot_commands(filled, tmp_path):
    run("segment", filled, "--clusters", 2)
    run("train", filled, tmp_path)
    run("score", filled, tmp_path, "--as-of", "2023-04-01")
    run("snapshot", filled, "2022-11-01")
    for name in ("customer_segments", "customer_scores", "rfm_snapshots"):
        assert filled.table(name).row_count() == 3


@pytest.mark.parametrize("job", ["price-alerts", "segment-scores"])
def test_streaming_job_reads_history_from_event_table(filled, tmp_path, job):
    write_table(tmp_path / "0.parquet", [event(price=500, user=77)])
    run("stream", filled, job, tmp_path)
    run("stream-result", filled, job, "--store", "result")
    assert_rows(filled.table("result").read().select("user_id"), [(77,)])


def test_failure_is_logged_and_sets_exit_status(warehouse, caplog):
    assert main(["report", warehouse.folder, "event-types"]) == 1
    assert "'events' does not exist" in caplog.text


def test_module_entry_point_accepts_relative_paths(tmp_path):
    write_table(tmp_path / "log.parquet", EVENT_LOG)
    write_table(tmp_path / "items.parquet", [LAMP_PRODUCT], "product_catalog")
    command = (
        "--master local[2] publish out --events log.parquet --catalog items.parquet"
    )
    result = subprocess.run(
        [sys.executable, "-m", "tillhouse", *command.split()],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(tillhouse.__file__).parent.parent)},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "|customer_histograms      |9 " in result.stdout
