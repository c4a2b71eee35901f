"""Test rejections, reruns and restarts of file-based loads and builds. All data is synthetic."""

import logging
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.datasets import SESSION_ID, csv_record, event, make_df, write_csv_files
from tests.faults import InjectedFailure, stopping
from tillhouse.errors import MissingTableError
from tillhouse.plans import loading, maintenance
from tillhouse.plans.build import RawFiles, ResumableBuild, build_warehouse
from tillhouse.plans.dimension import replace_dimension, upsert_dimension
from tillhouse.plans.monthly import MonthlyTables
from tillhouse.queries.loads import monthly_table_stats
from tillhouse.schemas import PRODUCT_SCHEMA
from tillhouse.sources import drops as drop_files
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.tables import Table

OCTOBER, NOVEMBER, DECEMBER = (
    event(f"2022-{month}-05 10:00:00", product=month, session=SESSION_ID)
    for month in (10, 11, 12)
)
LAMP_PRODUCT = (10, 7, "home.lamp", "acme")
ENRICHED_EVENTS = [(*OCTOBER, *LAMP_PRODUCT[1:]), (*NOVEMBER, None, None, None)]


@pytest.fixture
def raw(tmp_path):
    event_files = {
        "data_2022_oct.csv": 2 * [csv_record(OCTOBER)],
        "data_2022_nov.csv": [csv_record(NOVEMBER)],
        "data_2022_dec.csv": [csv_record(DECEMBER), ",,,free,,"],
        "data_2023_jan.csv": [],
        "old/data_2022_oct.csv": [csv_record(DECEMBER)],
    }
    catalog_files = {"item.csv": 2 * [csv_record(LAMP_PRODUCT)]}
    return RawFiles(
        [write_csv_files(tmp_path / "in", event_files)],
        [write_csv_files(tmp_path / "cat", catalog_files)],
    )


def test_invalid_record_rejects_only_its_file_and_is_reported(warehouse, raw, caplog):
    caplog.set_level(logging.INFO, "tillhouse")
    for _ in range(2):
        table = loading.load_events(warehouse, raw.event_drops)
        assert_rows(table.read(), [OCTOBER, OCTOBER, NOVEMBER])
    rejected = (
        warehouse.table("events_files").read().filter("NOT accepted").drop("folder")
    )
    assert_rows(rejected, [("data_2022_dec.csv", False, 2, 1, 3, "price", 0, None)])
    assert "data_2022_dec.csv at line 3: price" in caplog.text
    assert "total_rows=3" in caplog.text


def test_repeated_catalog_import_appends(warehouse, raw):
    loading.import_catalog(warehouse, raw.catalog_drops)
    assert_rows(
        loading.import_catalog(warehouse, raw.catalog_drops).read(), 4 * [LAMP_PRODUCT]
    )


def test_creates_one_table_per_file_name_even_if_empty(warehouse, raw):
    tables = MonthlyTables(warehouse)
    counts = {
        "data_2022_oct": 2,
        "data_2022_nov": 1,
        "data_2022_dec": 0,
        "data_2023_jan": 0,
    }
    assert_rows(tables.load(raw.event_drops), counts.items())
    assert {name: tables.table(name).row_count() for name in counts} == counts

    def get_expected_stats(name):
        size = sum(
            part.stat().st_size
            for part in Path(tables.table(name).path).glob("*.parquet")
        )
        return name, int("dec" not in name), int("dec" in name), counts[name], size

    assert_rows(tables.stats(), map(get_expected_stats, counts))
    assert_rows(
        tables.combine(["data_2022_nov"]).read(), [("data_2022_nov", *NOVEMBER)]
    )


def test_table_stats_handle_unusual_names_and_empty_input(
    spark, awkward_dir, empty_dir
):
    stats = {
        row.table_name: row for row in monthly_table_stats(spark, awkward_dir).collect()
    }
    assert stats["007"][1:4] == (2, 0, 26)
    assert stats["data_2023_mar"][1:] == (1, 0, 0, 0)
    assert monthly_table_stats(spark, empty_dir).isEmpty()


def test_build_is_idempotent(warehouse, raw):
    for _ in range(2):
        assert_rows(build_warehouse(warehouse, raw).read(), ENRICHED_EVENTS)


def test_build_resumes_after_mid_batch_failure_without_reloading(warehouse, raw):
    def is_third_event_batch(table, df, batch_id):
        return table.path.endswith("events_loaded") and batch_id == 2

    with stopping(BatchTable, "write", is_third_event_batch), pytest.raises(
        InjectedFailure
    ):
        ResumableBuild(warehouse, raw).run(files_per_batch=1)
    write_csv_files(
        Path(raw.event_drops[0]), {"data_2022_nov.csv": ["would be rejected if reread"]}
    )
    audit = ResumableBuild(warehouse, raw).run()
    assert_rows(warehouse.events().read(), ENRICHED_EVENTS)
    assert audit.filter("metric = 'total_rows'").first().row_count == 3


def test_build_resumes_between_same_named_files_without_rereading(
    warehouse, raw, tmp_path
):
    row_by_folder = {"a 100%": OCTOBER, "b [1]": NOVEMBER}
    drop_dirs = [
        write_csv_files(tmp_path / folder, {"data_2022_oct.csv": [csv_record(row)]})
        for folder, row in row_by_folder.items()
    ]
    build = ResumableBuild(warehouse, RawFiles(drop_dirs, raw.catalog_drops))
    scanned_paths = []
    assert build.run(files_per_batch=1, max_batches=1) is None
    with stopping(
        drop_files,
        "_scan_text",
        lambda spark, paths, names: scanned_paths.extend(paths),
    ):
        build.run()
    assert scanned_paths == [
        f"file:{drop_dirs[1]}/data_2022_oct.csv",
        *raw.catalog_drops,
    ]
    assert_rows(warehouse.events().read(), ENRICHED_EVENTS)


def test_misencoded_and_hidden_files_are_rejected_and_reported(
    warehouse, tmp_path, caplog
):
    contents = {
        "good.csv": "h\n1,,,caf\u00e9\ufffd\n".encode(),
        "latin.csv": b"h\r\n2,,,x\r\n3,,,caf\xe9\r\n",
        "header.csv": b"n\xba\n4,,,x\n",
        "_late.csv": b"h\n5,,,x\n",
    }
    (drop_dir := tmp_path / "drop [1]").mkdir()
    for name, content in contents.items():
        (drop_dir / name).write_bytes(content)
    loaded = loading.import_catalog(warehouse, [str(drop_dir)], list(contents)).read()
    assert_rows(loaded, [(1, None, None, "caf\u00e9\ufffd")])
    rejected = warehouse.table("raw_catalog_files").read().filter("NOT accepted")
    assert_rows(
        rejected.select("file_name", "first_invalid_line", "reason"),
        [
            ("latin.csv", 3, "bad_encoding"),
            ("header.csv", 1, "bad_encoding"),
            ("_late.csv", 0, "hidden_file"),
        ],
    )
    assert "_late.csv" in caplog.text
    assert ("_late", 0) in MonthlyTables(warehouse).load([str(drop_dir)]).collect()


def test_completed_build_is_noop_until_rejected_files_are_retried(warehouse, raw):
    initial_audit = ResumableBuild(warehouse, raw).run().collect()
    write_csv_files(
        Path(raw.event_drops[0]), {"data_2022_dec.csv": [csv_record(DECEMBER)]}
    )
    with stopping(Table, "replace", lambda *args: True):
        assert_rows(ResumableBuild(warehouse, raw).run(), initial_audit)
    ResumableBuild(warehouse, raw).run(retry_rejected=True)
    assert_rows(
        warehouse.events().read(), [*ENRICHED_EVENTS, (*DECEMBER, None, None, None)]
    )


def test_deduplication_and_enrichment_are_idempotent(spark, warehouse):
    catalog = make_df(spark, [LAMP_PRODUCT], PRODUCT_SCHEMA)
    with pytest.raises(MissingTableError):
        maintenance.fuse_catalog(warehouse, catalog)
    assert not warehouse.products().exists()
    warehouse.events().replace(make_df(spark, [OCTOBER, OCTOBER, NOVEMBER]))
    for rows_before in (3, 2):
        maintenance.fuse_catalog(warehouse, catalog)
        assert maintenance.remove_duplicates(warehouse.events()) == (rows_before, 2)
        assert_rows(warehouse.events().read(), ENRICHED_EVENTS)


def test_upsert_is_atomic_and_idempotent(spark, warehouse, caplog):
    replace_dimension(
        warehouse, make_df(spark, [LAMP_PRODUCT, (None, 1, "a", "b")], PRODUCT_SCHEMA)
    )
    assert "1 catalogue rows without a product_id" in caplog.text
    updates = make_df(spark, [(10, None, None, "new")], PRODUCT_SCHEMA)
    with stopping(Table, "_record", lambda *args: True), pytest.raises(InjectedFailure):
        upsert_dimension(warehouse, updates)
    assert_rows(warehouse.products().read(), [LAMP_PRODUCT])
    for outcome in ("updated", "unchanged"):
        assert_rows(
            upsert_dimension(warehouse, updates), [(10, None, None, "new", outcome)]
        )
