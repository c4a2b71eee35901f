"""Tests for table schemas, partition pruning and recovery from failed writes."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.datasets import event, make_df, month
from tests.faults import InjectedFailure, stopping
from tillhouse.errors import IntegrityError, MissingTableError, TillhouseError
from tillhouse.operators.cleaning import dedup_events
from tillhouse.schemas import (
    ATTRIBUTE_SCHEMA,
    ENRICHED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    PRODUCT_SCHEMA,
)
from tillhouse.settings import Period
from tillhouse.sources import files
from tillhouse.sources.tables import (
    Table,
    scan_table,
    period_partition_filter,
    month_partition_filter,
)

ROWS = [
    event("2022-10-31 23:59:59"),
    event("2022-11-01"),
    event("2022-12-15"),
    event(None),
]


@pytest.fixture
def events(spark, warehouse):
    table = warehouse.events()
    table.replace(make_df(spark, ROWS))
    return table


def list_table_folders(warehouse):
    root = Path(warehouse.folder)
    return [
        path.name
        for path in (*root.glob("[!_]*"), *root.glob("_tables/*"))
        if path.is_dir()
    ]


def test_missing_table_raises_clear_error(spark, warehouse):
    with pytest.raises(MissingTableError, match="'events' does not exist"):
        warehouse.events().read()
    with pytest.raises(MissingTableError, match="no table at"):
        scan_table(spark, warehouse.path("events"), EVENT_SCHEMA)


def test_new_table_is_empty_with_declared_schema(warehouse):
    warehouse.products().create(PRODUCT_SCHEMA)
    assert warehouse.products().read().schema == PRODUCT_SCHEMA
    assert warehouse.products().row_count() == 0


def test_create_is_noop_on_existing_table_and_append_keeps_duplicates(spark, events):
    events.create(PRODUCT_SCHEMA)
    events.append(make_df(spark, ROWS).select(sorted(EVENT_SCHEMA.names)))
    assert_rows(events.read(), 2 * ROWS)


def test_added_columns_default_to_null_and_persist_after_reload(spark, events):
    events.add_columns(ATTRIBUTE_SCHEMA)
    events.add_columns(ATTRIBUTE_SCHEMA)
    assert_rows(events.read(), [(*row, None, None, None) for row in ROWS])
    events.reload(make_df(spark, [event()]))
    assert events.read().schema == ENRICHED_EVENT_SCHEMA
    assert_rows(events.read(), [(*event(), None, None, None)])


def test_append_rejects_unknown_columns(spark, events):
    with pytest.raises(IntegrityError, match="colour"):
        events.append(make_df(spark, ROWS).withColumn("colour", F.lit("red")))


def test_partition_filters_prune_other_months(events):
    for part_file in Path(events.path).glob("*=2022-12-01/*.parquet"):
        part_file.write_text("damaged on purpose for this test")
    assert_rows(
        events.read(month_partition_filter([month(2022, 11), None])), [ROWS[1], ROWS[3]]
    )
    assert_rows(
        events.read(period_partition_filter(Period(end=datetime(2022, 11, 1)))),
        ROWS[:2],
    )


def test_failed_write_or_validation_preserves_existing_rows(spark, warehouse, events):
    def fail_validation(df):
        raise IntegrityError("refused")

    with pytest.raises(IntegrityError):
        events.reload(make_df(spark, [event()]), check=fail_validation)
    with pytest.raises(Exception, match="lost executor"):
        events.rewrite(lambda df: df.filter(F.raise_error("lost executor").isNull()))
    assert_rows(events.read(), ROWS)
    assert list_table_folders(warehouse) == ["events"]


def test_rewrite_writes_once_and_cleans_up_staging(spark, warehouse, events):
    writes = []
    events.append(make_df(spark, ROWS))
    with stopping(Table, "_overwrite", lambda *args: writes.append(args)):
        events.rewrite(dedup_events)
    assert len(writes) == 1
    assert_rows(spark.read.parquet(events.path).select(EVENT_SCHEMA.names), ROWS)
    assert list_table_folders(warehouse) == ["events"]


def test_data_from_previous_application_is_retained_in_staging_until_next_rewrite(
    spark, warehouse
):
    with patch.object(SparkContext, "applicationId", "an earlier one"):
        warehouse.events().replace(make_df(spark, 2 * ROWS))
    warehouse.events().rewrite(dedup_events)
    assert_rows(warehouse.events().read(), ROWS)
    assert list_table_folders(warehouse) == ["events", "events.staging"]
    warehouse.events().rewrite(dedup_events)
    assert list_table_folders(warehouse) == ["events"]


@pytest.mark.parametrize("target", [".parked", "/events", ".staging"])
def test_failure_during_directory_swap_loses_no_data(spark, warehouse, events, target):
    events.append(make_df(spark, ROWS))
    with stopping(
        files, "rename", lambda *args: args[-1].endswith(target)
    ), pytest.raises(InjectedFailure):
        events.rewrite(dedup_events)
    assert_rows(warehouse.events().read(), ROWS)
    warehouse.events().rewrite(dedup_events)
    assert_rows(spark.read.parquet(events.path).select(EVENT_SCHEMA.names), ROWS)
    assert list_table_folders(warehouse) == ["events"]


def test_failure_during_in_place_overwrite_loses_no_data(spark, warehouse, events):
    def corrupt_existing_file(table, folder, *args):
        if folder == table.path:
            next(Path(folder).rglob("*.parquet")).write_text("cut short for this test")
        return folder == table.path

    events.append(make_df(spark, ROWS))
    with stopping(Table, "_overwrite", corrupt_existing_file), pytest.raises(
        InjectedFailure
    ):
        events.rewrite(dedup_events, in_place=True)
    assert_rows(warehouse.events().read(), ROWS)
    warehouse.events().rewrite(dedup_events)
    assert_rows(spark.read.parquet(events.path).select(EVENT_SCHEMA.names), ROWS)
    assert list_table_folders(warehouse) == ["events"]


def test_failure_during_metadata_swap_loses_no_data(spark, warehouse, events):
    def delete_old_metadata(spark, source, target):
        if target.endswith(".json"):
            Path(target).unlink()
        return target.endswith(".json")

    with stopping(files, "_rename_over", delete_old_metadata), pytest.raises(
        InjectedFailure
    ):
        events.rewrite(dedup_events)
    warehouse.events().create(EVENT_SCHEMA)
    warehouse.events().append(make_df(spark, [event()]))
    assert_rows(warehouse.events().read(), [*ROWS, event()])


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, events):
    part_file = next(Path(events.path).rglob("*.parquet"))
    committed_task_dir = Path(
        events.path, "_temporary/0/task_1_0001_m_000000", part_file.parent.name
    )
    committed_task_dir.mkdir(parents=True)
    shutil.copy(part_file, committed_task_dir / "part-of-the-killed-job.parquet")
    events.append(make_df(spark, [event()]))
    assert_rows(events.read(), [*ROWS, event()])


def test_failed_initial_write_can_be_retried(spark, warehouse):
    with stopping(Table, "_record", lambda *args: True), pytest.raises(InjectedFailure):
        warehouse.events().replace(make_df(spark, ROWS))
    assert not warehouse.events().exists()
    warehouse.events().replace(make_df(spark, ROWS))
    assert_rows(warehouse.events().read(), ROWS)


def test_rejects_non_table_directory_and_invalid_table_name(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("events"))
    with pytest.raises(TillhouseError, match="will not write over"):
        warehouse.events().replace(make_df(spark, ROWS))
    assert spark.read.parquet(warehouse.path("events")).count() == 3
    with pytest.raises(TillhouseError, match="not a table name"):
        warehouse.table("../elsewhere")


def test_tables_can_be_queried_by_name(spark, warehouse, events):
    warehouse.create_views()
    assert_rows(spark.sql("SELECT * FROM events"), ROWS)
