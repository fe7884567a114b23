"""Tests that table writes are atomic and rewrite only the affected partitions."""

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from tests.support import (
    ID_RANGE_LAYOUT,
    SimulatedCrash,
    make_timestamp,
    stopping_before_commit,
    table,
    values,
)
from tillhouse.functions.times import TimeWindow
from tillhouse.session import (
    run_concurrently,
    create_report_frame,
    create_scratch_folder,
    get_shared_folder,
)
from tillhouse.storage.catalog import publish_layer
from tillhouse.storage.files import Files
from tillhouse.storage.layouts import PERIOD_DATE_FORMATS, partition_by_period
from tillhouse.storage.warehouse import MARTS, RAW, Warehouse


def ids(df):
    return [row_id for (row_id,) in values(df, "id")]


@pytest.fixture
def numbers(spark, warehouse):
    stored_table = warehouse.table(MARTS, "numbers", ID_RANGE_LAYOUT)
    stored_table.replace(spark.range(40), {"run": "first"})
    return stored_table


def test_table_can_be_overwritten_from_its_own_snapshot(numbers):
    snapshot_df = numbers.read()
    numbers.replace(snapshot_df.where("id < 3"))
    assert ids(numbers.read()) == [0, 1, 2]
    assert snapshot_df.count() == 40


def test_uncommitted_write_leaves_rows_and_metadata_unchanged(spark, numbers):
    with stopping_before_commit("numbers"), pytest.raises(SimulatedCrash):
        numbers.replace(spark.range(2), {"run": "second"})
    assert (numbers.read().count(), numbers.mark("run")) == (40, "first")
    assert len(numbers.unused_folders()) == 1


def test_task_failure_leaves_table_unchanged(spark, numbers):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        numbers.append(spark.range(10).selectExpr("1 div (id - 7) AS id"))
    assert numbers.read().count() == 40


def test_untouched_partitions_keep_their_files(spark, numbers):
    folders_before = numbers.version().folders
    numbers.replace_partitions(["1"], spark.range(16, 18))
    folders_after = numbers.version().folders
    assert [
        partition
        for partition in folders_before
        if folders_before[partition] != folders_after[partition]
    ] == ["1"]
    assert ids(numbers.read()) == [*range(18), *range(32, 40)]
    assert numbers.unused_folders() == [f"{numbers.path}/{folders_before['1'][0]}"]


@pytest.mark.parametrize(
    ("share", "most", "left"), [(100, 64, 5), (100, 2, 2), (0, 64, 1)]
)
def test_upsert_results_are_independent_of_compaction_thresholds(
    spark, warehouse, monkeypatch, share, most, left
):
    monkeypatch.setattr("tillhouse.storage.table.MAX_AMENDED_SHARE", share)
    monkeypatch.setattr("tillhouse.storage.table.MAX_AMENDMENTS", most)
    stored_table, rng, expected = (
        warehouse.table(MARTS, "lists", ID_RANGE_LAYOUT),
        Random(11),
        [],
    )
    for run in range(6):
        rows = [(rng.randrange(32), rng.randrange(12)) for _ in range(8)]
        replaced_keys = {run, run + 1, *(owner for _, owner in rows)}
        expected = [row for row in expected if row[1] not in replaced_keys] + rows
        deleted_keys_df = spark.range(run, run + 2).toDF("owner")
        stored_table.amend(
            create_report_frame(spark, rows, "id bigint, owner bigint"),
            ["owner"],
            deleted_keys_df,
            {f"run {run}": "done"},
        )
    assert values(stored_table.read()) == sorted(expected)
    owners_df = spark.range(9).toDF("owner")
    assert values(stored_table.read(["1"], owners_df)) == sorted(
        row for row in expected if row[0] >= 16 and row[1] < 9
    )
    assert (
        len(stored_table.version().amendments),
        len(stored_table.version().marks),
    ) == (left, 6)


def test_upsert_keeps_row_with_null_key(spark, numbers):
    numbers.amend(create_report_frame(spark, [[None]], "id bigint"), ["id"])
    assert ids(numbers.read()) == [*range(40), None]


def test_upserted_table_rejects_operations_that_bypass_merge_key(spark, numbers):
    numbers.amend(spark.range(1), ["id"])
    assert not numbers.unused_folders()
    with pytest.raises(ValueError, match="kept by"):
        numbers.append(spark.range(1))
    with pytest.raises(ValueError, match="kept by"):
        numbers.read(keys=spark.range(1).toDF("owner"))


def test_append_uses_existing_table_layout(spark, warehouse, numbers):
    warehouse.table(MARTS, "numbers").append(spark.range(100, 101))
    assert ids(numbers.read(["6"])) == [100]


def test_append_rejects_schema_mismatch(spark, numbers):
    with pytest.raises(ValueError, match="don't fit"):
        numbers.append(spark.range(1).selectExpr("string(id) AS id"))


def test_missing_table_raises_but_empty_table_is_readable(warehouse):
    stored_table = warehouse.table(MARTS, "nothing")
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.create("id bigint, state struct<price: double>")
    assert stored_table.read().dtypes == [
        ("id", "bigint"),
        ("state", "struct<price:double>"),
    ]
    assert stored_table.read().isEmpty()


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("year", {"2025"}),
        ("month", {"2025-01", "2025-02"}),
        ("day", {"2025-01-31", "2025-02-28"}),
    ],
)
def test_time_window_selects_only_overlapping_partitions(
    spark, tmp_path, period, expected
):
    log_table = Warehouse(spark, str(tmp_path), period).dated_table(
        RAW, "log", "created_at"
    )
    timestamps = [None, *(make_timestamp(days=days) for days in (-1, 29, 30, 58, 59))]
    log_table.replace(
        table(
            spark, "web_events", [{"created_at": timestamp} for timestamp in timestamps]
        )
    )
    assert (
        log_table.partitions_in(TimeWindow.parse("2025-01-31", "2025-03-01"))
        == expected
    )


def test_all_partition_periods_cluster_by_same_column():
    assert {
        partition_by_period("created_at", period).cluster_by
        for period in PERIOD_DATE_FORMATS
    } == {"created_at"}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = Files(spark, str(tmp_path))
    path = str(tmp_path / "a, b.json")
    fs.create_text(path, "first é")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "first é"
    assert fs.names(str(tmp_path))[0] == "a, b.json"


def test_published_views_match_current_table_version(spark, warehouse, numbers):
    numbers.replace_partitions(["0"], spark.range(2))
    numbers.amend(spark.range(38, 42), ["id"], removed_keys=spark.range(20, 22))
    numbers.amend(spark.range(21, 22), ["id"], removed_keys=spark.range(41, 42))
    warehouse.table(MARTS, "nothing").create("id bigint")
    publish_layer(warehouse, MARTS, prefix="storage_")
    assert values(spark.table("storage_marts.numbers")) == values(numbers.read())
    assert spark.table("storage_marts.nothing").isEmpty()


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_never_falls_back_to_a_local_folder():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda number: results.append(1 / number), range(20))
    assert len(results) == 19
