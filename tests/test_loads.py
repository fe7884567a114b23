"""Tests for raw-layer loads with retries, interruptions and late-arriving rows."""

import pytest

from tests.support import make_timestamp, values
from tillhouse.functions.times import TimeWindow
from tillhouse.sources.readers import ParquetFolder, RawLayer


def events(*id_day_pairs):
    return [
        {
            "id": event_id,
            "created_at": None if days is None else make_timestamp(days=days),
        }
        for event_id, days in id_day_pairs
    ]


def read_raw_ids(warehouse, table_name="web_events"):
    return [row_id for (row_id,) in values(RawLayer(warehouse).read(table_name), "id")]


@pytest.mark.parametrize(
    "bounds", [("2025-01-15", "2025-01-16"), ("2001-01-01", "2001-01-02")]
)
def test_read_window_by_key_range_returns_all_rows_in_window(spark, odd_folder, bounds):
    source = ParquetFolder(spark, odd_folder)
    window = TimeWindow.parse(*bounds)
    expected = values(source.read("web_events").where(window.holds("created_at")))
    assert values(source.read_window("web_events", window)) == expected


def test_timestamps_are_read_as_utc_and_missing_columns_as_null(spark, tmp_path):
    input_df = spark.sql(
        "SELECT 1 AS ID, timestamp '2025-01-01 00:00:00Z' AS created_at"
    )
    input_df.write.parquet(f"{tmp_path}/shop_users.parquet")
    users = ParquetFolder(spark, str(tmp_path)).read("shop_users")
    assert values(users, "id", "created_at", "city") == [(1, make_timestamp(), None)]
