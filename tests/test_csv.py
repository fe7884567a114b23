"""Tests for ingesting CSV exports from files on disk. All records, including the corrupt ones, are synthetic."""

import csv
import gzip
from random import Random

import pytest

from tests.support import (
    make_timestamp,
    session_settings,
    stopping_before_commit,
    values,
)
from tillhouse.plans.csv_loads import (
    BootstrapError,
    bootstrap,
    quarantine_rejects,
    stage_csv,
    get_staged_csv_table,
)
from tillhouse.sources.csv_files import CsvExports, numbered, parse_records
from tillhouse.sources.readers import RawLayer
from tillhouse.sources.registry import USERS

RUN_TIME = make_timestamp(days=100)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    return export_dir


def test_special_characters_round_trip_across_column_orders_and_quoting_modes(
    spark, exports
):
    rng = Random(9)
    columns = ["id", "city", "postal_code", "latitude", "created_at"]
    rows = []
    for file_index, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with (exports / f"users-{file_index}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(
                file, rng.sample([*columns, "a note, unknown"], 6), quoting=quoting
            )
            writer.writeheader()
            for _ in range(150):
                texts = [
                    "".join(rng.choices("0 ,\"\\'#é漢\t", k=rng.randrange(6))) or None
                    for _ in range(2)
                ]
                rows.append(
                    (
                        len(rows),
                        *texts,
                        rng.uniform(-90, 90),
                        make_timestamp(seconds=rng.uniform(0, 1e7)),
                    )
                )
                writer.writerow(dict(zip(columns, rows[-1], strict=True)))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = numbered(CsvExports(spark, str(exports)).records())
        parsed = parse_records(records, USERS, RUN_TIME).orderBy("record_id").collect()
    assert [
        tuple(record.row[column] for column in columns) for record in parsed
    ] == rows
    assert all(
        record.fault is None and record.row.updated_at == record.row.created_at
        for record in parsed
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_very_long_quoted_field_is_not_truncated(spark, exports, multi_line):
    (exports / "users.csv").write_text('id,city\n1,"' + 'a"",' * 100_000 + '"\n')
    records = CsvExports(spark, str(exports), multi_line=multi_line).records()
    assert parse_records(records, USERS, RUN_TIME).first().row.city == 'a",' * 100_000


def test_bootstrap_continues_after_missing_and_failed_tables(warehouse, exports):
    (exports / "products.csv").write_text("name,id\ncoat,1\n\n,2\n")
    (exports / "users.csv").write_text("id,age\n1,old\n2,30\n")
    (exports / "orders.csv").write_text("order_id\n1\n1\n")
    (exports / "notes.csv").write_text("id\n1\n")
    (exports / "events.csv").mkdir()
    for part in range(2):
        (exports / "events.csv" / f"part-{part}.csv").write_text(f"id\n{part}\n")

    report = bootstrap(CsvExports(warehouse.spark, str(exports)), warehouse, RUN_TIME)
    assert [
        (result.status, result.records_read, result.bad_records, result.rows_loaded)
        for result in report.tables
    ] == [
        ("skipped", 0, 0, 0),
        ("loaded", 2, 0, 2),
        ("failed", 2, 1, 0),
        ("failed", 2, 0, 0),
        ("skipped", 0, 0, 0),
        ("skipped", 0, 0, 0),
        ("loaded", 2, 0, 2),
    ]
    products_df = RawLayer(warehouse).read("products")
    assert values(products_df, "id", "name", "updated_at") == [
        (1, "coat", RUN_TIME),
        (2, None, RUN_TIME),
    ]
    with pytest.raises(BootstrapError, match="shop_users.*shop_orders"):
        report.raise_on_failure()


def test_bootstrap_reports_write_failure(warehouse, exports):
    for name in ("products", "users"):
        (exports / f"{name}.csv").write_text("id\n1\n")
    with stopping_before_commit("products"):
        report = bootstrap(
            CsvExports(warehouse.spark, str(exports)), warehouse, RUN_TIME
        )
    assert list(report.errors) == ["products"]
    assert RawLayer(warehouse).read("shop_users").count() == 1


def test_empty_export_directory_has_no_records(spark, exports):
    assert CsvExports(spark, str(exports)).records().isEmpty()


def test_staging_appends_rows_and_applies_column_renames(spark, warehouse, exports):
    (exports / "orders.csv").write_text(
        "Order's no,num_of_item\n1,2\n2,many\n,3\n4,5,6\n"
    )
    records = CsvExports(spark, str(exports)).records()
    renames = {"Order's no": "order_id"}
    assert [
        stage_csv(records, warehouse, "shop_orders", RUN_TIME, renames)
        for _ in range(2)
    ] == [2, 2]
    staged_df = get_staged_csv_table(warehouse, "shop_orders").read()
    assert values(staged_df, "order_id", "num_of_item") == [
        (1, 2),
        (1, 2),
        (2, None),
        (2, None),
    ]


def test_quarantine_stores_raw_line_and_first_rejection_reason(
    spark, warehouse, exports
):
    (exports / "users.csv").write_text(
        'latitude,age,id\nx,y,1\n,,1\n,,+1\n,,\n,,2,\n,"3"0,3\n'
    )
    rejects_df = quarantine_rejects(
        numbered(CsvExports(spark, str(exports)).records()), warehouse, RUN_TIME
    ).read()
    assert values(rejects_df, "record_id", "record_line", "reason", "column_name") == [
        (1, "x,y,1", "bad_value", "age"),
        (3, ",,+1", "repeated_key", None),
        (4, ",,", "null_key", None),
        (5, ",,2,", "malformed", None),
        (6, ',"3"0,3', "malformed", None),
    ]


def test_discovers_prefixed_gzipped_and_glob_matched_exports(spark, exports, caplog):
    (exports / "myshop.distribution_centers.csv").write_text("id\n1\n")
    (exports / "users.csv.gz").write_bytes(gzip.compress(b"id\n2\n"))
    (exports / "catalog_1.txt").write_text("id\n3\n")
    (exports / "notes.csv").write_text("id\n4\n")
    records = CsvExports(spark, str(exports), {"products": "catalog_*"}).records()
    expected = [("distribution_centers", "1"), ("products", "3"), ("shop_users", "2")]
    assert values(records, "table_name", "record_line") == expected
    assert "notes.csv" in caplog.text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_parse_in_multi_line_mode_and_log_dropped_records_otherwise(
    spark, warehouse, exports, caplog, line_end
):
    lines = ["id,city", '1,"Upper\n""Town"", East"', "", "2,Lower", ""]
    (exports / "users.csv").write_text(
        line_end.join(lines), encoding="utf-8-sig", newline=""
    )
    assert bootstrap(
        CsvExports(spark, str(exports), multi_line=True), warehouse, RUN_TIME
    ).passed
    assert values(RawLayer(warehouse).read("shop_users"), "id", "city") == [
        (1, 'Upper\n"Town", East'),
        (2, "Lower"),
    ]
    assert (
        stage_csv(
            CsvExports(spark, str(exports)).records(), warehouse, "shop_users", RUN_TIME
        )
        == 1
    )
    assert "Left out 2 records" in caplog.text


def test_missing_or_empty_directory_leaves_raw_layer_unchanged(
    spark, warehouse, exports
):
    (exports / "orders.csv").write_text("order_id\n1\n")
    bootstrap(CsvExports(spark, str(exports)), warehouse, RUN_TIME)
    with pytest.raises(FileNotFoundError):
        bootstrap(CsvExports(spark, f"{exports}-mistyped"), warehouse, RUN_TIME)
    (exports / "nothing").mkdir()
    with pytest.raises(BootstrapError, match="no records"):
        bootstrap(CsvExports(spark, str(exports / "nothing")), warehouse, RUN_TIME)
    assert RawLayer(warehouse).read("shop_orders").count() == 1
