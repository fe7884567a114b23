"""End-to-end tests that run the CLI commands in typical workflow order."""

import shlex

import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    fetch_sql_rows,
    values,
)
from tillhouse.analytics.queries import approx_active_users, monthly_sales_growth
from tillhouse.cli import main
from tillhouse.plans.queries import (
    ADDRESS_COLUMNS,
    order_lifecycle_incremental,
    user_address_upsert,
)
from tillhouse.storage.warehouse import MARTS, RAW, SNAPSHOTS, STAGING


@pytest.fixture
def run(warehouse):
    return lambda command: main([*shlex.split(command), "--warehouse", warehouse.root])


def test_end_to_end_from_initial_load_to_report(
    spark, run, warehouse, odd_folder, tmp_path, capsys
):
    assert run(f"load --source {odd_folder} --create-layer") == 0
    assert run(f"load --source {odd_folder} --table products --mode WRITE_EMPTY") == 1
    assert (
        run(f"load-window --source {odd_folder} --start 2025-12-30 --end 2025-12-31")
        == 0
    )
    assert (
        run(
            f"load-updates --source {odd_folder} --table shop_orders --after 2025-12-30"
        )
        == 0
    )
    assert (
        run(
            f"backfill --source {odd_folder} --table web_events --start 2025-01-01 --end 2025-02-01"
        )
        == 0
    )
    assert run("daily --run-time 2026-01-01") == 0
    assert run("weekly --run-time 2026-01-04") == 0
    assert (
        run("refresh fact_orders daily_kpis --full-refresh --run-time 2026-01-05") == 0
    )
    assert len(warehouse.table_names(MARTS)) == 9

    capsys.readouterr()
    assert run("check --run-time 2026-01-05") == 1
    assert "revenue_consistency: passed" in capsys.readouterr().out
    assert run("unused") == 0
    assert "marts/fact_orders/data/" in capsys.readouterr().out

    statement = "SELECT order_id FROM cli_marts.fact_orders JOIN cli_staging.stg_orders USING (order_id)"
    assert run(f"sql '{statement}' --prefix cli_ --output {tmp_path}/orders") == 0
    assert spark.read.parquet(f"{tmp_path}/orders").count() == 60
    assert (
        main(
            [
                "query",
                "monthly_sales_growth",
                "--data",
                warehouse.root,
                "--output",
                f"{tmp_path}/growth",
            ]
        )
        == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/growth"), monthly_sales_growth, odd_folder
    )


def test_partial_build_snapshots_and_streaming(run, warehouse, odd_folder, capsys):
    assert (
        run(f"build --source {odd_folder} --run-time 2026-01-01 --stop-after raw") == 0
    )
    assert run(f"replay snapshot_products --data {odd_folder}") == 0
    assert (
        run(f"snapshot snapshot_products --source {odd_folder} --run-time 2026-01-02")
        == 0
    )
    assert (
        warehouse.table(SNAPSHOTS, "snapshot_products")
        .read()
        .where("valid_to IS NULL")
        .count()
        == 8
    )

    assert run(f"stream current_orders {odd_folder}/order_changes.parquet --seed") == 0
    streamed_rows = warehouse.table(STAGING, "current_orders").read().collect()
    assert_same_rows(
        streamed_rows,
        fetch_sql_rows("SELECT * EXCLUDE (batch_no) FROM $latest_orders", odd_folder),
    )
    assert run("publish --prefix partial_") == 0
    assert "`partial_staging`.`current_orders`" in capsys.readouterr().out


def test_build_reruns_with_no_resume_and_fails_on_data_test_failures(
    run, warehouse, odd_folder
):
    build_command = (
        f"build --source {odd_folder} --run-time 2026-01-01 --prefix redone_"
    )
    assert run(f"{build_command} --stop-after raw") == 0
    assert run(f"{build_command} --no-resume") == 1
    assert warehouse.table(RAW, "products").version().number == 2


def test_upsert_overwrites_selected_columns(run, warehouse, odd_folder):
    options = f"--key id --order extracted_at --overwrite {' '.join(ADDRESS_COLUMNS)}"
    assert (
        run(f"upsert accounts --batch {odd_folder}/user_extracts.parquet {options}")
        == 0
    )
    accounts_df = warehouse.table(STAGING, "accounts").read().drop("extracted_at")
    assert_matches_reference_sql(accounts_df, user_address_upsert, odd_folder)


def test_csv_commands(run, tmp_path, capsys):
    # Synthetic export with one intentionally corrupt record.
    (tmp_path / "users.csv").write_text("id,years\n1,30\nnone,31\n")
    common_args = f"--exports {tmp_path} --run-time 2026-01-01"
    assert run(f"bootstrap {common_args}") == 1
    assert run(f"quarantine {common_args}") == 0
    assert run(f"stage-csv {common_args} --table shop_users --rename years age") == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert "shop_users: failed, 0 of 2 records loaded" in output_lines
    assert output_lines[-2:] == ["1 records quarantined", "shop_users: 1 rows staged"]
