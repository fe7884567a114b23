"""Tests that compare upserts with applying the same writes sequentially to a dictionary."""

from random import Random

import pytest

from tests.support import (
    ID_RANGE_LAYOUT,
    SimulatedCrash,
    stopping_before_commit,
    values,
)
from tillhouse.operators.merge import (
    NullKeyError,
    compact,
    get_latest_per_key,
    find_new_rows,
    upsert,
)
from tillhouse.session import create_report_frame
from tillhouse.storage.warehouse import STAGING

SCHEMA = "id bigint, write_no int, name string, city string"


@pytest.fixture
def accounts(warehouse):
    return warehouse.table(STAGING, "accounts", ID_RANGE_LAYOUT)


@pytest.mark.parametrize("updated", [None, ["city"], []])
def test_upsert_matches_sequential_writes(spark, accounts, updated):
    rng, expected = Random(2), {}
    for batch_start in (0, 100, 200):
        writes = [
            {
                "id": rng.randrange(-5, 45),
                "write_no": write_no,
                "name": rng.choice(["a", "b", None]),
            }
            | {"city": rng.choice(["x", "y", None])}
            for write_no in range(batch_start, batch_start + 40)
        ]
        for write in writes:
            expected_row = expected.setdefault(write["id"], dict(write))
            expected_row.update(
                {
                    column: write[column]
                    for column in (write if updated is None else updated)
                }
            )
        batch = create_report_frame(
            spark, [list(write.values()) for write in reversed(writes)], SCHEMA
        )
        assert upsert(accounts, batch, ["id"], updated, order=["write_no"])
    assert values(accounts.read()) == [
        tuple(expected[key].values()) for key in sorted(expected)
    ]


def test_upsert_supports_composite_key(spark, warehouse):
    target_table = warehouse.table(STAGING, "accounts")
    upsert(
        target_table,
        create_report_frame(spark, [(1, 0, "a", "x"), (1, 0, "b", "x")], SCHEMA),
        ["id", "name"],
    )
    upsert(
        target_table,
        create_report_frame(spark, [(1, 1, "b", "y")], SCHEMA),
        ["id", "name"],
    )
    assert values(target_table.read()) == [(1, 0, "a", "x"), (1, 1, "b", "y")]


def test_upsert_is_atomic_and_does_not_rewrite_existing_files(spark, accounts):
    upsert(
        accounts,
        create_report_frame(spark, [(key, 0, "a", "x") for key in range(48)], SCHEMA),
        ["id"],
    )
    version_before = accounts.version()
    batch = create_report_frame(spark, [(1, 1, "b", "y"), (40, 1, "b", "y")], SCHEMA)

    assert not upsert(accounts, batch.where("false"), ["id"])
    with stopping_before_commit("accounts"), pytest.raises(SimulatedCrash):
        upsert(accounts, batch, ["id"])
    assert accounts.version() == version_before

    upsert(accounts, batch, ["id"])
    assert accounts.version().folders == version_before.folders
    assert values(accounts.read().where("name = 'b'"), "id") == [(1,), (40,)]


def test_upsert_rejects_entire_batch_with_null_key(spark, accounts):
    batch = create_report_frame(
        spark, [(1, 0, "a", "x"), (None, 1, "b", "x"), (None, 2, "c", "x")], SCHEMA
    )
    with pytest.raises(NullKeyError, match="2 of the batch's 3 rows"):
        upsert(accounts, batch, ["id"])
    assert not accounts.exists()


def test_key_cannot_be_overwritten(spark, accounts):
    with pytest.raises(ValueError, match="Can't overwrite"):
        upsert(accounts, create_report_frame(spark, [], SCHEMA), ["id"], ["id"])


def test_latest_per_key_treats_nulls_as_oldest(spark):
    df = create_report_frame(
        spark,
        [
            (1, None, "z", "x"),
            (1, 3, None, "y"),
            (1, 3, "a", "z"),
            (2, None, None, "w"),
        ],
        SCHEMA,
    )
    assert values(
        get_latest_per_key(df, ["id"], ["write_no", "name"]), "id", "city"
    ) == [(1, "z"), (2, "w")]


def test_new_rows_are_deduplicated(spark, accounts):
    accounts.replace(spark.range(31))
    new_df, partitions = find_new_rows(
        accounts, spark.range(29, 33).union(spark.range(32, 34)), "id"
    )
    assert (values(new_df), partitions) == ([(31,), (32,), (33,)], {"1", "2"})


def test_compaction_rewrites_only_fragmented_partitions(spark, accounts):
    accounts.replace(spark.range(15, 17), {"run": "first"})
    for key in range(2):
        accounts.append(spark.range(key, key + 1))
    assert compact(accounts, max_folders=2) == {"0"}
    assert (len(accounts.version().folders_of()), accounts.mark("run")) == (2, "first")
    assert values(accounts.read()) == [(0,), (1,), (15,), (16,)]
