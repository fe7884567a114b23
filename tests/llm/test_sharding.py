"""Tests for balanced shard sizes, contiguous slots, and co-location of linked documents within shard capacity."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import read_parquet_rows
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    session_settings,
    get_stage_task_counts,
    values,
)
from tillhouse.llm.queries import document_shards
from tillhouse.llm.sharding import assign_shards
from tillhouse.session import create_report_frame


def run_sharding(spark, sizes, links, num_shards, **options):
    docs = create_report_frame(
        spark,
        [(*row, "stale") for row in enumerate(sizes)],
        "doc_id long, size long, shard string",
    )
    return assign_shards(
        docs, create_report_frame(spark, links, "a long, b long"), num_shards, **options
    )


def get_shard_sizes(sharded_df):
    return [size for _, size in values(sharded_df.groupBy("shard").sum("size"))]


def test_assigns_all_rows_to_balanced_shards_with_contiguous_slots(spark, corpus):
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_parquet_rows(corpus)
    ]
    rows = document_shards(spark, corpus).collect()
    rows_by_shard = defaultdict(list)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(24))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) <= 1.01 * sum(
            row.size for row in rows
        ) / 24 + max(row.size for row in shard_rows)


def test_colocates_linked_groups_and_splits_oversized_group(spark):
    rng = Random(1)
    small_star_links = [(leaf, leaf - leaf % 4) for leaf in range(1000, 1600)]
    edge_case_links = [(None, 5), (2000, 2000), (2001, 99_999), (1001, 1000)]
    sizes = [None, -3, *(rng.randint(1, 200) for _ in range(2998))]
    sharded_df = run_sharding(
        spark,
        sizes,
        [*((leaf, 0) for leaf in range(1000)), *small_star_links, *edge_case_links],
        8,
    )
    shard_by_doc = dict(values(sharded_df, "doc_id", "shard"))
    assert sum(
        shard_by_doc[leaf] != shard_by_doc[hub] for leaf, hub in small_star_links
    ) < 0.1 * len(small_star_links)
    assert Counter(shard_by_doc[leaf] for leaf in range(1000))[shard_by_doc[0]] > 250
    assert get_shard_sizes(sharded_df) == pytest.approx(
        [sum(sizes[2:]) / 8] * 8, rel=0.03
    )


def test_more_passes_reduce_edge_cut_in_community_graph(spark):
    rng = Random(2)
    links = [
        (node, node - node % 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(3)
    ]
    edge_cuts = []
    for passes in (0, 2, 8):
        sharded_df = run_sharding(
            spark, [10] * 800, links, 4, max_passes=passes, tolerance=0.05
        )
        shard_by_doc = dict(values(sharded_df, "doc_id", "shard"))
        edge_cuts.append(sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links))
        assert get_shard_sizes(sharded_df) == pytest.approx([2000] * 4, rel=0.05)
    assert edge_cuts[0] > edge_cuts[1] > edge_cuts[2] < 0.4 * edge_cuts[0]


def test_single_pass_adds_few_shuffle_stages(spark):
    links = [(leaf, 0 if leaf < 100 else leaf - leaf % 4) for leaf in range(200)]
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        without_pass = get_stage_task_counts(
            spark, lambda: run_sharding(spark, [10] * 300, links, 4, max_passes=0)
        )
        with_pass = get_stage_task_counts(
            spark, lambda: run_sharding(spark, [10] * 300, links, 4, max_passes=1)
        )
    assert 0 < with_pass.count(37) - without_pass.count(37) <= 8


def test_assignments_are_unchanged_above_broadcast_and_collect_limits(
    spark, monkeypatch
):
    sizes = [1 + node % 17 for node in range(300)]
    links = [(n, 0 if n < 100 else n - n % 4) for n in range(200)]
    expected = values(run_sharding(spark, sizes, links, 4, max_passes=2))
    monkeypatch.setattr("tillhouse.llm.sharding.MAX_BROADCAST_WISHES", 0)
    monkeypatch.setattr("tillhouse.llm.sharding.MAX_GATHERED_ROUTES", 0)
    assert values(run_sharding(spark, sizes, links, 4, max_passes=2)) == expected


def test_single_shard_contains_all_rows(spark):
    assert values(run_sharding(spark, [0, 5, 5], [(0, 1)], 1), "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
