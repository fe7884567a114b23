"""Check that exact deduplication compares full texts and pre-aggregates hot keys before shuffling."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, read_parquet_rows
from tests.support import assert_same_rows, get_physical_plan, values
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.recipe import read_table


@pytest.mark.parametrize("hot_digests", [1, 4, 1000])
def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch, hot_digests):
    monkeypatch.setattr(exact_dedup, "MAX_HOT_DIGESTS", hot_digests)
    texts = Random(2).choices(
        ["hot", "hot", "hot", "Hot", "hot ", "cold", "lonely", ""], k=120
    )
    docs = create_documents_df(spark, texts).repartition(6)
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            texts.count(text),
            doc_id == max_id_by_text[text],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(find_exact_duplicates(docs, digest=F.length).drop("digest")) == expected
    )
    assert values(
        drop_exact_duplicates(docs, digest=F.length), "text", "doc_id"
    ) == sorted(max_id_by_text.items())


def test_retained_rows_are_unchanged(spark, corpus):
    rows = sorted(
        read_parquet_rows(corpus),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )
    expected = {row["text"] or "": row.values() for row in rows}
    assert_same_rows(
        drop_exact_duplicates(read_table(spark, corpus, "documents")).collect(),
        expected.values(),
    )


def test_partial_aggregation_precedes_every_text_shuffle(spark):
    plan_lines = get_physical_plan(
        drop_exact_duplicates(create_documents_df(spark, ["a", "a", "b"]))
    ).splitlines()
    shuffle_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hash" in line and "text" in line
    ]
    assert len(shuffle_inputs) == 3
    assert all("partial_" in node and "text" in node for node in shuffle_inputs)
