"""Check scaled sketches against exact shingle sets."""

import base64
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import shingle_set
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, get_physical_plan, values
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    compute_sketch,
)
from tillhouse.llm.recipe import read_table
from tillhouse.session import create_report_frame


def compare_texts(spark, left, right, *columns):
    return (
        create_report_frame(spark, [(left, right)], "left string, right string")
        .select(*columns)
        .first()
    )


def test_unscaled_sketch_keeps_all_shingles(spark, corpus):
    sketches_df = fingerprint_documents(read_table(spark, corpus, "documents"), scale=1)
    expected = [
        (row["doc_id"], len(shingle_set(row["text"], 5)))
        for row in read_parquet_rows(corpus)
    ]
    assert_same_rows(sketches_df.select("doc_id", F.size("sketch")).collect(), expected)
    assert "Exchange" not in get_physical_plan(sketches_df)


def test_estimates_containment_and_jaccard_of_passage_in_long_text(spark):
    rng = Random(5)
    passage = random_text(rng, 2000)
    long_text = f"{random_text(rng, 100_000)} {replace_random_words(rng, passage, 150)}"
    passage_shingles = shingle_set(passage, 5)
    text_shingles = shingle_set(long_text, 5)
    left = compute_sketch("left")
    right = compute_sketch("right")
    containment, jaccard = compare_texts(
        spark,
        passage,
        long_text,
        estimate_containment(left, right),
        estimate_jaccard(left, right),
    )
    assert containment == pytest.approx(
        len(passage_shingles & text_shingles) / len(passage_shingles), abs=0.08
    )
    assert jaccard == pytest.approx(
        len(passage_shingles & text_shingles) / len(passage_shingles | text_shingles),
        abs=0.004,
    )


def test_sketch_merge_and_downsampling_are_exact(spark):
    rng = Random(6)
    concat_sketch = compute_sketch(F.concat_ws(" ", "left", "right"), shingle_words=1)
    merged_sketch = fingerprints.merge_sketches(
        compute_sketch("left", shingle_words=1),
        compute_sketch("right", shingle_words=1),
    )
    downsample_matches = fingerprints.downsample_sketch(
        compute_sketch("left", scale=2), 16
    ) == compute_sketch("left", scale=16)
    assert all(
        compare_texts(
            spark,
            random_text(rng, 900),
            random_text(rng, 500),
            merged_sketch == concat_sketch,
            downsample_matches,
        )
    )


def test_empty_sketches_have_jaccard_one_and_null_containment(spark):
    left = compute_sketch("left")
    right = compute_sketch("right")
    columns = (
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        fingerprints.sketch_to_base64(left),
    )
    assert compare_texts(spark, None, " ", *columns) == (1.0, None, "")


def test_base64_encodes_sketch_hashes(spark):
    hashes, encoded = compare_texts(
        spark,
        random_text(Random(7), 300),
        None,
        compute_sketch("left"),
        fingerprints.sketch_to_base64(compute_sketch("left")),
    )
    assert base64.b64decode(encoded) == b"".join(value.to_bytes(8) for value in hashes)


def test_containment_in_merged_collection(spark):
    rng = Random(8)
    first, second, unseen = (random_text(rng, 1500) for _ in range(3))
    collection = fingerprints.build_collection_sketch(
        fingerprint_documents(create_documents_df(spark, [first, second]))
    )
    probes_df = fingerprint_documents(
        create_documents_df(spark, [second, f"{first} {unseen}", unseen, None])
    )
    containments = [
        containment
        for _, containment in values(
            fingerprints.estimate_collection_containment(probes_df, collection)
        )
    ]
    assert containments == [1.0, pytest.approx(0.5, abs=0.08), 0.0, None]
