"""Check near-duplicate clusters against a brute-force all-pairs comparison."""

from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import find_components, shingle_set
from tests.llm.corpus import create_documents_df, replace_random_words, random_text
from tests.support import NO_BROADCAST_CONF, get_physical_plan, session_settings, values
from tillhouse.llm import frames, near_dedup
from tillhouse.llm.lsh_forest import (
    ForestConfig,
    find_candidate_pairs,
    compute_signatures,
)
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.prefix_join import pairs_across_groups, build_prefix_index
from tillhouse.llm.similarity import JaccardSimilarity


@pytest.fixture(scope="module")
def texts():
    """Return a cluster near the threshold, pairs above and below it, a long chain, and texts with a shared passage."""
    rng = Random(3)
    template = random_text(rng, 120)
    passage = random_text(rng, 90)
    chain = [random_text(rng, 150)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 3))
    pairs = [
        text
        for num_edits in range(9)
        for original in [random_text(rng, 100)]
        for text in (original, replace_random_words(rng, original, num_edits))
    ]
    cluster = [
        replace_random_words(rng, template, rng.randint(1, 5)) for _ in range(250)
    ]
    all_texts = [
        *chain,
        *pairs,
        *cluster,
        *cluster[:20],
        *(f"{passage} {random_text(rng, 5 + size)}" for size in range(60)),
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(), JaccardSimilarity(3, 85)],
    ids=["five words", "three words"],
)
def test_components_match_brute_force(spark, texts, similarity):
    expected = find_components(
        dict(enumerate(texts)), similarity.shingle_words, similarity.percent
    )
    assert (
        dict(
            values(
                find_near_duplicates(create_documents_df(spark, texts), similarity),
                "doc_id",
                "component_id",
            )
        )
        == expected
    )


def test_candidate_expansion_recovers_edges_missed_by_lsh_forest(spark, monkeypatch):
    rng = Random(5)
    template = random_text(rng, 150)
    cluster = [
        replace_random_words(rng, template, rng.randint(1, 5)) for _ in range(400)
    ] + [template[:-90]]
    monkeypatch.setattr(
        near_dedup, "pairs_across_groups", partial(pairs_across_groups, block=8)
    )
    components_df = find_near_duplicates(
        create_documents_df(spark, cluster),
        JaccardSimilarity(3, 85),
        ForestConfig(trees=1, min_depth=0),
    )
    assert dict(values(components_df, "doc_id", "component_id")) == find_components(
        dict(enumerate(cluster)), 3, 85
    )


def test_result_is_unchanged_when_ids_exceed_broadcast_limit(spark, texts, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, NO_BROADCAST_CONF):
        deduped_df = near_dedup.drop_near_duplicates(create_documents_df(spark, texts))
        assert "Broadcast" not in get_physical_plan(deduped_df)
        assert {row.doc_id for row in deduped_df.collect()} == set(
            find_components(dict(enumerate(texts)), 5, 80).values()
        )


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [[f"{letter}{i}" for i in range(102)] for letter in "ab"]
    texts = [
        " ".join(words[:length])
        for words, lengths in zip(word_lists, [(102, 87), (102, 86)])
        for length in lengths
    ]
    components_df = find_near_duplicates(
        create_documents_df(spark, texts), JaccardSimilarity(3, 85)
    )
    assert values(components_df) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_dense_cluster_is_flagged_and_has_bounded_candidates_per_document(spark):
    rng, forest = Random(4), ForestConfig(trees=4)
    template = random_text(rng, 400)
    cluster_df = create_documents_df(
        spark, (replace_random_words(rng, template, 1) for _ in range(500))
    )
    candidates_df = find_candidate_pairs(
        compute_signatures(cluster_df, 3, forest), forest
    )
    assert candidates_df.where("b IS NULL").count() == 500
    assert 499 <= candidates_df.dropna().count() <= 500 * forest.trees * 2


def test_lsh_forest_alone_finds_pairs_at_threshold(spark):
    word_lists = [[f"{pair_id}-{i}" for i in range(102)] for pair_id in range(500)]
    docs = create_documents_df(
        spark,
        (" ".join(words[:length]) for words in word_lists for length in (102, 87)),
    )
    forest = ForestConfig.for_similarity(0.85)
    candidates_df = find_candidate_pairs(
        compute_signatures(docs, 3, forest), forest
    ).dropna()
    assert values(candidates_df) == [
        (doc_id, doc_id + 1) for doc_id in range(0, 1000, 2)
    ]


@pytest.mark.parametrize("block", [40, 1024])
def test_prefix_join_finds_all_similar_cross_group_pairs_and_none_within_groups(
    spark, texts, block
):
    similarity = JaccardSimilarity(3, 85)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    docs = create_documents_df(spark, texts).withColumns(
        {"outline": similarity.outline("text"), "group": F.col("doc_id") % 3}
    )
    prefix_index = build_prefix_index(docs, similarity)
    assert pairs_across_groups(prefix_index, docs, similarity, 1, block)[1] == (
        block > len(texts)
    )
    pairs_df, is_complete = pairs_across_groups(
        prefix_index, docs, similarity, len(texts), block
    )
    candidate_pairs = set(values(pairs_df))
    cross_group_pairs = {
        (a, b) for b in range(len(shingle_sets)) for a in range(b) if (b - a) % 3
    }
    similar_pairs = {
        (a, b)
        for a, b in cross_group_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert is_complete and similar_pairs <= candidate_pairs <= cross_group_pairs
    assert len(candidate_pairs) < 2 * len(similar_pairs)
