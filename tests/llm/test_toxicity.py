"""Tests for the toxicity classifier, evaluated on held-out rows. The insults and target groups are fictional."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, random_text, read_parquet_rows
from tests.support import assert_same_rows, sample_data_dir, values
from tillhouse.llm import recipe
from tillhouse.llm.factorization_machine import FactorizationMachine
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.words import RaggedArray, sizes_to_offsets
from tillhouse.session import create_report_frame

FEATURE_SETS = RaggedArray(np.array([0, 2, 3, 1, 1, 2]), sizes_to_offsets([3, 0, 1, 2]))


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(-0.3, rng.normal(size=4), rng.normal(size=(4, 3)))


def test_probabilities_match_brute_force_pairwise_interactions(machine):
    for features, probability in zip(
        FEATURE_SETS.each(), machine.chances(FEATURE_SETS), strict=True
    ):
        interactions = sum(
            machine.factors[i] @ machine.factors[j]
            for i, j in combinations(features, 2)
        )
        assert np.log(probability / (1 - probability)) == pytest.approx(
            machine.bias + machine.weights[features].sum() + interactions
        )


def test_gradients_match_finite_differences(machine):
    labels = np.array([1, 0, 0, 1])

    def log_loss(model):
        return -np.log(np.abs(1 - labels - model.chances(FEATURE_SETS))).sum()

    for name, gradient in zip(
        ("bias", "weights", "factors"),
        machine.gradients(FEATURE_SETS, labels, np.ones(4)),
        strict=True,
    ):
        step = np.random.default_rng(2).normal(size=np.shape(gradient)) * 1e-7
        perturbed = replace(machine, **{name: getattr(machine, name) + step})
        assert log_loss(perturbed) - log_loss(machine) == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_pairwise_interactions_outperform_linear_model(spark):
    """Toxicity depends on word pairs and is not linearly separable, so per-word weights alone can't fit the labels."""
    rng = Random(3)
    cases = [
        ("vermin", "martians", 1),
        ("weeds", "venusians", 1),
        ("vermin", "cellar", 0),
        ("weeds", "garden", 0),
    ]
    cases += [("vermin", "venusians", 0), ("weeds", "martians", 0)]
    samples = rng.choices(cases, k=1200)
    docs = create_documents_df(
        spark,
        [f"{insult} {random_text(rng, 10)} {target}" for insult, target, _ in samples],
    )
    labels = create_report_frame(
        spark,
        [(n, case[2]) for n, case in enumerate(samples[:900])],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(docs, labels)
    linear_model = replace(
        model, machine=replace(model.machine, factors=model.machine.factors * 0)
    )

    def accuracy(classifier):
        predictions = values(
            score_toxicity(docs.where("doc_id >= 900"), classifier),
            "doc_id",
            "predicted",
        )
        return np.mean(
            [samples[doc_id][2] == predicted for doc_id, predicted in predictions]
        )

    assert accuracy(model) > 0.98 and accuracy(linear_model) < 0.9


def test_detects_insult_at_end_of_very_long_text(spark):
    rng = Random(4)
    texts = [
        random_text(rng, 40) + " Dolt!" * (doc_id % 5 == 0) for doc_id in range(400)
    ]
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = fit_toxicity(create_documents_df(spark, texts), labels, max_examples=300)
    long_text = random_text(rng, 200_000)
    scored_df = score_toxicity(
        create_documents_df(spark, [long_text, f"{long_text} «DOLT»", None]), model
    )
    assert values(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1), (2, 0)]


def test_every_row_is_scored(spark, corpus):
    rows = toxicity_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:1] for row in rows],
        [(row["doc_id"],) for row in read_parquet_rows(corpus)],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_predicts_held_out_labels_without_leakage(spark):
    docs, labels = (
        recipe.read_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic",
        F.when(recipe.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    model = recipe.train_toxicity_model(docs, labels)
    flipped_model = recipe.train_toxicity_model(docs, flipped_labels)
    assert np.array_equal(model.machine.weights, flipped_model.machine.weights)

    scored_df = score_toxicity(docs, model).join(
        labels.where(recipe.is_held_out()), "doc_id"
    )
    positive_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
