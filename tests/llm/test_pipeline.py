"""End-to-end check that each pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import find_components
from tests.llm.corpus import read_parquet_rows
from tests.support import sample_data_dir


def capture_stage_inputs(spark, monkeypatch, data_dir):
    """Run the pipeline and return each stage's input rows, followed by the final packed chunks."""
    stage_inputs = []

    def record_input(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    return *stage_inputs, chunks


def test_each_stage_transforms_previous_stage_output(spark, monkeypatch, corpus):
    raw, non_toxic, exact_deduped, near_deduped, mixed, chunks = capture_stage_inputs(
        spark, monkeypatch, corpus
    )
    assert (
        set(raw)
        >= set(non_toxic)
        >= set(exact_deduped)
        >= set(near_deduped)
        >= set(mixed)
    )
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in non_toxic}
    )

    components = find_components(
        {row.doc_id: row.text for row in exact_deduped if row.doc_id is not None}, 5, 80
    )
    assert {row.doc_id for row in near_deduped} - {None} == set(components.values())
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts.values()) <= {1, 2}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == copy_counts

    if corpus == sample_data_dir("sf0.01"):
        retained_ids = {row.doc_id for row in non_toxic}
        confusion_matrix = Counter(
            (label["toxic"], label["doc_id"] in retained_ids)
            for label in read_parquet_rows(corpus, "labels")
        )
        assert (
            confusion_matrix[1, False] > 5 * confusion_matrix[1, True]
            and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
        )
        assert len(near_deduped) < len(exact_deduped) < len(non_toxic) < len(mixed)
