"""Tests for the corpus pipeline: each stage on targeted and edge-case inputs, and end to end."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from feedmill.llm import queries
from feedmill.storage.scratch import materialize
from tests.llm.samples import random_text
from tests.support import assert_same_rows, values


def stage_results(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    expected_dtypes = queries.read_table(spark, data_dir, "documents").dtypes
    assert all(result.dtypes == expected_dtypes for result in results[:-1])
    return results


def test_each_stage_removes_only_its_target_documents(spark, generated_dir, documents):
    benchmark_text = queries.read_table(spark, generated_dir, "benchmark").first().text
    shared_text = random_text(0, 60)
    # The insults are synthetic test data.
    texts = [
        random_text(1, 300),
        f"{random_text(2, 30)} you stupid idiot",
        random_text(1, 300).upper(),
    ]
    texts += [
        f"{random_text(3, 200)} {shared_text}",
        shared_text,
        f"{random_text(4, 40)} {benchmark_text}",
    ]
    results = stage_results(spark, documents(*texts), generated_dir)
    doc_ids_by_stage = [values(result, "doc_id") for result in results]
    assert doc_ids_by_stage == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 5],
        [0, 3],
        [0, 3],
    ]
    expected = [(0, texts[0], 1799), (3, f"{random_text(3, 200)} ", 1200)]
    assert values(results[3], "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("toxicity", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 7]),
        ("simhash_near_dedup", [None, None, 1, 4, 5, 6, 7, 7]),
        ("substring_dedup", [None, None, 1, 2, 3, 4, 5, 6, 7]),
        ("benchmark_decontamination", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 7]),
        ("packing", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 7]),
    ],
)
def test_stage_handles_edge_case_rows(
    spark, generated_dir, odd_documents, name, doc_ids
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, generated_dir)
    assert (
        values(result.where("start = 0") if name == "packing" else result, "doc_id")
        == doc_ids
    )


@pytest.mark.parametrize("name", ["simhash_near_dedup", "substring_dedup", "packing"])
def test_task_retries_do_not_change_results(spark, data_root, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents")
    flaky_docs = docs.repartition(3).mapInArrow(fail_first_attempt, docs.schema)
    assert_same_rows(stage(spark, flaky_docs, data_dir), stage(spark, docs, data_dir))


def test_empty_input_produces_no_sequences(spark, generated_dir, documents):
    assert values(stage_results(spark, documents(), generated_dir)[-1]) == []


def test_pipeline_packs_most_documents_into_full_sequences(spark, generated_dir):
    pieces = corpus_pipeline.run(spark, generated_dir).toPandas()
    num_docs = queries.read_table(spark, generated_dir, "documents").count()
    assert 0.7 * num_docs < pieces.doc_id.nunique() < 0.9 * num_docs
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert pieces.length.sum() > 0.99 * 4096 * pieces.sequence_id.nunique()
