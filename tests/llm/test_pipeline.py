from collections import Counter

import pytest

import corpus_pipeline
from keepstep.llm import quality, queries
from keepstep.llm.storage import materialize
from tests.llm.corpus import edge_case_rows, create_df
from tests.llm.test_jaccard import brute_force


def run_stages(spark, docs, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.tokenize
        results.append(docs.collect())
    return results


def test_each_stage_processes_output_of_previous_stage(spark, sample_folder):
    documents = queries.read_table(spark, sample_folder, "documents")
    quality_filtered, exact_deduped, near_deduped, mixed, tokenized = run_stages(
        spark, documents, sample_folder
    )

    accepted = queries.document_quality(spark, sample_folder).where("kept").collect()
    assert sorted(row.doc_id for row in quality_filtered) == sorted(
        row.doc_id for row in accepted
    )
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(quality_filtered)}.values()
    )
    groups = brute_force([(row.doc_id, row.text) for row in exact_deduped])
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {component_id for _, _, component_id in groups}
    )
    assert (
        documents.count()
        > len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
    )
    assert (
        set(mixed) < set(near_deduped)
        and set(Counter(mixed).values()) <= {1, 2, 3}
        and len(set(mixed)) < len(mixed)
    )
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert Counter(corpus_pipeline.run(spark, sample_folder).collect()) == Counter(
        tokenized
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]],
)
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_and_empty_input(
    spark, sample_folder, stage, rows
):
    input_df = create_df(spark, "doc_id text lang source n_chars", rows)
    result = stage(spark, input_df, sample_folder).collect()
    assert bool(result) == bool(rows)
    assert stage is corpus_pipeline.tokenize or set(result) <= set(input_df.collect())


def test_quality_stage_trains_on_all_trusted_documents(spark, tmp_path, monkeypatch):
    create_df(spark, "doc_id quality", [(i, 1) for i in range(8)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = create_df(
        spark, "doc_id text lang", [(i, f"text number {i}", "en") for i in range(10)]
    )
    training_doc_ids = []
    original_train = quality.train

    def spy_train(texts, *settings):
        training_doc_ids.extend(row.doc_id for row in texts.collect())
        return original_train(texts, *settings)

    monkeypatch.setattr(quality, "train", spy_train)
    corpus_pipeline.keep_fluent(spark, docs, str(tmp_path))
    assert sorted(training_doc_ids) == list(range(8))
