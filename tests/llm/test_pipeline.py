"""Test the pipeline end to end on a corpus with injected defects, and each stage on edge-case rows."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import jobs
from tillbook.sources.scratch import save_table

# Output column names used by the operators. Stages must preserve input columns with these names.
RESULT_COLUMNS = [
    "score",
    "predicted",
    "kept",
    "n_words",
    "host",
    "removed",
    "n_removed",
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    clean = {n: random_text(n, 20 if n < 6 else 60 + 9 * n) for n in range(60)}
    # These texts are corrupted on purpose.
    corrupted = {
        100 + n: random_text(-n, 60 + 20 * n).replace(" ", "$$$ ") for n in range(20)
    }
    duplicates = {
        200: clean[59],
        201: f"{clean[58]} more",
        202: f"{random_text('own', 200)} {clean[7]}",
    }
    labels = [*((n, 1) for n in clean), *((n, 0) for n in corrupted)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        {**clean, **corrupted, **duplicates}.items(),
        labels=labels,
    )


def test_each_stage_removes_only_its_injected_defects(spark, planted_dir, tmp_path):
    docs, results = jobs.DOCUMENTS.read(spark, planted_dir), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, planted_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append({row.doc_id: row for row in docs.collect()})
    classified, rule_filtered, near_deduped, substring_deduped, packed = results
    assert set(classified) == {*range(60), 200, 201, 202}
    assert set(classified) - set(rule_filtered) == set(range(6))
    assert set(rule_filtered) - set(near_deduped) == {200, 201}
    assert [
        doc_id
        for doc_id in near_deduped
        if substring_deduped[doc_id] != near_deduped[doc_id]
    ] == [202]
    assert substring_deduped[
        202
    ].text == f"{random_text('own', 200)} " and substring_deduped[202].n_chars == len(
        substring_deduped[202].text
    )
    assert list(substring_deduped[202].asDict()) == list(
        jobs.DOCUMENTS.columns
    ) and set(packed) == set(substring_deduped)

    pieces = corpus_pipeline.run(
        spark, planted_dir, str(tmp_path / "sequences")
    ).collect()
    assert sorted(row[:5] for row in pieces) == sorted(
        row[:5] for row in docs.collect()
    )
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sum(len(row.ids) for row in sequences) == sum(row.length for row in pieces)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_all_columns(
    spark, planted_dir, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 90), None, None),
        *[(50, random_text(2, 90))] * 2,
        (51, random_text(3, 30_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), *RESULT_COLUMNS)
    result_df = stage(spark, docs, planted_dir)
    result_rows = collect_dicts(result_df)
    assert result_df.dtypes == docs.dtypes and {None, 50} <= {
        row["doc_id"] for row in result_rows
    }
    assert_columns_preserved(result_rows, *RESULT_COLUMNS)


def test_final_stage_packs_all_edge_case_rows(spark, planted_dir):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None, None, None), (1, "")]
    docs = with_conflicting_columns(documents(spark, rows), "piece", "offset")
    assert corpus_pipeline.pack_sequences(spark, docs, planted_dir).count() == len(rows)


def test_scratch_storage_retains_only_previous_stage_output(
    spark, planted_dir, scratch_folder, monkeypatch
):
    scratch_table_counts = []

    def copy_twice(spark, docs, sf_dir, output=None):
        scratch_table_counts.append(len(list(scratch_folder.iterdir())))
        return save_table(save_table(docs))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_twice)] * 4)
    assert corpus_pipeline.run(
        spark, planted_dir
    ).count() == 83 and scratch_table_counts == [0, 1, 1, 1]


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
