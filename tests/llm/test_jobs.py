"""Test the corpus jobs against their reference SQL and on edge-case and empty tables."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_sql
from tillbook.catalog import read_job_sql
from tillbook.llm import jobs

JOBS_WITH_SQL = [
    jobs.quality_verdicts,
    jobs.url_verdicts,
    jobs.nearest_vectors,
    jobs.repeat_removals,
]
JOBS_WITHOUT_SQL = [
    jobs.near_duplicates,
    jobs.piece_segmentations,
    jobs.language_predictions,
    jobs.packed_pieces,
    jobs.quality_scores,
]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), read_job_sql(job), data_dir)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_covers_all_edge_case_documents_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, job
):
    expected_ids = {
        row.doc_id for row in jobs.DOCUMENTS.read(spark, odd_corpus).collect()
    }
    assert {row.doc_id for row in job(spark, odd_corpus).collect()} == expected_ids
    assert job(spark, empty_corpus).collect() == []


def test_single_file_is_repartitioned_but_multiple_files_are_not_shuffled(
    spark, large_dir, tmp_path, capsys
):
    repartitioned_df = jobs.read_documents(spark, large_dir)
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == jobs.DOCUMENTS.read(spark, large_dir).count()
    )
    repartitioned_df.write.parquet(jobs.DOCUMENTS.path(str(tmp_path)))
    jobs.read_documents(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert jobs.resolve_tokenizer_path("a.json", "/models") == "/models/a.json"
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        jobs.resolve_tokenizer_path("a.json")
