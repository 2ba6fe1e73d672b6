"""Tests common to all corpus jobs, plus corpus pipeline tests."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillmart.llm import queries, queries_sql, tasks

JOBS = (
    queries.packing_layout,
    queries.license_notices,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.language_model_scores,
    queries.personal_data,
    queries.document_languages,
    queries.document_token_counts,
    queries.document_fingerprints,
    queries.benchmark_overlap,
    corpus_pipeline.run,
)
SQL_BY_JOB = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tables, job):
    assert job(spark, tables([])).collect() == []


@pytest.mark.parametrize("job", JOBS[:-1])
def test_single_null_text_returns_one_row(spark, tables, job):
    assert [
        row.doc_id for row in job(spark, tables([(1, None)], labels=[(1, 0)])).collect()
    ] == [1]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_jobs_match_reference_sql(spark, small_tables, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(SQL_BY_JOB[job])
        actual = job(spark, small_tables)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_slice_batch_splits_by_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["", "aaa", "bb", "c" * 50, "", "d", "e"]})
    slices = [
        part["text"].to_pylist()
        for part in tasks.slice_batch(batch, ["text"], slice_bytes=5)
    ]
    assert slices == [["", "aaa", "bb"], ["c" * 50], ["", "d", "e"]]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    malformed_df = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    decoded = tasks.map_texts(spark, lambda texts: [texts], "text string", "text")
    assert malformed_df.select(decoded["text"]).first()[0] == "a�b"


def test_each_stage_processes_previous_stage_output(spark, tables):
    passage = generate_text(50, 12)
    # Give each of these edge-case texts its own language label so that it reaches every stage.
    edge_case_languages = {
        doc_id: f"x{doc_id}" for doc_id in (4, 5, 6, -(2**63), 2**63 - 1)
    }
    rows = [
        *[
            (doc_id, text, edge_case_languages.get(doc_id))
            for doc_id, text in EDGE_CASE_ROWS
        ],
        *[(100 + i, generate_text(100 + i, 150), "en") for i in range(5)],
        (20, generate_text(20, 50, "ru")),
        (21, generate_text(100, 150).upper() + " and more"),
        (22, f"{generate_text(22, 40)} {passage}"),
        # The email address is synthetic.
        (23, "write to someone@example.org", "x23"),
    ]
    data_dir = tables(rows, benchmark=[(1, passage)])
    docs = queries.read_table(spark, data_dir)
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = tasks.stage(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append({row.doc_id for row in removed_df.collect()})
        changed_df = output_df.exceptAll(docs)
        docs = output_df
    assert removed_ids == [{1, 2, 3, 7, 20, None}, {8, 9, 100}, {22}, set()]
    assert_rows_equal(
        changed_df.select("text", "n_chars", "found"),
        [("write to <EMAIL>", 16, "extra")],
    )
    packed_df = corpus_pipeline.run(spark, data_dir).filter(F.col("piece") == 0)
    assert_rows_equal(packed_df.select("doc_id"), docs.select("doc_id").collect())
