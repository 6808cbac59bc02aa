"""Tests for resuming a pipeline run and writing its sequences, using lightweight stages."""

import zlib

import pytest

import corpus_pipeline
from reelmill.llm.packing import TOKEN_ID_DTYPE
from tests.llm.corpora import documents, prose


@pytest.fixture
def tables(spark, tmp_path) -> str:
    texts = [prose(i, 100 * i) for i in range(8)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_run_resumes_after_failure_and_restarts_on_input_change(
    spark, monkeypatch, tables, work
):
    calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once_while_writing(spark, docs_df, sf_dir):
        calls.append("flaky")
        return (
            docs_df.filter("assert_true(doc_id < 6) IS NULL")
            if len(calls) == 2
            else docs_df
        )

    stages = [("even", filter_even_ids), ("flaky", fail_once_while_writing)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, tables, work)
    assert [corpus_pipeline.run(spark, tables, work).count() for _ in range(2)] == [
        4,
        4,
    ]
    assert calls == ["even", "flaky", "flaky"]

    documents(spark, ["late"], ids=[100]).write.parquet(
        f"{tables}/documents.parquet", "append"
    )
    assert corpus_pipeline.run(spark, tables, work).count() == 5
    assert calls[3:] == ["even", "flaky"]


def test_written_sequences_match_packing_plan(spark, monkeypatch, tables, work):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.write_sequences(spark, tables, f"{work}/sequences")
    sequences = dict(
        spark.read.parquet(f"{work}/sequences").select("sequence_id", "ids").collect()
    )

    plan = corpus_pipeline.run(spark, tables).collect()
    itemsize = TOKEN_ID_DTYPE.itemsize
    assert sum(map(len, sequences.values())) == itemsize * sum(
        chunk.length for chunk in plan
    )
    for chunk in plan:
        ids = sequences[chunk.sequence_id][itemsize * chunk.offset :][
            : itemsize * chunk.length
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
