import pytest

import corpus_pipeline
from reelmill.llm.corpus import read_table, stage
from reelmill.session import create_local_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    prose,
)

PASSAGE = prose("passage", 60)
TOXIC_IDS = set(range(0, 200, 10))


@pytest.fixture(scope="module")
def planted_tables(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with toxic text, exact and near duplicates and a shared passage."""
    texts = [
        prose(i, 150) + " grobnik flarghead" * 2 * (i in TOXIC_IDS) for i in range(200)
    ]
    texts += [
        texts[1],
        texts[2] + " more",
        *(f"{prose(i, 90)} {PASSAGE}" for i in "ab"),
    ]
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    labels = [(i, 1, int(i in TOXIC_IDS)) for i in range(150)]
    data_dir = tmp_path_factory.mktemp("planted")
    create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def iter_stage_results(spark, docs_df, data_dir):
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, planted_tables):
    docs_df = read_table(spark, planted_tables, "documents")
    *stage_dfs, packed_df = iter_stage_results(spark, docs_df, planted_tables)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduped, trimmed, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )

    assert set(range(204)) - set(filtered) == TOXIC_IDS
    assert set(filtered) - set(deduped) == {200, 201}
    assert {i for i, row in deduped.items() if trimmed[i] != row} == {202, 203}
    assert PASSAGE[:50] not in trimmed[202].text and trimmed[202].n_chars == len(
        trimmed[202].text
    )
    assert len(mixed) / len(trimmed) > 0.95 and all(
        trimmed[i] == row for i, row in mixed.items()
    )
    assert {row.doc_id for row in packed_df.collect()} == set(mixed)
    assert sorted(corpus_pipeline.run(spark, planted_tables).collect()) == sorted(
        packed_df.collect()
    )


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, planted_tables
):
    docs_df = make_edge_case_documents(spark)
    *stage_dfs, packed_df = iter_stage_results(spark, docs_df, planted_tables)
    assert [df.count() for df in stage_dfs[:3]] == [9, 6, 6]
    for df in stage_dfs:
        assert df.dtypes == docs_df.dtypes
        assert all(
            row[name] == name
            for row in df.collect()
            for name in CONFLICTING_COLUMN_NAMES
        )
    assert packed_df.filter("piece = 0").count() == stage_dfs[-1].count()


def test_stages_handle_empty_input(spark, planted_tables):
    docs_df = create_local_dataframe(spark, [], DOCUMENT_SCHEMA)
    assert [
        df.count() for df in iter_stage_results(spark, docs_df, planted_tables)
    ] == [0] * 5
