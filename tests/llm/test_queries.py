"""Validate the digests computed by the queries against reference SQL and the tokenizer library."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmill.llm import queries, queries_sql
from reelmill.llm.pre_tokens import read_tokenizer
from tests.expected import assert_matches_sql
from tests.llm.corpora import by_id
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def texts(tiny_tables) -> list[str]:
    return (
        pq.read_table(f"{tiny_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.url_verdicts])
def test_query_matches_reference_sql(spark, tiny_tables, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, tiny_tables), sql, tiny_tables)


def test_suffix_array_digests_match_brute_force(spark, tiny_tables, texts):
    rows = by_id(queries.suffix_array_dedup(spark, tiny_tables))
    assert [(row.n_spans, row.kept_sha256) for row in rows] == [
        (len(spans), hashlib.sha256(b"".join(kept_parts)).hexdigest())
        for spans, kept_parts in brute_force_dedup(texts, 200)
    ]


def test_counts_and_checksums_match_reference_tokenizer(spark, tiny_tables, texts):
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        texts, add_special_tokens=False
    )
    counts = by_id(queries.token_counts(spark, tiny_tables))
    assert [row[2:] for row in counts] == [
        (len(enc), len(enc) > 2048) for enc in encodings
    ]

    token_ids = {
        row.doc_id: [*enc.ids, 0] for row, enc in zip(counts, encodings, strict=True)
    }
    for chunk in queries.best_fit_packing(spark, tiny_tables).collect():
        expected_ids = np.array(token_ids[chunk.doc_id][chunk.start :][:2048], "<u4")
        assert (chunk.length, chunk.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
