"""Test each document operator on null and duplicate ids, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmill.llm.corpus import wrap_with_key
from reelmill.llm.near_dedup import cluster_near_duplicates
from reelmill.llm.quality import apply_quality_rules, learn_quality_rules
from reelmill.llm.queries import build_packing_plan, with_mixing_rates, with_toxicity
from reelmill.llm.substring_dedup import remove_repeated_windows
from reelmill.llm.suffix_dedup import remove_repeated_bytes
from reelmill.llm.token_counts import count_tokens
from reelmill.llm.url_filter import BLOCKED_HOST_RULES, filter_urls
from reelmill.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, prose

# name -> (operator, SQL expression on its output, expected values for the two duplicate rows)
OPERATORS = {
    "suffix_dedup": (lambda docs, _: remove_repeated_bytes(docs), "text", ["", ""]),
    "substring_dedup": (
        lambda docs, _: remove_repeated_windows(docs),
        "n_removed",
        [0, 60],
    ),
    "near_dedup": (
        lambda docs, _: cluster_near_duplicates(docs),
        "keep",
        [False, True],
    ),
    "token_counts": (lambda docs, _: count_tokens(docs), "n_tokens > 60", [True, True]),
    "url_filter": (
        lambda docs, _: filter_urls(docs, BLOCKED_HOST_RULES),
        "verdict",
        ["allow"] * 2,
    ),
    "toxicity": (with_toxicity, "score < 0.5", [True, True]),
    "mixing": (with_mixing_rates, "n_tokens", [60, 60]),
    "quality": (
        lambda docs, labels: apply_quality_rules(
            docs, learn_quality_rules(docs, labels)
        ),
        "kept",
        [True, True],
    ),
}


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1, 0), (1, 1, 0), (2, 0, 1), (2, None, None), (None, 1, 1), (4, 1, 0)]
    return create_local_dataframe(spark, rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, labels, name):
    operator, outcome_expr, expected = OPERATORS[name]
    result = operator(make_edge_case_documents(spark), labels)
    assert len({column.lower() for column in result.columns}) == len(result.columns)

    rows = result.withColumn("outcome", F.expr(outcome_expr)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {(row.key, row.row, row["a.b"]) for row in rows} == {("key", "row", "a.b")}
    assert sorted(row.outcome for row in rows if row.doc_id == 1) == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, labels, name):
    assert (
        OPERATORS[name][0](
            make_edge_case_documents(spark).limit(0), labels.limit(0)
        ).collect()
        == []
    )


def test_packs_each_edge_case_row_once(spark):
    pieces = (
        build_packing_plan(make_edge_case_documents(spark))
        .filter("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert build_packing_plan(make_edge_case_documents(spark).limit(0)).collect() == []


def test_keys_are_unique_and_ordered_by_id_then_text(spark):
    rows = sorted(
        wrap_with_key(make_edge_case_documents(spark))
        .select("key", "row.doc_id", "row.text")
        .collect()
    )
    assert len({row.key for row in rows}) == len(EDGE_CASE_ROWS)
    assert [row.doc_id for row in rows] == [1, 1, 2, 2, 3, 4, 5, None, None]
    assert [row.text for row in rows[2:4]] == sorted([prose(2, 60), prose(3, 60)])
