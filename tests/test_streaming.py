"""Streams must produce the same tables regardless of batching, duplicates or late responses."""

import time

import pytest
from reelmill.sources.published import VersionedTable
from reelmill.sources.workspace import Workspace
from reelmill.streaming import monitors
from tests import odd_rows
from tests.builders import append_input_file, make_response, write_tables


@pytest.fixture
def data(spark, tmp_path):
    """Write the edge-case raw and stored movie tables, with an empty response directory."""
    (tmp_path / "data" / "detail_responses.parquet").mkdir(parents=True)
    return write_tables(
        tmp_path / "data",
        raw_movies=odd_rows.RAW_MOVIES,
        stored_movies=odd_rows.STORED_MOVIES,
    )


def test_each_response_with_title_is_scored_once_ignoring_vote_count(spark, data, work):
    assert monitors.stream_engagement_scores(spark, data, work).isEmpty()
    first_batch = [
        make_response(1, 70, vote_count=1),
        make_response(2, 71, title=" "),
        make_response(3, 72, http_status=404),
    ]
    append_input_file(data, "detail_responses", first_batch)
    monitors.stream_engagement_scores(spark, data, work)
    minimal_response = make_response(
        5, 73, body='{"title": "Bare", "original_language": "xx"}'
    )
    append_input_file(
        data,
        "detail_responses",
        [first_batch[0], make_response(4, 70, vote_count=99_999), minimal_response],
    )
    low_votes, high_votes, missing_votes = sorted(
        monitors.stream_engagement_scores(spark, data, work).collect()
    )

    assert [row.response_id for row in (low_votes, high_votes, missing_votes)] == [
        1,
        4,
        5,
    ]
    assert (
        low_votes.high_engagement,
        high_votes.high_engagement,
        missing_votes.high_engagement,
    ) == (0, 1, 0)
    assert low_votes.probability == high_votes.probability
    assert 0 < missing_votes.probability < 1 and missing_votes.prediction == (
        missing_votes.probability > 0.5
    )
    model = Workspace(spark, data, work).model("logistic_regression_all_movies")
    assert not model.superseded_versions()
