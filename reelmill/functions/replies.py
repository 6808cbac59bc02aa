"""Expressions that validate and parse raw movie detail API responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.json_text import (
    STRICT_JSON,
    is_filled_object,
    is_object_matching,
)
from reelmill.functions.text import has_content
from reelmill.schemas import RECORD_FIELDS


def is_valid_response() -> Column:
    """Check that the response is HTTP 200 and its body can be parsed as a movie record."""
    return (F.col("http_status") == 200) & is_filled_object(F.col("body"))


def is_valid_response_with_title() -> Column:
    """Check that the response is valid and has a non-blank title."""
    has_title = is_object_matching(
        F.col("body"), "title string", lambda body: has_content(body["title"])
    )
    return (F.col("http_status") == 200) & has_title


def outcome() -> Column:
    """Return 'ok' for a valid response, otherwise the failure reason."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "network_error")
        .when(is_valid_response(), "ok")
        .when(status == 200, "bad_body")
        .when(status == 401, "unauthorized")
        .when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .when(status >= 500, "server_error")
        .otherwise("unexpected")
    )


def parse_movie_record(body: Column | str) -> Column:
    """Parse a valid body into a movie struct. Missing fields are null; unknown ones are ignored."""
    return F.from_json(body, RECORD_FIELDS, STRICT_JSON)
