"""Input table schemas and the column lists shared across jobs."""

# Fields of a source movie record, excluding its id.
RECORD_FIELDS = """
    title string, overview string, release_date string, runtime double, original_language string,
    genres array<struct<id int, name string>>,
    keywords struct<keywords array<struct<id int, name string>>>,
    budget double, revenue double, popularity double, vote_average double, vote_count bigint,
    adult boolean
"""

INPUT_SCHEMAS = {
    "listing_pages": """
        page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp,
        results array<struct<
            id bigint, title string, adult boolean, popularity double, vote_count bigint>>
    """,
    "detail_responses": """
        response_id bigint, movie_id bigint, fetched_at timestamp, attempt int, http_status int,
        body string
    """,
    "raw_movies": f"ingest_seq bigint, id bigint, {RECORD_FIELDS}",
    "stored_movies": """
        movie_id bigint, title string, overview string, release_date date, runtime double,
        original_language string, genres array<string>, keywords array<string>, budget double,
        revenue double, popularity double, vote_average double, vote_count bigint, load_seq bigint
    """,
    "title_requests": """
        request_id bigint, requested_at timestamp, title string, top_n int, model_name string
    """,
    "stop_words": "word string",
}

# Columns of a flattened movie row, excluding its id.
MOVIE_FIELDS = (
    "title",
    "overview",
    "release_date",
    "runtime",
    "original_language",
    "genres",
    "keywords",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
)
MOVIE_COLUMNS = ("movie_id", *MOVIE_FIELDS)

# Flattened columns grouped by type.
COLUMN_GROUPS = {
    "id": ("movie_id",),
    "numeric": (
        "runtime",
        "budget",
        "revenue",
        "popularity",
        "vote_average",
        "vote_count",
    ),
    "categorical": ("original_language",),
    "text": ("title", "overview"),
    "list": ("genres", "keywords"),
    "date": ("release_date",),
}

# Tables are unordered, so "first" and "latest" are always defined by one of these sort keys.
STORED_ORDER = ("load_seq", "movie_id")
FETCH_ORDER = ("fetched_at", "response_id")
