"""DuckDB reference SQL for the ``upserts`` tables after all responses are processed."""

from reelmill.plans.shared_sql import (
    CLEAN_VALUES,
    FIELDS,
    HAS_TITLE,
    IS_LATEST,
    RECORDS,
)

STREAM_INGEST_NEW_MOVIES = f"""
WITH {RECORDS}
SELECT movie_id, response_id, {FIELDS}
FROM records ANTI JOIN raw_movies ON id = movie_id
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at, response_id) = 1"""

STREAM_UPSERT_STORE = f"""
WITH {RECORDS},
winners AS (SELECT {CLEAN_VALUES} FROM records WHERE {HAS_TITLE} QUALIFY {IS_LATEST})
SELECT movie_id, response_id, {FIELDS} FROM winners
UNION ALL
SELECT movie_id, NULL, {FIELDS} FROM stored_movies ANTI JOIN winners USING (movie_id)"""

STREAM_GENRE_RATINGS = f"""
WITH {RECORDS}
SELECT genre, count(*) AS n_movies,
    avg(vote_average) FILTER (vote_average BETWEEN 0 AND 10) AS avg_rating
FROM (SELECT unnest(genres) AS genre, vote_average FROM latest
      WHERE vote_count >= 50 AND {HAS_TITLE})
WHERE genre IS NOT NULL GROUP BY genre"""
