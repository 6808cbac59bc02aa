"""DuckDB reference queries for the ``ingest`` jobs."""

from reelmill.plans.shared_sql import FETCH_DAY, FIELDS, HELD, RECORDS, WANTED

DISCOVER_MOVIE_IDS = f"WITH {WANTED} FROM id_lists"

DETAIL_FETCH_OUTCOMES = f"""
WITH {WANTED}, {RECORDS}
SELECT movie_id,
    CASE WHEN movie_id IN (SELECT id FROM raw_movies) THEN 'skipped'
         WHEN movie_id IN (SELECT movie_id FROM records) THEN 'downloaded'
         ELSE 'failed' END AS outcome,
    (SELECT count(*) FROM replies r WHERE r.movie_id = w.movie_id) AS n_responses,
    (SELECT http_status FROM replies r WHERE r.movie_id = w.movie_id
     ORDER BY fetched_at DESC, response_id DESC LIMIT 1) AS last_status
FROM wanted w"""

EXTRACT_CATALOG = f"""
SELECT count(*) FILTER (outcome = 'downloaded') AS downloaded,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) AS total_ids,
    downloaded + (SELECT count(DISTINCT id) FROM raw_movies) AS movies_in_file
FROM ({DETAIL_FETCH_OUTCOMES})"""

EXTRACT_CATALOG_FORCED = f"""
WITH {WANTED}, {RECORDS}
SELECT movie_id, response_id, {FIELDS} FROM latest JOIN wanted USING (movie_id)"""

UPSERT_RAW_CATALOG = f"""
WITH {HELD}, {RECORDS}
SELECT movie_id, if(movie_id IN (SELECT movie_id FROM held), 'updated', 'inserted') AS action,
    {FIELDS}
FROM latest
UNION ALL
SELECT movie_id, 'kept', {FIELDS} FROM held ANTI JOIN latest USING (movie_id)"""

LOAD_SAVED_RECORDS = (
    f"WITH {HELD} SELECT movie_id, ingest_seq, n_records, {FIELDS} FROM held"
)

RANK_LISTING_CANDIDATES = f"""
WITH {HELD}
SELECT id AS movie_id, title, popularity, vote_count,
    row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS list_pos,
    (list_pos + 19) // 20 AS page_no
FROM raw_movies SEMI JOIN held USING (ingest_seq)
WHERE vote_count >= 50 AND adult IS NOT TRUE"""

PARSE_DETAIL_RESPONSES = f"WITH {RECORDS} FROM records"

_OUTCOME = """
    CASE WHEN usable THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
         WHEN http_status = 401 THEN 'unauthorized' WHEN http_status = 404 THEN 'not_found'
         WHEN http_status = 429 THEN 'rate_limited' WHEN http_status >= 500 THEN 'server_error'
         WHEN http_status IS NULL THEN 'network_error' ELSE 'unexpected' END"""

UNUSABLE_RESPONSES = f"""
WITH {RECORDS}
SELECT response_id, movie_id, fetched_at, attempt, http_status, {_OUTCOME} AS reason
FROM replies WHERE NOT usable"""

RESPONSE_OUTCOMES_BY_DAY = f"""
WITH {RECORDS}
SELECT {FETCH_DAY} AS fetch_day, {_OUTCOME} AS outcome,
    count(*) AS n_responses, count(DISTINCT movie_id) AS n_movies,
    count(*) FILTER (attempt > 1) AS n_retries
FROM replies GROUP BY ALL"""
