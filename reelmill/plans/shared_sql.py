"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours readability over performance. It reads the input tables through views of the same
name and provides an independent reference implementation of each job.
"""

VISIBLE = r"[^\t-\r\x{85}\pZ]"
HAS_TITLE = f"coalesce(regexp_matches(title, '{VISIBLE}'), false)"

FIELDS = """title, overview, release_date, runtime, original_language, genres, keywords, budget,
    revenue, popularity, vote_average, vote_count"""

FLAT_FIELDS = """title, overview, release_date, runtime, original_language,
    coalesce([g.name FOR g IN genres], []) AS genres,
    coalesce([k.name FOR k IN struct_extract(keywords, 'keywords')], []) AS keywords,
    budget, revenue, popularity, vote_average, vote_count"""

REAL_DATE = r"""CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
    AND release_date >= '0001' THEN try_cast(release_date AS DATE) END"""

CLEAN_VALUES = f"""* REPLACE (
    coalesce(overview, '') AS overview, {REAL_DATE} AS release_date,
    nullif(runtime, 0) AS runtime, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue,
    CASE WHEN vote_average BETWEEN 0 AND 10 THEN vote_average END AS vote_average)"""

FEATURES = f"""
    year(release_date)::INT AS release_year,
    month(release_date)::INT AS release_month,
    (year(release_date) // 10 * 10)::INT AS release_decade,
    len(genres)::INT AS n_genres,
    len(keywords)::INT AS n_keywords,
    CASE WHEN runtime <= 0 THEN NULL WHEN runtime <= 90 THEN 'short'
         WHEN runtime <= 120 THEN 'medium' WHEN runtime <= 150 THEN 'long'
         WHEN runtime <= 10000 THEN 'very_long' END AS runtime_category,
    len(regexp_extract_all(overview, '{VISIBLE}+'))::INT AS overview_word_count,
    coalesce(original_language = 'en', false)::INT AS is_english,
    (budget IS NOT NULL)::INT AS budget_known,
    (revenue IS NOT NULL)::INT AS revenue_known"""

FLAT = f"flat AS (SELECT ingest_seq, id AS movie_id, {FLAT_FIELDS} FROM raw_movies)"

CLEAN = f"""{FLAT},
clean AS (
    SELECT {CLEAN_VALUES}
    FROM (FROM flat QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY movie_id))
    WHERE {HAS_TITLE})"""

HELD = f"""{FLAT},
held AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_records
    FROM flat WHERE movie_id IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY movie_id))"""

FEATURED = f"featured AS (SELECT *, {FEATURES} FROM stored_movies)"

_BODY_LAYOUT = """{"title": "VARCHAR", "overview": "VARCHAR", "release_date": "VARCHAR",
    "runtime": "DOUBLE", "original_language": "VARCHAR", "genres": [{"name": "VARCHAR"}],
    "keywords": {"keywords": [{"name": "VARCHAR"}]}, "budget": "DOUBLE", "revenue": "DOUBLE",
    "popularity": "DOUBLE", "vote_average": "DOUBLE", "vote_count": "BIGINT"}"""

IS_LATEST = """
    row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) = 1"""
FETCH_DAY = "timezone('UTC', fetched_at)::DATE"

RECORDS = f"""
replies AS (
    SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN
        json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false) AS usable
    FROM (SELECT DISTINCT * FROM detail_responses)),
records AS (
    SELECT response_id, movie_id, fetched_at, {FLAT_FIELDS}
    FROM (SELECT response_id, movie_id, fetched_at, unnest(from_json(body, '{_BODY_LAYOUT}'))
          FROM replies WHERE usable)),
latest AS (FROM records QUALIFY {IS_LATEST})"""

WANTED = """
newest_pages AS (
    SELECT DISTINCT ON (crawl_id, page_no) crawl_id, page_no, results
    FROM listing_pages ORDER BY crawl_id, page_no, page_id DESC),
stops AS (
    SELECT crawl_id, min(page_no) AS stop_page
    FROM (SELECT crawl_id, unnest(range(1, 502)) AS page_no
          FROM (SELECT DISTINCT crawl_id FROM listing_pages))
    LEFT JOIN newest_pages USING (crawl_id, page_no)
    WHERE page_no = 501 OR coalesce(len(results), 0) = 0 GROUP BY crawl_id),
listed AS (
    SELECT crawl_id, page_no, unnest([r.id FOR r IN results]) AS movie_id,
           generate_subscripts(results, 1) AS slot
    FROM newest_pages JOIN stops USING (crawl_id) WHERE page_no >= 1 AND page_no < stop_page),
id_lists AS (
    SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, slot)::INT
           AS list_pos, movie_id, page_no
    FROM (FROM listed WHERE movie_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY crawl_id, movie_id ORDER BY page_no, slot) = 1)
    QUALIFY list_pos <= 2000),
wanted AS (SELECT DISTINCT movie_id FROM id_lists)"""

SUSPECT_COUNTS = f"""
    count(*) FILTER (budget = 0) AS budget_zero,
    count(*) FILTER (revenue = 0) AS revenue_zero,
    count(*) FILTER (runtime = 0 OR runtime IS NULL) AS runtime_zero_or_null,
    count(*) FILTER (overview = '' OR overview IS NULL) AS overview_empty,
    count(*) FILTER (vote_average < 0 OR vote_average > 10) AS vote_average_out_of_range,
    count(*) FILTER ({REAL_DATE} > as_of) AS release_date_in_future,
    count(*) FILTER ({REAL_DATE} IS NULL) AS release_date_missing_or_invalid"""


def z_scores_cte(columns: str) -> str:
    """Return CTEs that median-impute and z-score the given columns of ``featured``.

    The final CTE is ``z(movie_id, feature, amount)``.
    """
    return f"""
    numbers AS (
        FROM (SELECT movie_id, COLUMNS(* EXCLUDE movie_id)::DOUBLE
              FROM (SELECT movie_id, {columns} FROM featured))
        UNPIVOT INCLUDE NULLS (x FOR feature IN ({columns}))),
    filled AS (
        SELECT movie_id, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS y
        FROM numbers),
    z AS (
        SELECT movie_id, feature, CASE WHEN min(y) OVER w < max(y) OVER w
            THEN (y - avg(y) OVER w) / stddev_pop(y) OVER w ELSE 0 END AS amount
        FROM filled WINDOW w AS (PARTITION BY feature))"""
