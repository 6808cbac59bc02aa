"""DuckDB reference queries for the ``cleaning`` jobs."""

from reelmill.plans.shared_sql import CLEAN, FLAT, HAS_TITLE, SUSPECT_COUNTS

CLEAN_CATALOG = f"WITH {CLEAN} FROM clean"

INSPECT_RAW_CATALOG = f"""
WITH {FLAT},
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE ingest_seq)) FROM flat)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name,
    CASE WHEN column_name = 'movie_id' THEN 'id'
         WHEN column_name = 'original_language' THEN 'categorical'
         WHEN column_name IN ('title', 'overview') THEN 'text'
         WHEN column_name IN ('genres', 'keywords') THEN 'list'
         WHEN column_name = 'release_date' THEN 'date' ELSE 'numeric' END AS column_group,
    (SELECT count(*) FROM flat) AS n_rows, n_missing,
    CASE column_name
        WHEN 'overview' THEN (SELECT count(*) FROM flat WHERE overview IS NULL OR overview = '')
        WHEN 'budget' THEN (SELECT count(*) FROM flat WHERE budget = 0)
        WHEN 'revenue' THEN (SELECT count(*) FROM flat WHERE revenue = 0) END AS n_placeholder
FROM nulls"""

MISSING_VALUE_REPORT = f"""
WITH {CLEAN},
counted AS (
    SELECT 'raw' AS stage, count(*) AS n, n - count(COLUMNS(* EXCLUDE ingest_seq)) FROM flat
    UNION ALL
    SELECT 'clean', count(*) AS n, n - count(COLUMNS(* EXCLUDE ingest_seq)) FROM clean),
nulls AS (
    SELECT *, 1000 * n_missing // n AS tenths, 2 * (1000 * n_missing % n) AS twice_rest
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (stage, n)) INTO NAME column_name VALUE n_missing)
    WHERE n_missing > 0)
SELECT stage, column_name, n_missing,
    (tenths + (twice_rest > n OR twice_rest = n AND tenths % 2 = 1)::INT) / 10 AS pct_missing
FROM nulls"""

DUPLICATE_REPORT = """
SELECT count(*) AS n_rows,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT id FROM raw_movies)) AS duplicate_movie_id,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT title FROM raw_movies)) AS duplicate_title
FROM raw_movies"""

INCONSISTENCY_REPORT = f"""
SELECT {SUSPECT_COUNTS} FROM (SELECT *, DATE '2025-04-01' AS as_of FROM raw_movies)"""

CLEANING_REJECTS = f"""
SELECT ingest_seq, id AS movie_id, title, min(ingest_seq) OVER (PARTITION BY id) AS first_seq,
    CASE WHEN ingest_seq > first_seq THEN 'duplicate_id'
         WHEN NOT {HAS_TITLE} THEN 'no_title' END AS reason
FROM raw_movies QUALIFY reason IS NOT NULL"""
