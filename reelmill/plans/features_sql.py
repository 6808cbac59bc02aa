"""DuckDB reference queries for the ``features`` jobs."""

from reelmill.plans.shared_sql import FEATURED

BUILD_FEATURES = f"WITH {FEATURED} SELECT * EXCLUDE load_seq FROM featured"

FEATURE_SUMMARY = f"""
WITH {FEATURED}
SELECT count(*) AS n_movies, min(release_year) AS first_year, max(release_year) AS last_year,
    avg(n_genres) AS mean_genres, avg(n_keywords) AS mean_keywords,
    median(overview_word_count) AS median_overview_words,
    100 * avg(is_english) AS pct_english, 100 * avg(budget_known) AS pct_budget_known
FROM featured"""

RUNTIME_CATEGORY_COUNTS = f"""
WITH {FEATURED}
SELECT runtime_category, category_order, count(movie_id) AS n_movies
FROM (VALUES ('short', 1), ('medium', 2), ('long', 3), ('very_long', 4))
    classes(runtime_category, category_order)
LEFT JOIN featured USING (runtime_category) GROUP BY ALL"""
