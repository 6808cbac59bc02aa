"""DuckDB reference query for the ``refresh_catalog`` job."""

from reelmill.plans import shared_sql as shared

REFRESH_CATALOG = f"""
WITH {shared.WANTED}, {shared.RECORDS}, {shared.HELD},
catalog AS (
    SELECT movie_id, {shared.FIELDS}, false AS downloaded FROM held
    UNION ALL
    SELECT movie_id, {shared.FIELDS}, true
    FROM latest JOIN wanted USING (movie_id) ANTI JOIN held USING (movie_id)),
clean AS (SELECT {shared.CLEAN_VALUES} FROM catalog WHERE {shared.HAS_TITLE})
SELECT movie_id, title, vote_count, downloaded, release_year, n_genres, runtime_category,
    budget_known
FROM (SELECT *, {shared.FEATURES} FROM clean)"""
