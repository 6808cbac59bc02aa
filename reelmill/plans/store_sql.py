"""DuckDB SQL equivalents of the ``store`` jobs."""

from reelmill.plans.shared_sql import CLEAN, FIELDS
from reelmill.schemas import MOVIE_FIELDS

LOAD_STORE = f"""
WITH {CLEAN}
SELECT (SELECT count(*) FROM stored_movies) AS n_deleted,
    (SELECT count(*) FROM clean) AS n_inserted,
    (SELECT count(*) FROM clean ANTI JOIN stored_movies USING (movie_id)) AS n_new,
    (SELECT count(*) FROM stored_movies ANTI JOIN clean USING (movie_id)) AS n_gone"""

STORE_KEY_VIOLATIONS = f"""
SELECT min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, id AS movie_id,
    count(*) AS n_records, count(DISTINCT row({FIELDS}, adult)) > 1 AS conflicting
FROM raw_movies GROUP BY id HAVING n_records > 1"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)" for name in MOVIE_FIELDS
)

STORE_RELOAD_CHANGES = f"""
WITH {CLEAN}
SELECT movie_id, if(len(changed_columns) > 0, 'changed', 'same') AS change_kind, changed_columns
FROM (SELECT movie_id, [n FOR n IN [{_CHANGED_COLUMN_EXPRS}] IF n IS NOT NULL] AS changed_columns
      FROM stored_movies s JOIN clean c USING (movie_id))
UNION ALL
SELECT movie_id, 'added', [] FROM clean ANTI JOIN stored_movies USING (movie_id)
WHERE movie_id IS NOT NULL
UNION ALL
SELECT movie_id, 'removed', [] FROM stored_movies ANTI JOIN clean USING (movie_id)"""
