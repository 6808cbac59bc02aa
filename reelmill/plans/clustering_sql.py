"""DuckDB reference queries for the ``clustering`` jobs that can be expressed in SQL."""

from reelmill.operators.segments import STRUCTURED_FEATURES
from reelmill.plans.shared_sql import FEATURED, z_scores_cte

_Z_COLUMNS = ", ".join(
    f"max(amount) FILTER (feature = '{name}') AS z_{name}"
    for name in STRUCTURED_FEATURES
)
_MEANS = ", ".join(f"avg({name}) AS mean_{name}" for name in STRUCTURED_FEATURES)

STRUCTURED_MATRIX = f"""
WITH {FEATURED}, {z_scores_cte(", ".join(STRUCTURED_FEATURES))}
SELECT movie_id, {_Z_COLUMNS} FROM z GROUP BY movie_id"""

LANGUAGE_PROFILES = f"""
WITH {FEATURED},
entries AS (SELECT original_language AS spoken, unnest(genres) AS genre FROM stored_movies)
SELECT original_language, count(*) AS n_movies, {_MEANS},
    (SELECT genre FROM entries WHERE spoken = original_language AND genre IS NOT NULL
     GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS top_genre
FROM featured WHERE original_language IS NOT NULL GROUP BY original_language"""
