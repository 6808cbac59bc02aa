"""DuckDB reference queries for the ``recommendation`` jobs."""

from reelmill.plans.lookups_sql import RESOLVE_REQUESTED_TITLES
from reelmill.plans.text_sql import weights

# For each movie in `sources`, rank all other movies by brute-force cosine similarity.
_RANKING_CTES = """
cosines AS (
    SELECT source_id, b.movie_id, sum(a.weight * b.weight) AS cosine
    FROM sources JOIN weights a ON a.movie_id = source_id JOIN weights b USING (term) GROUP BY ALL),
ranked AS (
    SELECT source_id, movie_id, round(coalesce(cosine, 0), 3) AS similarity,
        row_number() OVER (
            PARTITION BY source_id ORDER BY round(coalesce(cosine, 0), 9) DESC, movie_id
        )::INT AS place
    FROM (SELECT source_id, movie_id FROM sources JOIN stored_movies ON movie_id <> source_id)
    LEFT JOIN cosines USING (source_id, movie_id))"""

RECOMMEND_BY_TITLE = f"""
WITH {weights()},
sources AS (
    SELECT movie_id AS source_id FROM stored_movies WHERE lower(title) = 'the velmorrow signal'
    ORDER BY load_seq, movie_id LIMIT 1),
{_RANKING_CTES}
SELECT place, movie_id, title, genres, year(release_date)::INT AS release_year, similarity
FROM ranked JOIN stored_movies USING (movie_id) WHERE place <= 5"""

RECOMMEND_FOR_REQUESTS = f"""
WITH {weights()},
asked AS (
    SELECT DISTINCT request_id, movie_id AS source_id, coalesce(top_n, 5) AS top_n
    FROM ({RESOLVE_REQUESTED_TITLES}) JOIN title_requests USING (request_id)
    WHERE movie_id IS NOT NULL),
sources AS (SELECT DISTINCT source_id FROM asked),
{_RANKING_CTES}
SELECT request_id, place, source_id, movie_id, title, similarity
FROM asked JOIN ranked USING (source_id) JOIN stored_movies USING (movie_id) WHERE place <= top_n"""
