"""DuckDB reference queries for the ``lookups`` jobs."""

TOP_RATED_MOVIES = """
SELECT row_number() OVER (ORDER BY vote_average DESC NULLS LAST, movie_id)::INT AS place,
    movie_id, title, vote_average, vote_count
FROM stored_movies WHERE vote_count >= 1000 QUALIFY place <= 10"""

MOVIES_BY_LANGUAGE = """
SELECT row_number() OVER (ORDER BY load_seq, movie_id)::INT AS place,
    movie_id, title, original_language, vote_average
FROM stored_movies WHERE original_language = 'fr' QUALIFY place <= 10"""

MOVIES_RELEASED_AFTER = """
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id)::INT AS place,
    movie_id, title, release_date, popularity
FROM stored_movies WHERE release_date >= DATE '2000-01-01' QUALIFY place <= 10"""

SEARCH_BY_KEYWORD = """
SELECT row_number() OVER (ORDER BY load_seq, movie_id)::INT AS place, movie_id, title, keywords
FROM stored_movies WHERE list_contains(keywords, 'love') QUALIFY place <= 10"""

HIGH_BUDGET_MOVIES = """
SELECT row_number() OVER (ORDER BY budget DESC, movie_id)::INT AS place,
    movie_id, title, budget, revenue
FROM stored_movies WHERE budget >= 100000000 QUALIFY place <= 10"""

AVG_RATING_BY_GENRE = """
SELECT genre, round(avg(vote_average), 2) AS avg_rating, count(*) AS n_movies
FROM (SELECT unnest(genres) AS genre, vote_average FROM stored_movies WHERE vote_count >= 50)
WHERE genre IS NOT NULL GROUP BY genre"""

MOVIE_COUNT_BY_DECADE = """
SELECT (year(release_date) // 10 * 10)::INT AS release_decade, count(*) AS n_movies
FROM stored_movies WHERE release_date IS NOT NULL GROUP BY ALL"""

KEYWORD_INDEX = """
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY load_seq, movie_id)::INT AS place,
    movie_id, title, count(*) OVER (PARTITION BY keyword) AS n_movies
FROM (SELECT DISTINCT unnest(keywords) AS keyword, movie_id, title, load_seq FROM stored_movies)
WHERE keyword IS NOT NULL QUALIFY place <= 10"""

TOP_RATED_BY_GENRE_AND_DECADE = """
SELECT genre, release_decade,
    row_number() OVER (
        PARTITION BY genre, release_decade ORDER BY vote_average DESC NULLS LAST, movie_id
    )::INT AS place,
    movie_id, title, vote_average, vote_count
FROM (SELECT DISTINCT unnest(genres) AS genre, movie_id, title, vote_average, vote_count,
          (year(release_date) // 10 * 10)::INT AS release_decade
      FROM stored_movies WHERE vote_count >= 1000 AND release_date IS NOT NULL)
WHERE genre IS NOT NULL QUALIFY place <= 10"""

TITLE_PICKER = """
SELECT title, row_number() OVER (ORDER BY title) AS place, count(*) AS n_movies,
    first(movie_id ORDER BY load_seq, movie_id) AS movie_id
FROM stored_movies GROUP BY title"""

RESOLVE_REQUESTED_TITLES = """
SELECT request_id, r.title, count(m.movie_id) AS n_matches,
    first(m.movie_id ORDER BY load_seq, m.movie_id) AS movie_id,
    first(m.title ORDER BY load_seq, m.movie_id) AS stored_title
FROM (SELECT DISTINCT * FROM title_requests) r
LEFT JOIN stored_movies m ON lower(r.title) = lower(m.title)
GROUP BY request_id, r.title"""
