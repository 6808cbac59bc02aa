"""DuckDB SQL equivalents of the ``text`` jobs."""

from reelmill.plans.shared_sql import RECORDS

_IDF = "ln((1 + (SELECT count(*) FROM stored_movies)) / (1 + count(*))) + 1"
_NORMALIZED_WEIGHT = (
    "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY movie_id))"
)


def _term_frequencies_sql(movies_table: str) -> str:
    return f"""
    WITH tokens AS (
        SELECT movie_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT movie_id, regexp_extract_all(lower(overview), '[a-z][a-z]+') AS words
              FROM {movies_table})),
    kept AS (
        SELECT movie_id, word, lead(word) OVER (PARTITION BY movie_id ORDER BY word_no) AS next_word
        FROM tokens ANTI JOIN stop_words USING (word))
    SELECT movie_id, term, count(*) AS tf
    FROM (SELECT movie_id, unnest([word, word || ' ' || next_word]) AS term FROM kept)
    WHERE term IS NOT NULL GROUP BY ALL"""


def weights(max_features: int = 5000, max_ngram: int = 2) -> str:
    """Build the CTEs that define ``vocabulary`` and ``weights(movie_id, term, weight)``."""
    return f"""
    frequencies AS ({_term_frequencies_sql("stored_movies")}),
    vocabulary AS (
        SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df, {_IDF} AS idf
        FROM frequencies WHERE len(string_split(term, ' ')) <= {max_ngram}
        GROUP BY term HAVING df >= 2 ORDER BY occurrences DESC, term LIMIT {max_features}),
    weights AS (
        SELECT movie_id, term, {_NORMALIZED_WEIGHT} AS weight
        FROM frequencies JOIN vocabulary USING (term))"""


def _experiment_sql(max_features: int, max_ngram: int) -> str:
    return f"""(
    WITH {weights(max_features, max_ngram)},
    totals AS (
        SELECT term, round(sum(weight), 6) AS total, count(*) AS n FROM weights GROUP BY term),
    shape AS (
        SELECT (SELECT count(*) FROM stored_movies) AS n_movies, count(*)::INT AS n_terms,
            coalesce(sum(n), 0)::BIGINT AS n_nonzero,
            coalesce(list(term ORDER BY total DESC, term)[:10], []) AS top_terms
        FROM totals)
    SELECT {max_features} AS max_features, {max_ngram} AS max_ngram, n_movies, n_terms, n_nonzero,
        100 * n_nonzero / nullif(n_movies * n_terms, 0) AS density_pct, top_terms
    FROM shape)"""


VECTORIZE_OVERVIEWS = f"WITH {weights()} FROM weights"

CLEAN_OVERVIEWS = """
SELECT movie_id,
    coalesce(array_to_string(regexp_extract_all(lower(overview), '[a-z]+'), ' '), '') AS clean_text,
    clean_text = '' AS is_empty
FROM stored_movies"""

TFIDF_VOCABULARY = f"""
WITH {weights()}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, df, idf
FROM vocabulary"""

TFIDF_TOP_TERMS = f"""
WITH {weights()}
SELECT row_number() OVER (ORDER BY round(sum(weight), 6) DESC, term)::INT AS place, term,
    round(sum(weight), 2) AS score
FROM weights GROUP BY term QUALIFY place <= 15"""

TFIDF_EXPERIMENTS = " UNION ALL ".join(
    _experiment_sql(*config) for config in ((1000, 1), (5000, 1), (5000, 2), (10000, 2))
)

GENRE_TOP_TERMS = f"""
WITH {weights()},
members AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS n_movies
    FROM (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM stored_movies)
    WHERE genre IS NOT NULL),
means AS (
    SELECT genre, term, sum(weight) / n_movies AS mean_weight, n_movies
    FROM members JOIN weights USING (movie_id) GROUP BY genre, term, n_movies)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(mean_weight, 9) DESC, term)::INT AS place,
    term, mean_weight, n_movies
FROM means QUALIFY place <= 10"""

VECTORIZE_NEW_OVERVIEWS = f"""
WITH {weights()}, {RECORDS}, arrivals AS (FROM latest ANTI JOIN stored_movies USING (movie_id))
SELECT movie_id, term, {_NORMALIZED_WEIGHT} AS weight
FROM ({_term_frequencies_sql("arrivals")}) JOIN vocabulary USING (term)"""

KEYWORD_TFIDF = rf"""
WITH keyword_frequencies AS (
    SELECT movie_id, term, count(*) AS tf
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(keyword), '[\pL\pN_][\pL\pN_]+')) AS term
          FROM (SELECT movie_id, unnest(keywords) AS keyword FROM stored_movies))
    GROUP BY ALL),
keyword_vocabulary AS (
    SELECT term, {_IDF} AS idf FROM keyword_frequencies
    GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 300)
SELECT movie_id, term, {_NORMALIZED_WEIGHT} AS weight
FROM keyword_frequencies JOIN keyword_vocabulary USING (term)"""
