"""DuckDB reference queries for the ``engagement`` jobs."""

from reelmill.plans.shared_sql import FEATURED, z_scores_cte
from reelmill.plans.text_sql import KEYWORD_TFIDF

_LABELLED = f"""{FEATURED},
labelled AS (
    SELECT *, quantile_cont(vote_count, 0.75) OVER () AS threshold,
        coalesce(vote_count >= threshold, false)::INT AS high_engagement
    FROM featured)"""

ENGAGEMENT_LABELS = f"""
WITH {_LABELLED}
SELECT movie_id, vote_count, high_engagement, threshold,
    100 * avg(high_engagement) OVER () AS positive_pct
FROM labelled"""

ENGAGEMENT_BY_SEGMENT = f"""
WITH {_LABELLED},
members AS (
    SELECT 'genre' AS dimension, unnest(genres) AS segment, movie_id FROM labelled
    UNION SELECT 'language', original_language, movie_id FROM labelled
    UNION SELECT 'decade', release_decade::VARCHAR, movie_id FROM labelled
    UNION SELECT 'runtime', runtime_category, movie_id FROM labelled)
SELECT dimension, segment, count(*) AS n_movies, sum(high_engagement)::BIGINT AS n_positive,
    100 * n_positive / n_movies AS positive_pct
FROM members JOIN labelled USING (movie_id) WHERE segment IS NOT NULL GROUP BY dimension, segment"""

_NUMERIC_INPUTS = """runtime, budget, revenue, popularity, vote_average, release_year,
    release_month, release_decade, n_genres, overview_word_count, budget_known, revenue_known"""

ENCODE_MODEL_INPUTS = f"""
WITH {FEATURED}, {z_scores_cte(_NUMERIC_INPUTS)},
categories AS (
    FROM (SELECT movie_id, original_language, runtime_category FROM featured)
    UNPIVOT INCLUDE NULLS (category FOR input IN (original_language, runtime_category))),
commonest AS (
    SELECT input, category AS fallback FROM categories WHERE category IS NOT NULL
    GROUP BY input, category
    QUALIFY row_number() OVER (PARTITION BY input ORDER BY count(*) DESC, category) = 1)
FROM z
UNION ALL
SELECT movie_id, input || '=' || coalesce(category, fallback), 1
FROM categories JOIN commonest USING (input)
UNION ALL
SELECT movie_id, 'keyword=' || term, weight FROM ({KEYWORD_TFIDF})"""

BASELINE_METRICS = f"""
WITH {_LABELLED},
scored AS (
    SELECT predictor, high_engagement = 1 AS actual,
        score >= quantile_cont(score, 0.75) OVER (PARTITION BY predictor) AS predicted,
        rank() OVER (PARTITION BY predictor ORDER BY score)
            + (count(*) OVER (PARTITION BY predictor, score) - 1) / 2 AS mid_rank
    FROM labelled
    UNPIVOT (score FOR predictor IN (runtime, budget, revenue, popularity, vote_average))),
counted AS (
    SELECT predictor, turn, sum(mid_rank) FILTER (actual) AS rank_sum,
        count(*) FILTER (NOT actual AND NOT predicted) AS tn,
        count(*) FILTER (NOT actual AND predicted) AS fp,
        count(*) FILTER (actual AND NOT predicted) AS fn,
        count(*) FILTER (actual AND predicted) AS tp
    FROM (SELECT unnest(range(5)) AS turn,
              unnest(['runtime', 'budget', 'revenue', 'popularity', 'vote_average']) AS predictor)
    LEFT JOIN scored USING (predictor) GROUP BY predictor, turn)
SELECT predictor, tn, fp, fn, tp, (tn + tp) / greatest(tn + fp + fn + tp, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (rank_sum - (fn + tp) * (fn + tp + 1) / 2) / nullif((fn + tp) * (tn + fp), 0) AS roc_auc,
    row_number() OVER (ORDER BY f1 DESC, turn) = 1 AS is_best
FROM counted"""
