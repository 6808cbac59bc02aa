"""DuckDB reference queries for the ``exploration`` jobs."""


def _histogram_sql(column: str, n_bins: int, aggregates: str) -> str:
    return f"""
    WITH known AS (SELECT {column} AS v FROM stored_movies WHERE v IS NOT NULL),
    ends AS (
        SELECT if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi, {aggregates}
        FROM known HAVING count(*) > 0),
    binned AS (SELECT least(floor((v - lo) * {n_bins} / (hi - lo)), {n_bins} - 1) AS b
               FROM known, ends)
    SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / {n_bins} AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_high,
        (SELECT count(*) FROM binned WHERE b = bin_no) AS n_movies,
        * EXCLUDE (bin_no, pad, lo, hi)
    FROM (SELECT unnest(range({n_bins})) AS bin_no, * FROM ends)"""


_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def _scatter_sql(x: str, x_cell: str, y: str, y_cell: str) -> str:
    return f"""
    WITH pairs AS (SELECT {x} AS x, {y} AS y FROM stored_movies WHERE x + y IS NOT NULL)
    SELECT floor(4 * log10(x))::INT AS {x_cell}, floor(4 * log10(y))::INT AS {y_cell},
        count(*) AS n_movies, (SELECT count(*) FROM pairs) AS n_pairs,
        (SELECT {_PEARSON} FROM pairs) AS correlation
    FROM pairs WHERE x > 0 AND y > 0 GROUP BY 1, 2"""


def _correlation_strength_sql(correlation: str) -> str:
    return f"""CASE WHEN abs({correlation}) >= 0.5 THEN 'strongly related'
        WHEN abs({correlation}) >= 0.2 THEN 'weakly related'
        WHEN abs({correlation}) >= 0 THEN 'barely related' END"""


RATING_HISTOGRAM = _histogram_sql("vote_average", 30, "avg(v) AS mean_rating")
RUNTIME_HISTOGRAM = _histogram_sql("runtime", 30, "median(v) AS median_runtime")
POPULARITY_HISTOGRAM = _histogram_sql(
    "popularity", 40, "median(v) AS median_popularity, max(v) AS max_popularity"
)

RATING_DENSITY = """
WITH known AS (SELECT vote_average AS v FROM stored_movies WHERE v IS NOT NULL),
grid AS (
    SELECT unnest(range(200)) AS point_no, *
    FROM (SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM known)
    WHERE lo < hi),
curve AS (
    SELECT point_no, rating,
        (SELECT avg(exp(-pow((rating - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) FROM known) AS d
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS rating FROM grid))
SELECT point_no::INT AS point_no, rating, if(d < 1e-12, 0, d) AS density FROM curve"""

TOP_GENRES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS place, genre, count(*) AS n_movies
FROM (SELECT unnest(genres) AS genre FROM stored_movies)
WHERE genre IS NOT NULL GROUP BY genre QUALIFY place <= 15"""

RELEASES_PER_YEAR = """
SELECT release_year, count(*) AS n_movies,
    row_number() OVER (ORDER BY count(*) DESC, release_year) = 1 AS is_peak
FROM (SELECT year(release_date)::INT AS release_year FROM stored_movies)
WHERE release_year >= 1960 GROUP BY release_year"""

BUDGET_VS_REVENUE = _scatter_sql("budget", "budget_cell", "revenue", "revenue_cell")

VOTES_VS_POPULARITY = f"""
SELECT *, {_correlation_strength_sql("correlation")} AS strength
FROM ({_scatter_sql("vote_count", "votes_cell", "popularity", "popularity_cell")})"""

CORRELATION_MATRIX = f"""
WITH columns AS (
    SELECT unnest(range(6)) AS no, unnest(
        ['runtime', 'budget', 'revenue', 'popularity', 'vote_average', 'vote_count']) AS name),
amounts AS (
    SELECT movie_id, unnest(range(6)) AS no,
        unnest([runtime, budget, revenue, popularity, vote_average, vote_count]) AS v
    FROM stored_movies),
measured AS (
    SELECT i, j, count(*) AS n, {_PEARSON} AS correlation
    FROM (SELECT a.no AS i, b.no AS j, a.v AS x, b.v AS y
          FROM amounts a JOIN amounts b USING (movie_id))
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY i, j),
strongest AS (
    SELECT i, j, true AS marked FROM measured WHERE i < j AND correlation IS NOT NULL
    ORDER BY abs(correlation) DESC, i, j LIMIT 1)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n_pairs, correlation,
    marked IS NOT NULL AS is_strongest
FROM (SELECT range // 6 AS i, range % 6 AS j FROM range(36))
JOIN columns a ON a.no = i JOIN columns b ON b.no = j
LEFT JOIN measured USING (i, j) LEFT JOIN strongest USING (i, j)"""

_BOX_PLOT_CTE = """
boxed AS (
    SELECT *, quantile_cont(amount, 0.25) OVER w AS q1, median(amount) OVER w AS middle,
        quantile_cont(amount, 0.75) OVER w AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM stored_movies
    UNPIVOT (amount FOR column_name IN (runtime, budget, revenue, popularity))
    WINDOW w AS (PARTITION BY column_name))"""

BOX_STATISTICS = f"""
WITH {_BOX_PLOT_CTE}
SELECT column_name, count(amount) AS n_values, q1, middle AS median, q3,
    least(min(amount) FILTER (amount >= low), q1) AS whisker_low,
    greatest(max(amount) FILTER (amount <= high), q3) AS whisker_high,
    count(*) FILTER (amount < low OR amount > high) AS n_outliers
FROM (SELECT unnest(['runtime', 'budget', 'revenue', 'popularity']) AS column_name)
LEFT JOIN boxed USING (column_name) GROUP BY column_name, q1, middle, q3"""

BOX_OUTLIERS = f"""
WITH {_BOX_PLOT_CTE}
SELECT column_name, movie_id, title, amount, if(amount < low, 'low', 'high') AS side,
    if(amount < low, low, high) AS fence
FROM boxed WHERE amount < low OR amount > high"""

DASHBOARD_FIGURES = """
SELECT unnest(['movies', 'avg_rating', 'avg_popularity', 'first_year', 'last_year']) AS figure,
    '' AS item,
    unnest([count(*), avg(vote_average), avg(popularity),
            min(year(release_date)), max(year(release_date))]) AS amount
FROM stored_movies
UNION ALL
SELECT 'movies_per_year', year(release_date)::VARCHAR, count(*)
FROM stored_movies WHERE release_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'movies_per_genre', genre, count(*)
FROM (SELECT unnest(genres) AS genre FROM stored_movies) WHERE genre IS NOT NULL GROUP BY ALL"""

EXPLORE_CATALOG = f"""
WITH matrix AS ({CORRELATION_MATRIX}), genre AS (FROM ({TOP_GENRES}) WHERE place = 1),
votes AS (FROM matrix WHERE column_a = 'vote_count' AND column_b = 'popularity')
SELECT count(*) AS n_movies, avg(vote_average) AS mean_rating,
    median(popularity) AS median_popularity, max(popularity) AS max_popularity,
    median(runtime) AS median_runtime,
    (SELECT genre.genre FROM genre) AS top_genre,
    (SELECT genre.n_movies FROM genre) AS top_genre_count,
    (SELECT release_year FROM ({RELEASES_PER_YEAR}) WHERE is_peak) AS peak_year,
    (SELECT correlation FROM matrix WHERE column_a = 'budget' AND column_b = 'revenue')
        AS budget_revenue_corr,
    (SELECT correlation FROM votes) AS votes_popularity_corr,
    (SELECT {_correlation_strength_sql("correlation")} FROM votes) AS strength,
    (SELECT column_a FROM matrix WHERE is_strongest) AS strongest_a,
    (SELECT column_b FROM matrix WHERE is_strongest) AS strongest_b,
    (SELECT correlation FROM matrix WHERE is_strongest) AS strongest_corr
FROM stored_movies"""
