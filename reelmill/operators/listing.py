"""Extract the movie ids to fetch from landed pages of the popularity listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.ranking import first_per_key, last_per_key, number_rows

# Limits set by the listing API: maximum page number, page size and minimum vote count.
LAST_PAGE = 500
PAGE_SIZE = 20
MIN_LISTED_VOTES = 50

MOVIES_PER_CRAWL = 2000


def get_contiguous_pages(pages: DataFrame) -> DataFrame:
    """Return the latest version of each crawl's pages, stopping at the first missing or empty page.

    The window runs after deduplication, so it processes at most ``LAST_PAGE`` rows per crawl.
    """
    in_range = pages.filter(F.col("page_no").between(1, LAST_PAGE)).select(
        "crawl_id", "page_no", "page_id", F.col("results.id").alias("ids")
    )
    non_empty = last_per_key(in_range, ["crawl_id", "page_no"], ["page_id"]).filter(
        F.size("ids") > 0
    )
    row_number = F.row_number().over(Window.partitionBy("crawl_id").orderBy("page_no"))
    contiguous = non_empty.withColumn(
        "unbroken", row_number == F.col("page_no")
    ).filter("unbroken")
    return contiguous.select("crawl_id", "page_no", "ids")


def id_lists(pages: DataFrame, n_movies: int = MOVIES_PER_CRAWL) -> DataFrame:
    """Return the first ``n_movies`` distinct ids of each crawl, in listing order."""
    entries = get_contiguous_pages(pages).select(
        "crawl_id", "page_no", F.posexplode("ids").alias("slot", "movie_id")
    )
    deduplicated = first_per_key(
        entries.dropna(), ["crawl_id", "movie_id"], ["page_no", "slot"]
    )
    list_pos = F.row_number().over(
        Window.partitionBy("crawl_id").orderBy("page_no", "slot")
    )
    ranked = deduplicated.select(
        "crawl_id", list_pos.alias("list_pos"), "movie_id", "page_no"
    )
    return ranked.filter(F.col("list_pos") <= n_movies)


def extend_id_lists(
    saved_lists: DataFrame, pages: DataFrame, n_movies: int
) -> DataFrame:
    """Keep saved lists with at least ``n_movies`` ids and build the others from ``pages``."""
    complete_crawls = saved_lists.filter(F.col("list_pos") == n_movies).select(
        "crawl_id"
    )
    complete_lists = saved_lists.join(complete_crawls, "crawl_id", "left_semi")
    return complete_lists.unionByName(
        id_lists(pages.join(complete_crawls, "crawl_id", "left_anti"), n_movies)
    )


def get_requested_ids(crawl_lists: DataFrame) -> DataFrame:
    """Deduplicate ids across crawls, keeping the crawl and position of the first occurrence."""
    positions = crawl_lists.select("movie_id", "crawl_id", "list_pos")
    return first_per_key(positions, ["movie_id"], ["crawl_id", "list_pos"])


def rank_in_listing_order(
    records: DataFrame, min_votes: int = MIN_LISTED_VOTES
) -> DataFrame:
    """Filter, rank and paginate raw records as the listing API would. Ids must be unique."""
    eligible = records.filter(
        (F.col("vote_count") >= min_votes) & ~F.col("adult").eqNullSafe(True)
    )
    movies = eligible.select(
        F.col("id").alias("movie_id"), "title", "popularity", "vote_count"
    )
    ranked = number_rows(
        movies, [F.desc_nulls_last("popularity"), "movie_id"], "list_pos"
    )
    return ranked.withColumn("page_no", F.expr(f"(list_pos - 1) div {PAGE_SIZE} + 1"))
