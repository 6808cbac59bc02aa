"""Jobs that ingest landed listing pages and detail responses into the raw catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import details, listing, raw_catalog
from reelmill.operators.listing import MOVIES_PER_CRAWL
from reelmill.operators.raw_catalog import flatten
from reelmill.operators.skew import prefilter_by_keys
from reelmill.schemas import FETCH_ORDER, MOVIE_COLUMNS, MOVIE_FIELDS
from reelmill.session import materialize, ensure_min_partitions
from reelmill.sources.json_files import read_json_records, write_json_arrays
from reelmill.sources.workspace import Workspace


def discover_movie_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_movies: int = MOVIES_PER_CRAWL,
    force: bool = False,
) -> DataFrame:
    """Build and save an ordered list of distinct movie ids from each crawl's listing pages.

    A saved list that already contains ``n_movies`` ids is reused unless ``force`` is set.
    """
    return _get_or_create_id_lists(
        Workspace(spark, data_dir, work_dir), n_movies, force
    )


def extract_catalog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_movies: int = MOVIES_PER_CRAWL,
    force: bool = False,
) -> DataFrame:
    """Add listed movies missing from the raw catalogue and return id counts by outcome.

    Existing records are unchanged, so a rerun only adds movies that are still missing. With
    ``force``, saved lists and records are ignored and the catalogue is rebuilt from landed data.
    """
    return _extract(Workspace(spark, data_dir, work_dir), n_movies, force)


def extract_catalog_forced(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_movies: int = MOVIES_PER_CRAWL,
) -> DataFrame:
    """Rebuild the raw catalogue from landed data only and return the flattened records."""
    workspace = Workspace(spark, data_dir, work_dir)
    _extract(workspace, n_movies, force=True)
    rebuilt_df = flatten(workspace.raw_movies(), "response_id")
    return rebuilt_df.select("movie_id", "response_id", *MOVIE_FIELDS)


def upsert_raw_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each movie's latest valid response into the raw catalogue.

    Returns the merged records, flattened, with the ``action`` taken for each.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    raw_df = workspace.raw_movies(missing_ok=True)
    existing_df = raw_catalog.get_latest_catalog_records(raw_df).select(*raw_df.columns)
    latest_df = details.get_latest_records(_read_responses(workspace)).withColumn(
        "streamed", F.lit(False)
    )
    max_seq = raw_catalog.get_max_position(raw_df, "ingest_seq")
    updates_df = raw_catalog.assign_positions_after(
        max_seq, latest_df, FETCH_ORDER, "ingest_seq"
    )
    merged_df = workspace.raw_catalog.replace(
        raw_catalog.upsert_records(existing_df, updates_df)
    )
    with_action_df = merged_df.join(
        raw_catalog.get_upsert_actions(raw_df, updates_df), "id"
    )
    return flatten(with_action_df, "action").select("movie_id", "action", *MOVIE_FIELDS)


def load_saved_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest raw catalogue record for each id, flattened."""
    raw_df = Workspace(spark, data_dir, work_dir).raw_movies(missing_ok=True)
    latest_df = flatten(
        raw_catalog.get_latest_catalog_records(raw_df), "ingest_seq", "n_records"
    )
    return latest_df.select("movie_id", "ingest_seq", "n_records", *MOVIE_FIELDS)


def rank_listing_candidates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_votes: int = listing.MIN_LISTED_VOTES,
) -> DataFrame:
    """Rank and paginate the raw catalogue in listing order, most popular first.

    Excludes adult movies and movies with fewer than ``min_votes`` votes.
    """
    raw_df = Workspace(spark, data_dir, work_dir).raw_movies()
    candidates = raw_df.select(
        "id", "ingest_seq", "title", "popularity", "vote_count", "adult"
    )
    return listing.rank_in_listing_order(
        raw_catalog.get_latest_catalog_records(candidates), min_votes
    )


def detail_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_movies: int = MOVIES_PER_CRAWL,
) -> DataFrame:
    """Return the expected extraction outcome for each listed id: skipped, downloaded or failed."""
    workspace = Workspace(spark, data_dir, work_dir)
    requested_ids = listing.get_requested_ids(
        listing.id_lists(workspace.delivered("listing_pages"), n_movies)
    )
    raw_df = workspace.raw_movies(missing_ok=True)
    return details.get_fetch_outcomes(requested_ids, raw_df, _read_responses(workspace))


def parse_detail_responses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse valid responses into flat records and report invalid ones with a failure reason."""
    workspace = Workspace(spark, data_dir, work_dir)
    responses = _read_responses(workspace)
    workspace.report("unusable_responses", details.get_invalid_responses(responses))
    records = flatten(details.get_all_records(responses), *FETCH_ORDER)
    return records.select("response_id", "movie_id", "fetched_at", *MOVIE_FIELDS)


def unusable_responses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the distinct responses that contain no movie record, each with a failure reason."""
    return details.get_invalid_responses(
        _read_responses(Workspace(spark, data_dir, work_dir))
    )


def response_outcomes_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count successful, invalid, not-found, rate-limited and failed responses per day."""
    return details.count_outcomes_by_day(
        _read_responses(Workspace(spark, data_dir, work_dir))
    )


def import_json_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str,
    json_lines: bool = False,
) -> DataFrame:
    """Replace the raw catalogue from a directory of JSON files and return the flattened records.

    Each file contains one JSON array or, with ``json_lines``, one record per line, which makes it
    splittable across tasks. A malformed file fails the job and leaves the catalogue unchanged.
    """
    records = read_json_records(spark, json_dir, json_lines)
    catalog = Workspace(spark, data_dir, work_dir).adopt_raw_movies(records)
    return flatten(catalog, "ingest_seq").select("ingest_seq", *MOVIE_COLUMNS)


def export_json_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the raw catalogue as JSON array files and return the record count."""
    workspace = Workspace(spark, data_dir, work_dir)
    records = workspace.raw_movies()
    with workspace.export("raw_movies").new_version() as output_dir:
        write_json_arrays(records, output_dir.path)
    return records.agg(F.count("*").alias("n_records"))


def get_unstored_records(workspace: Workspace) -> DataFrame:
    """Return the latest landed record of each movie not in the store, flattened but not cleaned."""
    latest_df = flatten(details.get_latest_records(_read_responses(workspace)))
    return latest_df.join(workspace.stored_movies(), "movie_id", "left_anti")


def _read_responses(workspace: Workspace) -> DataFrame:
    return ensure_min_partitions(workspace.delivered("detail_responses"))


def _get_or_create_id_lists(
    workspace: Workspace, n_movies: int, force: bool
) -> DataFrame:
    table = workspace.table("id_lists")
    pages = workspace.delivered("listing_pages")
    if table.exists() and not force:
        id_lists = listing.extend_id_lists(table.read(), pages, n_movies)
    else:
        id_lists = listing.id_lists(pages, n_movies)
    return table.replace(id_lists).filter(F.col("list_pos") <= n_movies)


def _extract(workspace: Workspace, n_movies: int, force: bool) -> DataFrame:
    raw_df = workspace.raw_movies(missing_ok=True)
    if force:
        raw_df = raw_df.limit(0)
    requested_ids = listing.get_requested_ids(
        _get_or_create_id_lists(workspace, n_movies, force)
    )
    missing_ids = materialize(
        requested_ids.join(
            raw_catalog.get_catalog_ids(raw_df), F.expr("movie_id = id"), "anti"
        )
    )

    responses = prefilter_by_keys(
        _read_responses(workspace), missing_ids.select("movie_id")
    )
    fetched_df = details.get_latest_records(responses).join(
        missing_ids, F.expr("movie_id = id")
    )
    max_seq = raw_catalog.get_max_position(raw_df, "ingest_seq")
    new_df = raw_catalog.assign_positions_after(
        max_seq, fetched_df, ["crawl_id", "list_pos"], "ingest_seq"
    )

    existing_df = raw_catalog.get_latest_catalog_records(raw_df).select(*raw_df.columns)
    catalog = workspace.raw_catalog.replace(
        existing_df.union(
            new_df.withColumn("streamed", F.lit(False)).select(*raw_df.columns)
        )
    )
    return workspace.report(
        "extraction", raw_catalog.extraction_counts(catalog, requested_ids, max_seq)
    )
