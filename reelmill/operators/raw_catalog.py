"""The raw catalog: nested, uncleaned movie records in ingestion order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.lists import names
from reelmill.operators.ranking import Ordering, last_per_key, number_rows
from reelmill.schemas import MOVIE_COLUMNS


def flatten(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten nested records into the movie columns plus ``passthrough_cols``, without cleaning."""
    flat_df = records.withColumns(
        {
            "movie_id": F.col("id"),
            "genres": names("genres"),
            "keywords": names("keywords.keywords"),
        }
    )
    return flat_df.select(*MOVIE_COLUMNS, *passthrough_cols)


def get_latest_catalog_records(raw_df: DataFrame) -> DataFrame:
    """Return the latest record and the record count for each non-null id."""
    valid_df = raw_df.filter(F.col("id").isNotNull())
    return last_per_key(
        valid_df, ["id"], ["ingest_seq"], F.count("*").alias("n_records")
    )


def get_catalog_ids(raw_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in the catalog."""
    return raw_df.select("id").dropna().distinct()


def get_max_position(df: DataFrame, position_col: str) -> int:
    """Return the maximum of ``position_col``, or 0 if the table is empty."""
    return df.agg(F.max(position_col)).first()[0] or 0


def assign_positions_after(
    offset: int, df: DataFrame, order_by: Ordering, position_col: str
) -> DataFrame:
    """Assign consecutive positions to the rows, starting at ``offset + 1``."""
    numbered_df = number_rows(df.drop(position_col), order_by, position_col)
    return numbered_df.withColumn(position_col, F.col(position_col) + offset)


def upsert_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert by id, replacing matched records in full and inserting the rest.

    Both inputs must have unique ids and an ``ingest_seq``. An updated movie keeps its position.
    """
    existing_seq_df = existing_df.select("id", F.col("ingest_seq").alias("earlier_seq"))
    position = F.coalesce("earlier_seq", "ingest_seq")
    upserts_df = incoming_df.join(existing_seq_df, "id", "left").withColumn(
        "ingest_seq", position
    )
    unchanged_df = existing_df.join(incoming_df, "id", "left_anti")
    return unchanged_df.unionByName(upserts_df.drop("earlier_seq")).select(
        *existing_df.columns
    )


def get_upsert_actions(raw_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return whether ``upsert_records`` would insert, update or keep each id."""
    existing_ids = get_catalog_ids(raw_df).withColumn("held", F.lit(True))
    joined_df = existing_ids.join(
        incoming_df.select("id", F.lit(True).alias("fresh")), "id", "full"
    )
    action = (
        F.when(F.isnull("held"), "inserted")
        .when(F.col("fresh"), "updated")
        .otherwise("kept")
    )
    return joined_df.select("id", action.alias("action"))


def extraction_counts(
    catalog: DataFrame, requested_ids: DataFrame, watermark: int
) -> DataFrame:
    """Count extraction outcomes in one row. Records with ``ingest_seq > watermark`` are new."""
    records = catalog.select(F.col("id").alias("movie_id"), "ingest_seq")
    joined_df = records.join(
        requested_ids.select("movie_id", F.lit(True).alias("wanted")),
        "movie_id",
        "full",
    )
    position = F.col("ingest_seq")
    return joined_df.agg(
        F.count_if(position > watermark).alias("downloaded"),
        F.count_if(F.col("wanted") & (position <= watermark)).alias("skipped"),
        F.count_if(position.isNull()).alias("failed"),
        F.count("wanted").alias("total_ids"),
        F.count(position).alias("movies_in_file"),
    )
