"""Parse landed detail responses into nested movie records and audit fetch outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions import replies
from reelmill.functions.dates import to_utc_date
from reelmill.operators.ranking import first_per_key, last_per_key
from reelmill.schemas import FETCH_ORDER


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a movie record, leaving their bodies unparsed."""
    return responses.filter(replies.is_valid_response()).select(
        "movie_id", *FETCH_ORDER, "body"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse valid responses into nested records, taking the id from the request, not the body."""
    parsed = responses.withColumn("record", replies.parse_movie_record("body"))
    return parsed.select(F.col("movie_id").alias("id"), "record.*", *FETCH_ORDER)


def get_all_records(responses: DataFrame) -> DataFrame:
    """Return one record per valid response, deduplicated by ``response_id``."""
    return parse_responses(
        filter_valid_responses(responses).dropDuplicates(["response_id"])
    )


def get_latest_records(responses: DataFrame) -> DataFrame:
    """Return the latest valid record for each movie. Only the selected bodies are parsed."""
    return parse_responses(
        last_per_key(filter_valid_responses(responses), ["movie_id"], FETCH_ORDER)
    )


def get_earliest_records(responses: DataFrame) -> DataFrame:
    """Return the earliest valid record for each movie."""
    return parse_responses(
        first_per_key(filter_valid_responses(responses), ["movie_id"], FETCH_ORDER)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response, with its outcome in place of its body."""
    columns = ["response_id", "movie_id", "fetched_at", "attempt", "http_status"]
    return responses.select(*columns, replies.outcome().alias("outcome")).distinct()


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that contain no record, with the failure reason."""
    failures = classify_responses(responses).filter(F.col("outcome") != "ok")
    return failures.withColumnRenamed("outcome", "reason")


def count_outcomes_by_day(responses: DataFrame) -> DataFrame:
    """Count responses, movies and retries per UTC day and outcome."""
    return (
        classify_responses(responses)
        .groupBy(to_utc_date("fetched_at").alias("fetch_day"), "outcome")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
        )
    )


def get_fetch_outcomes(
    requested_ids: DataFrame, raw_records: DataFrame, responses: DataFrame
) -> DataFrame:
    """Mark each requested id as skipped (already stored), downloaded (valid response) or failed.

    Responses and raw records are reduced to one row per movie before the joins.
    """
    response_stats = (
        classify_responses(responses)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.bool_or(F.col("outcome") == "ok").alias("answered"),
            F.max_by("http_status", F.struct(*FETCH_ORDER)).alias("last_status"),
        )
    )
    existing_ids = (
        raw_records.select(F.col("id").alias("movie_id"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    outcome = F.when(F.col("held"), "skipped").when(F.col("answered"), "downloaded")
    return (
        requested_ids.join(existing_ids, "movie_id", "left")
        .join(response_stats, "movie_id", "left")
        .select(
            "movie_id",
            outcome.otherwise("failed").alias("outcome"),
            F.zeroifnull("n_responses").alias("n_responses"),
            "last_status",
        )
    )
