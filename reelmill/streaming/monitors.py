"""Monitoring streams that process each distinct response once.

Deduplication state is keyed by response id, which is evenly distributed even for hot movies.
Responses are projected to a few result columns before deduplication to avoid shuffling bodies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.dates import to_utc_date
from reelmill.operators import details
from reelmill.operators.classifiers import LOGISTIC_REGRESSION
from reelmill.operators.cleaning import clean_rows
from reelmill.operators.engagement import LABEL_COLUMN, with_label
from reelmill.operators.features import with_features
from reelmill.operators.quality import build_inconsistency_checks
from reelmill.operators.raw_catalog import flatten
from reelmill.plans.classification import production_classifier
from reelmill.sources.workspace import Workspace
from reelmill.streaming.runner import FILES_PER_BATCH, landing_replies, run


def stream_quality_by_day(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return a table of the seven inconsistency counts per UTC fetch day."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("quality_by_day")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)

    daily_counts = _aggregate_daily_quality(landing_replies(workspace, files_per_batch))
    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    run(writer, workspace, "quality_by_day", every)
    if not table.exists():
        return _aggregate_daily_quality(
            workspace.delivered("detail_responses").limit(0)
        )
    return table.read()


def stream_engagement_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append a score for each valid response with a title, and return the scores table.

    Scoring uses the saved logistic regression model fitted on all movies, which is trained before
    the stream starts if it is missing. Spark's file sink commits each batch exactly once.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    classifier, threshold = production_classifier(workspace, LOGISTIC_REGRESSION)
    responses = landing_replies(workspace, files_per_batch)
    records = flatten(
        details.parse_responses(details.filter_valid_responses(responses)),
        "response_id",
    )
    labelled = with_label(with_features(clean_rows(records)), threshold)
    scored = classifier.score(labelled, ["response_id", "movie_id", LABEL_COLUMN])
    scored = scored.withColumnRenamed("score", "probability").dropDuplicates(
        ["response_id"]
    )

    path = (workspace.work / "appended" / "engagement_scores").path
    run(
        scored.writeStream.format("parquet").option("path", path),
        workspace,
        "scores",
        every,
    )
    return spark.read.schema(scored.schema).parquet(path)


def _aggregate_daily_quality(responses: DataFrame) -> DataFrame:
    records = flatten(
        details.parse_responses(details.filter_valid_responses(responses)),
        "response_id",
        "fetched_at",
    )
    checks = build_inconsistency_checks(today=to_utc_date("fetched_at"))
    flags = [condition.alias(name) for name, condition in checks.items()]
    return (
        records.select(
            "response_id", to_utc_date("fetched_at").alias("fetch_day"), *flags
        )
        .dropDuplicates(["response_id"])
        .groupBy("fetch_day")
        .agg(
            F.count("*").alias("n_records"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
