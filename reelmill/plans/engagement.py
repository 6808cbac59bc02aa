"""Jobs for the high-engagement label that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.numbers import percentage
from reelmill.operators import engagement, metrics
from reelmill.operators.encoding import INPUT_COLUMNS, InputEncoding
from reelmill.operators.engagement import (
    HIGH_ENGAGEMENT_QUANTILE,
    LABEL_COLUMN,
    N_FOLDS,
    TEST_FRACTION,
)
from reelmill.operators.summaries import summarize
from reelmill.plans.features import load_movie_features
from reelmill.session import SEED, materialize
from reelmill.sources.workspace import Workspace

BASELINE_PREDICTORS = ("runtime", "budget", "revenue", "popularity", "vote_average")


def engagement_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    quantile: float = HIGH_ENGAGEMENT_QUANTILE,
) -> DataFrame:
    """Label each movie as high engagement if its vote count reaches the exact ``quantile``."""
    movies = load_movie_features(Workspace(spark, data_dir, work_dir)).select(
        "movie_id", "vote_count"
    )
    threshold = engagement.compute_vote_threshold(movies, quantile)
    labelled_df = engagement.with_label(movies, threshold)
    positive_pct = labelled_df.agg(
        percentage(F.sum(LABEL_COLUMN), F.count("*"))
    ).scalar()
    constants = {
        "threshold": F.lit(threshold).cast("double"),
        "positive_pct": positive_pct,
    }
    return labelled_df.withColumns(constants)


def approx_engagement_threshold(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    quantile: float = HIGH_ENGAGEMENT_QUANTILE,
) -> DataFrame:
    """Estimate the vote threshold in one scan, and count the movies it would label positive."""
    movies = load_movie_features(Workspace(spark, data_dir, work_dir))
    return engagement.estimate_threshold(movies, quantile)


def engagement_by_segment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the high-engagement rate by genre, language, decade and runtime category."""
    return engagement.positive_rate_by_segment(
        _load_labelled_movies(Workspace(spark, data_dir, work_dir))
    )


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the movies into training and test sets, stratified by label."""
    labels = _load_labelled_movies(Workspace(spark, data_dir, work_dir)).select(
        "movie_id", LABEL_COLUMN
    )
    return engagement.with_train_test_split(labels, test_share, seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign the movies to cross-validation folds, stratified by label."""
    labels = _load_labelled_movies(Workspace(spark, data_dir, work_dir)).select(
        "movie_id", LABEL_COLUMN
    )
    return engagement.with_folds(labels, n_folds, seed)


def encode_model_inputs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the classifiers' input encoding, and return each movie's features by name."""
    workspace = Workspace(spark, data_dir, work_dir)
    movies = materialize(
        load_movie_features(workspace).select("movie_id", *INPUT_COLUMNS)
    )
    encoding = InputEncoding.learn(movies)
    with workspace.model("input_encoding").new_version() as version_dir:
        encoding.save(version_dir)
    return encoding.amounts(movies)


def baseline_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate five single-column engagement predictors as baselines for the classifiers.

    Each baseline uses the column value as its score and predicts label 1 for the top quartile.
    """
    movies = load_movie_features(Workspace(spark, data_dir, work_dir))
    summaries = summarize(
        movies, ["vote_count", *BASELINE_PREDICTORS], [HIGH_ENGAGEMENT_QUANTILE]
    )
    thresholds = {
        name: summary.quantiles[HIGH_ENGAGEMENT_QUANTILE]
        for name, summary in summaries.items()
    }
    prediction_structs = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.col(name).alias("score"),
            (F.col(name) >= F.lit(thresholds[name])).cast("int").alias("prediction"),
        )
        for name in BASELINE_PREDICTORS
    ]
    labelled_df = engagement.with_label(movies, thresholds["vote_count"])
    predictions = labelled_df.select(
        LABEL_COLUMN, F.inline(F.array(*prediction_structs))
    ).dropna(subset="score")
    return metrics.compare(predictions, "predictor", BASELINE_PREDICTORS)


def _load_labelled_movies(workspace: Workspace) -> DataFrame:
    movies = load_movie_features(workspace)
    return engagement.with_label(movies, engagement.compute_vote_threshold(movies))
