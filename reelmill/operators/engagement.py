"""High-engagement labelling and stratified splits for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.numbers import percentage
from reelmill.operators.ranking import number_rows
from reelmill.operators.summaries import SKETCH_ACCURACY, exact_quantile
from reelmill.session import SEED

LABEL_COLUMN = "high_engagement"

# Movies with a vote count at or above this quantile are labelled 1.
HIGH_ENGAGEMENT_QUANTILE = 0.75

TEST_FRACTION = 0.2
N_FOLDS = 5


def compute_vote_threshold(
    movies: DataFrame, quantile: float = HIGH_ENGAGEMENT_QUANTILE
) -> float | None:
    """Return the exact vote count threshold for high engagement, or None if there are no counts."""
    return exact_quantile(movies, "vote_count", quantile)


def with_label(movies: DataFrame, threshold: float | None) -> DataFrame:
    """Add the binary label. Movies with a null vote count are labelled 0."""
    meets_threshold = F.col("vote_count") >= F.lit(threshold).cast("double")
    return movies.withColumn(LABEL_COLUMN, meets_threshold.eqNullSafe(True).cast("int"))


def estimate_threshold(
    movies: DataFrame, quantile: float = HIGH_ENGAGEMENT_QUANTILE
) -> DataFrame:
    """Return one row with an approximate threshold and the exact number of movies that meet it."""
    approx_quantile = F.percentile_approx("vote_count", quantile, SKETCH_ACCURACY)
    threshold = F.lit(movies.agg(approx_quantile).first()[0]).cast("bigint")
    return movies.agg(
        F.count("*").alias("n_movies"),
        F.count("vote_count").alias("n_values"),
        threshold.alias("threshold"),
        F.count_if(F.col("vote_count") >= threshold).alias("n_positive"),
    )


def positive_rate_by_segment(labelled: DataFrame) -> DataFrame:
    """Compute the positive rate per genre, language, decade and runtime class in a single scan."""

    def build_segment(dimension: str, value: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), value.cast("string").alias("segment")
        )

    segments = F.concat(
        F.transform(
            F.array_distinct("genres"), lambda genre: build_segment("genre", genre)
        ),
        F.array(
            build_segment("language", F.col("original_language")),
            build_segment("decade", F.col("release_decade")),
            build_segment("runtime", F.col("runtime_category")),
        ),
    )
    return (
        labelled.select(LABEL_COLUMN, F.inline_outer(segments))
        .dropna(subset="segment")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("n_movies"), F.sum(LABEL_COLUMN).alias("n_positive"))
        .withColumn("positive_pct", percentage(F.col("n_positive"), F.col("n_movies")))
    )


def _with_stratified_row_number(labelled: DataFrame, seed: int) -> DataFrame:
    """Add a deterministic row number, ordered by label and then by a seeded hash of the movie id.

    Systematic sampling on this number selects the same fraction of each label, to within one
    movie. The numbering uses a range sort, so no single task has to process an entire label.
    """
    return number_rows(
        labelled,
        [LABEL_COLUMN, F.xxhash64("movie_id", F.lit(seed)), "movie_id"],
        "_turn",
    )


def with_train_test_split(
    labelled: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for a random ``test_fraction`` of each label, 'train' for the rest."""
    row_number = F.col("_turn")
    is_test = F.floor(row_number * test_fraction) > F.floor(
        (row_number - 1) * test_fraction
    )
    split = F.when(is_test, "test").otherwise("train")
    return (
        _with_stratified_row_number(labelled, seed)
        .withColumn("split", split)
        .drop("_turn")
    )


def with_folds(
    labelled: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random, 0-based ``fold``. Each label's count differs by at most one across folds."""
    fold = ((F.col("_turn") - 1) % n_folds).cast("int")
    return (
        _with_stratified_row_number(labelled, seed)
        .withColumn("fold", fold)
        .drop("_turn")
    )
