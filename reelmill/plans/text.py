"""Jobs that compute and summarize TF-IDF vectors for overviews and keywords."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.lists import explode_distinct
from reelmill.functions.text import keyword_tokens
from reelmill.operators import tfidf, top_terms
from reelmill.operators.encoding import fit_keyword_vocabularies
from reelmill.operators.projection import project_to_plane
from reelmill.operators.tfidf import (
    MAX_FEATURES,
    MAX_NGRAM,
    MIN_NGRAM,
    VocabularySettings,
    Vocabulary,
)
from reelmill.plans.features import load_movie_features, get_movies_version
from reelmill.plans.ingest import get_unstored_records
from reelmill.session import concurrently, materialize, ensure_min_partitions
from reelmill.sources.workspace import Workspace

# Vocabulary settings compared in the TF-IDF experiments.
EXPERIMENTS = (
    VocabularySettings(max_features=1000, max_ngram=1),
    VocabularySettings(max_features=5000, max_ngram=1),
    VocabularySettings(max_features=5000, max_ngram=2),
    VocabularySettings(max_features=10000, max_ngram=2),
)
TOP_TERMS = 15
TERMS_PER_GROUP = 10

VOCABULARY_TABLE = "overview_vocabulary"
VECTORS_MODEL = "overview_vectors"


def vectorize_overviews(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    max_features: int = MAX_FEATURES,
    min_ngram: int = MIN_NGRAM,
    max_ngram: int = MAX_NGRAM,
) -> DataFrame:
    """Save the overview TF-IDF vectors and their vocabulary, and return the weights by term.

    Also writes reports on empty overviews, the experiments, the matrix shape and the top terms.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    source = get_movies_version(workspace)
    settings = VocabularySettings(max_features, max_ngram, min_ngram)
    longest_ngram = max(config.max_ngram for config in (*EXPERIMENTS, settings))
    terms = materialize(_load_overview_terms(workspace, longest_ngram))
    n_movies = terms.count()
    vocabularies = _fit_vocabularies(terms, n_movies, [*EXPERIMENTS, settings])
    vocabulary = vocabularies[settings]
    experiment_vocabularies = {config: vocabularies[config] for config in EXPERIMENTS}

    def publish_and_report() -> DataFrame:
        published_df = _publish_vectors(workspace, terms, vocabulary, source, settings)
        workspace.reports(
            tfidf_shape=top_terms.matrix_shape(published_df, vocabulary),
            tfidf_top_terms=top_terms.heaviest_terms(
                published_df, vocabulary, TOP_TERMS
            ),
        )
        return published_df

    def report_inputs() -> None:
        workspace.reports(
            empty_overviews=tfidf.count_empty_overviews(
                tfidf.normalize_overviews(load_movie_features(workspace))
            ),
            tfidf_experiments=top_terms.compare_vocabularies(
                terms, experiment_vocabularies, n_movies, TERMS_PER_GROUP
            ),
        )

    vectors_df, _ = concurrently(spark, [publish_and_report, report_inputs])
    return top_terms.weights_by_term(vectors_df, vocabulary)


def clean_overviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize each overview to lowercase words and report how many end up empty."""
    workspace = Workspace(spark, data_dir, work_dir)
    cleaned_df = tfidf.normalize_overviews(load_movie_features(workspace))
    workspace.report("empty_overviews", tfidf.count_empty_overviews(cleaned_df))
    return cleaned_df


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the overview vocabulary, with counts and inverse document frequencies."""
    workspace = Workspace(spark, data_dir, work_dir)
    source = get_movies_version(workspace)
    vocabulary_df = (
        _fit_vocabulary(workspace, _load_overview_terms(workspace))
        .to_frame(spark)
        .coalesce(1)
    )
    return workspace.table(VOCABULARY_TABLE).replace(vocabulary_df, source=source)


def tfidf_top_terms(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    limit: int = TOP_TERMS,
) -> DataFrame:
    """Return the terms with the highest total TF-IDF weight across all overviews."""
    workspace = Workspace(spark, data_dir, work_dir)
    terms = _load_overview_terms(workspace)
    vocabulary = _fit_vocabulary(workspace, terms)
    return top_terms.heaviest_terms(vocabulary.vectorize(terms), vocabulary, limit)


def tfidf_experiments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare four TF-IDF configurations by matrix shape, density and top terms."""
    workspace = Workspace(spark, data_dir, work_dir)
    terms = _load_overview_terms(workspace)
    n_movies = load_movie_features(workspace).count()
    vocabularies = _fit_vocabularies(terms, n_movies, EXPERIMENTS)
    return top_terms.compare_vocabularies(
        terms, vocabularies, n_movies, TERMS_PER_GROUP
    )


def genre_top_terms(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    per_genre: int = TERMS_PER_GROUP,
) -> DataFrame:
    """Return the overview terms with the highest mean TF-IDF weight for each genre."""
    workspace = Workspace(spark, data_dir, work_dir)
    terms = _load_overview_terms(workspace, carried=["genres"])
    vocabulary = _fit_vocabulary(workspace, terms)
    genre_vectors_df = vocabulary.vectorize(terms).select(
        explode_distinct("genres").alias("genre"), "vector"
    )
    return top_terms.typical_terms(genre_vectors_df, vocabulary, "genre", per_genre)


def overview_projection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Project each movie's overview vector to two dimensions."""
    vectors_df, vocabulary = get_or_create_vectors(Workspace(spark, data_dir, work_dir))
    return project_to_plane(vectors_df, vocabulary.width)


def vectorize_new_overviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for the overviews of new movies using the saved vocabulary.

    A missing or stale vocabulary is first fitted on the current store, never on the new movies.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vocabulary_table = workspace.table(VOCABULARY_TABLE)
    if not vocabulary_table.stems_from(get_movies_version(workspace)):
        tfidf_vocabulary(spark, data_dir, workspace.work.path)
    vocabulary = Vocabulary.from_frame(vocabulary_table.read())
    new_movies_df = get_unstored_records(workspace).select("movie_id", "overview")
    terms = tfidf.extract_overview_terms(
        new_movies_df, workspace.stop_words(), vocabulary.max_ngram
    )
    return top_terms.weights_by_term(vocabulary.vectorize(terms), vocabulary)


def keyword_tfidf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for each movie's keyword tokens, as encoded for the classifiers."""
    movies_df = load_movie_features(Workspace(spark, data_dir, work_dir))
    (vocabulary,) = fit_keyword_vocabularies(movies_df, [F.lit(True)])
    tokens_df = movies_df.select("movie_id", keyword_tokens("keywords").alias("terms"))
    return top_terms.weights_by_term(vocabulary.vectorize(tokens_df), vocabulary)


def get_or_create_vectors(
    workspace: Workspace, settings: VocabularySettings | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return the saved (movie_id, vector) rows and their vocabulary.

    Both are rebuilt if they are missing, derive from an older store version, or were built with
    different ``settings``. Defaults to the saved settings.
    """
    model = workspace.model(VECTORS_MODEL)
    source = get_movies_version(workspace)
    saved_settings = VocabularySettings(*model.notes().get("settings", ()))
    settings = settings or saved_settings
    if settings != saved_settings or not model.stems_from(source):
        terms = _load_overview_terms(workspace, settings.max_ngram)
        vocabulary = _fit_vocabulary(workspace, terms, settings)
        return (
            _publish_vectors(workspace, terms, vocabulary, source, settings),
            vocabulary,
        )
    folder = model.current()
    return folder.read_rows("vectors"), Vocabulary.from_frame(
        folder.read_rows("vocabulary")
    )


def _publish_vectors(
    workspace: Workspace,
    terms: DataFrame,
    vocabulary: Vocabulary,
    source: str | None,
    settings: VocabularySettings,
) -> DataFrame:
    """Publish the vectors atomically with the vocabulary needed to interpret them."""
    vocabulary_df = vocabulary.to_frame(workspace.spark).coalesce(1)
    with workspace.model(VECTORS_MODEL).new_version(
        source=source, settings=settings
    ) as folder:
        writes = [
            lambda: folder.write_rows("vectors", vocabulary.vectorize(terms)),
            lambda: folder.write_rows("vocabulary", vocabulary_df),
            lambda: workspace.table(VOCABULARY_TABLE).replace(
                vocabulary_df, source=source
            ),
        ]
        return concurrently(workspace.spark, writes)[0]


def _load_overview_terms(
    workspace: Workspace, max_ngram: int = MAX_NGRAM, carried: Sequence[str] = ()
) -> DataFrame:
    movies_df = ensure_min_partitions(
        load_movie_features(workspace).select("movie_id", "overview", *carried)
    )
    return tfidf.extract_overview_terms(movies_df, workspace.stop_words(), max_ngram)


def _fit_vocabulary(
    workspace: Workspace,
    terms: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
) -> Vocabulary:
    n_movies = load_movie_features(workspace).count()
    return tfidf.choose_vocabulary(
        tfidf.count_terms_with_min_df(terms), n_movies, settings
    )


def _fit_vocabularies(
    terms: DataFrame, n_movies: int, settings: Sequence[VocabularySettings]
) -> dict[VocabularySettings, Vocabulary]:
    """Fit a vocabulary for each distinct configuration, computing term counts only once."""
    counts_df = materialize(tfidf.count_terms_with_min_df(terms))
    unique_configs = list(dict.fromkeys(settings))
    fit_actions = [
        partial(tfidf.choose_vocabulary, counts_df, n_movies, config)
        for config in unique_configs
    ]
    return dict(zip(unique_configs, concurrently(terms.sparkSession, fit_actions)))
