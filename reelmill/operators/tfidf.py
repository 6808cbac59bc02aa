"""TF-IDF vectors: overview tokenization, vocabulary fitting and term weighting.

A weight is the term's count in the movie times ln((1 + N) / (1 + df)) + 1, and every vector is
L2-normalized. Fitting shuffles only per-task term counts. The vocabulary size is bounded by
``max_features``, so weighting needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.numbers import percentage
from reelmill.functions.text import tokenize_overview, plain_words, word_ngrams
from reelmill.session import create_local_dataframe

MAX_FEATURES = 5000
MIN_NGRAM = 1
MAX_NGRAM = 2
MIN_MOVIES_PER_TERM = 2

# Longer stop word lists are applied with an anti join instead of being serialized with the tasks.
MAX_SHIPPED_STOP_WORDS = 10_000

_VOCABULARY_SCHEMA = (
    "term string, term_index int, occurrences bigint, df bigint, idf double"
)


class VocabularySettings(NamedTuple):
    """Maximum vocabulary size and n-gram range."""

    max_features: int = MAX_FEATURES
    max_ngram: int = MAX_NGRAM
    min_ngram: int = MIN_NGRAM


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code-point order with their counts and inverse document frequencies."""

    terms: list[str]
    occurrences: list[int]
    df: list[int]
    idf: list[float]

    @classmethod
    def from_counts(
        cls, counts: Sequence[tuple[str, int, int]], n_movies: int
    ) -> "Vocabulary":
        """Build a vocabulary from (term, occurrences, df) rows counted over ``n_movies``."""
        terms, occurrences, doc_freqs = (
            [row[idx] for row in sorted(counts)] for idx in range(3)
        )
        return cls(
            terms,
            occurrences,
            doc_freqs,
            [math.log((1 + n_movies) / (1 + n)) + 1 for n in doc_freqs],
        )

    @classmethod
    def from_frame(cls, vocabulary_df: DataFrame) -> "Vocabulary":
        table = vocabulary_df.toArrow().sort_by("term_index")
        return cls(
            *(table[name].to_pylist() for name in ("term", "occurrences", "df", "idf"))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.terms, range(len(self.terms)), self.occurrences, self.df, self.idf
        )
        return create_local_dataframe(spark, rows, _VOCABULARY_SCHEMA)

    @property
    def width(self) -> int:
        """The vector size. MLlib has no empty vectors, so an empty vocabulary gives a single zero."""
        return max(1, len(self.terms))

    @property
    def max_ngram(self) -> int:
        """The number of words in the longest term."""
        return max((term.count(" ") + 1 for term in self.terms), default=1)

    def vectorize(
        self, documents: DataFrame, terms: str = "terms", output_col: str = "vector"
    ) -> DataFrame:
        """Replace a column of term arrays with TF-IDF vectors, ignoring out-of-vocabulary terms."""
        counts_df = with_term_frequencies(documents, terms, self.terms).drop(terms)
        return with_tfidf_weights(counts_df, self.idf, output_col).drop("_counts")


def with_term_frequencies(
    documents: DataFrame, input_col: str, terms: list[str]
) -> DataFrame:
    """Add ``_counts``, a vector with the frequency of each of ``terms`` in an array column."""
    # from_vocabulary makes two JVM calls per term. Terms have no newlines, so send them in one call.
    jvm = documents.sparkSession._jvm
    java_terms = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms))
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    return (
        vectorizer.setInputCol(input_col).setOutputCol("_counts").transform(documents)
    )


def with_tfidf_weights(
    counts_df: DataFrame, idf: list[float], output_col: str
) -> DataFrame:
    """Add the L2-normalized element-wise product of ``_counts`` and ``idf``."""
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(idf or [0.0]))
    weighted_df = (
        scaler.setInputCol("_counts").setOutputCol("_weights").transform(counts_df)
    )
    return (
        Normalizer(inputCol="_weights", outputCol=output_col)
        .transform(weighted_df)
        .drop("_weights")
    )


def normalize_overviews(movies: DataFrame) -> DataFrame:
    """Normalize each overview to plain lowercase words and flag empty results."""
    normalized_df = movies.select(
        "movie_id", plain_words("overview").alias("clean_text")
    )
    return normalized_df.withColumn("is_empty", F.col("clean_text") == "")


def count_empty_overviews(normalized_df: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of empty ``normalize_overviews`` results."""
    n_movies = F.count("*")
    n_empty = F.count_if("is_empty")
    pct_empty = percentage(n_empty, n_movies)
    return normalized_df.agg(
        n_movies.alias("n_movies"),
        n_empty.alias("n_empty"),
        pct_empty.alias("pct_empty"),
    )


def extract_overview_terms(
    movies: DataFrame, stop_words: DataFrame, max_ngram: int = MAX_NGRAM
) -> DataFrame:
    """Replace ``overview`` with ``terms``: its tokens and n-grams after stop word removal."""
    tokenized_df = movies.withColumn("_tokens", tokenize_overview("overview"))
    filtered_df = _remove_stop_words(tokenized_df, stop_words, "_words")
    terms = F.concat(
        "_words", *(word_ngrams(F.col("_words"), n) for n in range(2, max_ngram + 1))
    )
    return filtered_df.select(*movies.columns, terms.alias("terms")).drop("overview")


def _remove_stop_words(
    tokenized_df: DataFrame, stop_words: DataFrame, name: str
) -> DataFrame:
    words = [row.word for row in stop_words.take(MAX_SHIPPED_STOP_WORDS + 1)]
    if len(words) <= MAX_SHIPPED_STOP_WORDS:
        return tokenized_df.withColumn(
            name, F.filter("_tokens", lambda token: ~token.isin(words))
        )
    filtered_df = (
        tokenized_df.select(
            "movie_id", F.posexplode("_tokens").alias("position", "word")
        )
        .join(stop_words, "word", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word")))["word"].alias(
                name
            )
        )
    )
    return tokenized_df.join(filtered_df, "movie_id", "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def count_terms(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the total ``occurrences`` and document frequency (``df``) of each term in ``terms``.

    Each row's terms are sorted, and only a term's last occurrence counts toward ``df``. This gives
    both counts in one aggregation and avoids a shuffle by row and term.
    """
    sorted_df = documents.select(*by, F.sort_array("terms").alias("terms"))
    adjacent_pairs = F.arrays_zip("terms", F.slice("terms", 2, F.size("terms")))
    is_last_occurrence = ~F.col("term").eqNullSafe(F.col("next_term"))
    return (
        sorted_df.select(*by, F.inline(adjacent_pairs).alias("term", "next_term"))
        .groupBy(*by, "term")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_last_occurrence).alias("df"),
        )
    )


def term_frequency_order() -> list[Column | str]:
    """Return the sort order that ranks ``count_terms`` rows for vocabulary selection."""
    return [F.desc("occurrences"), "term"]


def count_terms_with_min_df(documents: DataFrame) -> DataFrame:
    """Return the ``count_terms`` rows that meet the minimum document frequency."""
    return count_terms(documents).filter(F.col("df") >= MIN_MOVIES_PER_TERM)


def choose_vocabulary(
    counts: DataFrame, n_movies: int, settings: VocabularySettings
) -> Vocabulary:
    """Build a vocabulary from the ``max_features`` most frequent terms in the n-gram range."""
    if not 1 <= settings.min_ngram <= settings.max_ngram:
        raise ValueError(f"{settings} allows no term")
    in_ngram_range = F.size(F.split("term", " ")).between(
        settings.min_ngram, settings.max_ngram
    )
    ranked_df = counts.filter(in_ngram_range).orderBy(*term_frequency_order())
    top_terms = ranked_df.limit(settings.max_features).toArrow()
    return Vocabulary.from_counts(list(zip(*top_terms.to_pydict().values())), n_movies)
