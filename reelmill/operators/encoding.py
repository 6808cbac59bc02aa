"""Encode movie features as model inputs.

An encoding is fitted on one set of movies and can then be applied row by row to any other, so it
also works on streams. Encodings for multiple subsets, such as the training sets of all folds, are
fitted in shared scans.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import keyword_tokens
from reelmill.functions.vectors import get_indices_and_values
from reelmill.operators.categories import Categories
from reelmill.operators.ranking import top_per_group
from reelmill.operators.skew import lookup_join
from reelmill.operators.summaries import Summary, summarize
from reelmill.operators.tfidf import Vocabulary, term_frequency_order, count_terms
from reelmill.session import concurrently, create_local_dataframe
from reelmill.sources.folders import Folder

# Classifier inputs. Never include vote_count: the label is derived from it (target leakage).
NUMERIC_INPUTS = (
    "runtime",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "release_year",
    "release_month",
    "release_decade",
    "n_genres",
    "overview_word_count",
    "budget_known",
    "revenue_known",
)
CATEGORICAL_INPUTS = ("original_language", "runtime_category")
INPUT_COLUMNS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS, "keywords")
MAX_KEYWORDS = 300


@dataclass(frozen=True)
class Scaling:
    """Imputes a column's nulls with its median, then standardizes it to population z-scores."""

    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    @classmethod
    def of(cls, summary: Summary, n_rows: int) -> "Scaling":
        """Derive the moments of the imputed column from the summary of its non-null values."""
        if summary.least == summary.greatest:
            return cls()
        null_fraction = 1 - summary.count / n_rows
        shift = summary.median - summary.mean
        variance = (1 - null_fraction) * (summary.variance + null_fraction * shift**2)
        return cls(
            summary.median, summary.mean + null_fraction * shift, math.sqrt(variance)
        )

    def z_score(self, column: str) -> Column:
        """Return the z-score, or 0 if the fitted column was constant or entirely null."""
        if not self.deviation:
            return F.lit(0.0)
        return F.expr(
            f"(coalesce(`{column}`, {self.median}D) - {self.mean}D) / {self.deviation}D"
        )


def fit_scalings(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[dict[str, Scaling]]:
    """Fit a ``Scaling`` per column for each subset, given as a filter condition."""
    series = {}
    for i, subset in enumerate(subsets):
        series[i, None] = F.when(subset, 0)
        series |= {(i, name): F.when(subset, F.col(name)) for name in columns}
    summaries = summarize(df, series, [0.5])
    return [
        {
            name: Scaling.of(summaries[i, name], summaries[i, None].count)
            for name in columns
        }
        for i in range(len(subsets))
    ]


def _explode_subsets(
    df: DataFrame, subsets: Sequence[Column], *columns: Column | str
) -> DataFrame:
    """Select ``columns``, repeating each row once for every ``subset`` it belongs to."""
    memberships = F.array(*(F.when(subset, i) for i, subset in enumerate(subsets)))
    selected = df.select(*columns, memberships.alias("subset"))
    return selected.withColumn("subset", F.explode_outer("subset")).dropna(
        subset="subset"
    )


def fit_keyword_vocabularies(
    movies: DataFrame, subsets: Sequence[Column]
) -> list[Vocabulary]:
    """Fit a vocabulary of the ``MAX_KEYWORDS`` most frequent keyword tokens for each subset."""
    tokens = _explode_subsets(
        movies, subsets, keyword_tokens("keywords").alias("terms")
    )
    term_counts = count_terms(tokens, by=["subset"])
    top_terms = top_per_group(
        term_counts, ["subset"], term_frequency_order(), MAX_KEYWORDS
    )
    counts_by_subset = defaultdict(list)
    for row in top_terms.collect():
        counts_by_subset[row.subset].append((row.term, row.occurrences, row.df))
    sizes = movies.agg(*(F.count_if(subset) for subset in subsets)).first()
    return [
        Vocabulary.from_counts(counts_by_subset[i], size)
        for i, size in enumerate(sizes)
    ]


@dataclass(frozen=True)
class InputEncoding:
    """Encodes movies as z-scores, one-hot categories and keyword TF-IDF weights, in that order."""

    scalings: dict[str, Scaling]
    categories: Categories
    keywords: Vocabulary

    @classmethod
    def learn(cls, movies: DataFrame) -> "InputEncoding":
        return cls.learn_each(movies, [F.lit(True)])[0]

    @classmethod
    def learn_each(
        cls, movies: DataFrame, subsets: Sequence[Column]
    ) -> list["InputEncoding"]:
        """Fit one encoding per filter condition, using only the movies that match it."""
        category_values = _explode_subsets(movies, subsets, *CATEGORICAL_INPUTS)
        components = concurrently(
            movies.sparkSession,
            [
                lambda: fit_scalings(movies, NUMERIC_INPUTS, subsets),
                lambda: Categories.learn_each(
                    category_values, CATEGORICAL_INPUTS, len(subsets)
                ),
                lambda: fit_keyword_vocabularies(movies, subsets),
            ],
        )
        return [cls(*fitted) for fitted in zip(*components)]

    def save(self, folder: Folder) -> None:
        scalings = {name: asdict(scaling) for name, scaling in self.scalings.items()}
        state = {"scalings": scalings, "keywords": asdict(self.keywords)}
        folder.write_json("encoding.json", state)
        self.categories.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> "InputEncoding":
        state = folder.read_json("encoding.json")
        scalings = {
            name: Scaling(**params) for name, params in state["scalings"].items()
        }
        return cls(scalings, Categories.load(folder), Vocabulary(**state["keywords"]))

    @property
    def width(self) -> int:
        return len(self.scalings) + self.categories.width + len(self.keywords.terms)

    def feature_names(self) -> DataFrame:
        """Return the ``feature`` name for each ``index`` of the ``features`` vector."""
        indicators = self.categories.table.select(
            F.col("position") + len(self.scalings), F.concat_ws("=", "name", "value")
        )
        keywords = [f"keyword={term}" for term in self.keywords.terms]
        indexed_names = [
            *enumerate(self.scalings),
            *enumerate(keywords, self.width - len(keywords)),
        ]
        names_df = create_local_dataframe(
            indicators.sparkSession, indexed_names, "index int, feature string"
        )
        return names_df.union(indicators)

    def transform(self, movies: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Unseen categories and tokens are ignored."""
        z_scores = {
            f"_z_{name}": scaling.z_score(name)
            for name, scaling in self.scalings.items()
        }
        encoded = self.categories.with_indicators(movies).withColumns(z_scores)
        input_columns = [*z_scores, *self.categories.vector_columns]
        if self.keywords.terms:
            tokenized = encoded.withColumn("_tokens", keyword_tokens("keywords"))
            encoded = self.keywords.vectorize(tokenized, "_tokens", "_keywords")
            input_columns.append("_keywords")
        assembled = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded)
        return assembled.select(*movies.columns, "features")

    def amounts(self, movies: DataFrame) -> DataFrame:
        """Return (movie_id, feature, amount) rows for all z-scores and other non-zero features."""
        z_scores = [
            F.struct(F.lit(i).alias("indices"), scaling.z_score(name).alias("values"))
            for i, (name, scaling) in enumerate(self.scalings.items())
        ]
        sparse_entries = F.filter(
            F.arrays_zip("indices", "values"),
            lambda entry: (entry["indices"] >= len(z_scores)) & (entry["values"] != 0),
        )
        exploded_entries = F.inline(F.concat(F.array(*z_scores), sparse_entries)).alias(
            "index", "amount"
        )
        vectors = self.transform(movies).select(
            "*", *get_indices_and_values("features")
        )
        inputs = vectors.select("movie_id", exploded_entries)
        named_inputs = lookup_join(
            inputs, self.feature_names(), self.width, ["index"], "movie_id"
        )
        return named_inputs.select("movie_id", "feature", "amount")
