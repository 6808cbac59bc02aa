"""Classifier cross-validation and grid search over random forest hyperparameters."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import metrics
from reelmill.operators.classifiers import (
    RANDOM_FOREST,
    Classifier,
    Examples,
    with_prediction,
)
from reelmill.operators.encoding import InputEncoding
from reelmill.operators.engagement import LABEL_COLUMN
from reelmill.operators.forest import (
    ForestSettings,
    Groves,
    grow_forests,
    nested_probabilities,
)
from reelmill.session import concurrently, create_local_dataframe, materialize

# Random forest hyperparameter grid. A depth of 0 means unlimited.
TREE_COUNTS = (100, 300)
MAX_DEPTHS = (0, 10, 20)
MIN_LEAVES = (1, 2, 4)
TUNED_SETTINGS = ("n_trees", "max_depth", "min_leaf")

_PASSTHROUGH_COLUMNS = ("movie_id", "fold", LABEL_COLUMN)
# Each scoring job holds a broadcast of its forest's nodes until it finishes.
_MAX_CONCURRENT_SCORING_JOBS = 4


@dataclass(frozen=True)
class Candidate:
    """A classifier type, with its hyperparameters if it is a random forest."""

    kind: str
    settings: ForestSettings | None = None

    @classmethod
    def untuned(cls, kind: str, max_training_rows: int) -> "Candidate":
        forest_settings = ForestSettings(max_training_rows=max_training_rows)
        return cls(kind, forest_settings if kind == RANDOM_FOREST else None)

    @property
    def family(self) -> "Candidate":
        """The grouping key for candidates that can share one fitted model."""
        shared_settings = self.settings and replace(
            self.settings, n_trees=1, max_depth=0
        )
        return Candidate(self.kind, shared_settings)

    @property
    def description(self) -> tuple:
        """The classifier type, number of trees, maximum depth and minimum leaf size."""
        return self.kind, *(
            getattr(self.settings, name, None) for name in TUNED_SETTINGS
        )


def forest_grid(
    tree_counts: Sequence[int],
    max_depths: Sequence[int],
    min_leaf_sizes: Sequence[int],
    max_training_rows: int,
) -> list[Candidate]:
    """Build the parameter grid in tie-breaking order: depth, leaf size, then number of trees."""
    return [
        Candidate(
            RANDOM_FOREST,
            ForestSettings(n_trees, max_depth, min_leaf, max_training_rows),
        )
        for max_depth, min_leaf, n_trees in product(
            max_depths, min_leaf_sizes, tree_counts
        )
    ]


def cross_validate(
    folded: DataFrame, candidates: Sequence[Candidate], n_folds: int
) -> DataFrame:
    """Evaluate every candidate on every fold, training only on the other folds.

    Each row includes the ``candidate`` index, its ``model`` type and its forest hyperparameters.
    """
    spark = folded.sparkSession
    encodings = InputEncoding.learn_each(
        folded, [F.col("fold") != idx for idx in range(n_folds)]
    )
    folds = concurrently(
        spark, [partial(_encode_fold, folded, *args) for args in enumerate(encodings)]
    )
    predictions = _score_candidates(spark, folds, candidates)
    expected_groups = create_local_dataframe(
        spark,
        [
            (idx, fold, *candidate.description)
            for (idx, candidate), fold in product(enumerate(candidates), range(n_folds))
        ],
        "candidate int, fold int, model string, n_trees int, max_depth int, min_leaf int",
    )
    return metrics.for_all_groups(
        metrics.evaluate(predictions, ["candidate", "fold"]), expected_groups
    )


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Return ``fold_f1`` and each metric's mean and population standard deviation per candidate.

    The input is small and is summed in a fixed order, so candidates with equal metrics tie exactly.
    """
    agg_exprs = [
        F.sort_array(F.collect_list(F.struct("fold", "f1")))["f1"].alias("fold_f1")
    ]
    for name in metrics.METRICS:
        agg_exprs += [
            F.avg(name).alias(f"mean_{name}"),
            F.stddev_pop(name).alias(f"std_{name}"),
        ]
    sorted_df = fold_metrics.coalesce(1).sortWithinPartitions("candidate", "fold")
    return sorted_df.groupBy(
        "candidate", "model", "n_trees", "max_depth", "min_leaf"
    ).agg(*agg_exprs)


def _encode_fold(
    folded: DataFrame, fold: int, encoding: InputEncoding
) -> tuple[Examples, DataFrame]:
    """Encode a fold's training and validation sets once for all candidates."""
    validation_df = materialize(
        encoding.transform(folded.filter(F.col("fold") == fold))
    )
    return Examples.of(folded.filter(F.col("fold") != fold), encoding), validation_df


def _score_candidates(
    spark: SparkSession,
    folds: list[tuple[Examples, DataFrame]],
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Fit and score concurrently, once per family and fold. Linear models use their own queue."""
    families = defaultdict(dict)
    for idx, candidate in enumerate(candidates):
        families[candidate.family][idx] = candidate
    forest_fits, linear_fits = [], []
    for family_key, family in families.items():
        fits = forest_fits if family_key.kind == RANDOM_FOREST else linear_fits
        fits.extend(_FitTask(*fold, family) for fold in folds)

    queues = [
        partial(_score_forests, spark, forest_fits),
        partial(
            concurrently, spark, [partial(_score_linear, fit) for fit in linear_fits]
        ),
    ]
    return reduce(
        DataFrame.unionByName, chain.from_iterable(concurrently(spark, queues))
    )


@dataclass(frozen=True)
class _FitTask:
    """One fold and the candidates, keyed by index, that share a model fitted on it."""

    examples: Examples
    held_out: DataFrame
    family: dict[int, Candidate]

    @property
    def views(self) -> list[ForestSettings]:
        return [candidate.settings for candidate in self.family.values()]

    @property
    def largest(self) -> ForestSettings:
        """Settings for a forest large enough to contain every forest in the family."""
        deepest = max(self.views, key=lambda settings: settings.depth_limit)
        return replace(
            deepest, n_trees=max(settings.n_trees for settings in self.views)
        )


def _score_linear(fit: _FitTask) -> DataFrame:
    kind = next(iter(fit.family.values())).kind
    predictions = Classifier.train(kind, fit.examples).score_encoded(
        fit.held_out, _PASSTHROUGH_COLUMNS
    )
    return predictions.withColumn("candidate", F.explode(F.lit(list(fit.family))))


def _score_forests(spark: SparkSession, fits: Sequence[_FitTask]) -> list[DataFrame]:
    def score_forest(fit: _FitTask, forest: Groves) -> DataFrame:
        scores_by_candidate = F.map_from_arrays(
            F.lit(list(fit.family)), "probabilities"
        )
        exploded_scores = F.explode(scores_by_candidate).alias("candidate", "score")
        probabilities_df = nested_probabilities(
            forest, fit.held_out, _PASSTHROUGH_COLUMNS, fit.views
        )
        return with_prediction(
            probabilities_df.select(*_PASSTHROUGH_COLUMNS, exploded_scores)
        )

    training_specs = [
        (fit.examples.declared, fit.examples.count, fit.largest) for fit in fits
    ]
    scoring_jobs = [
        partial(score_forest, *args)
        for args in zip(fits, grow_forests(spark, training_specs))
    ]
    return concurrently(spark, scoring_jobs, _MAX_CONCURRENT_SCORING_JOBS)
