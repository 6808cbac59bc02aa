"""Jobs that cross-validate the classifiers and tune the random forest.

All candidates in a run share the same stratified folds, and the feature encoding is refitted per
fold. A forest is fitted on at most ``max_training_rows`` movies; every held-out movie is scored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import validation
from reelmill.operators.classifiers import KINDS, RANDOM_FOREST, Classifier, Examples
from reelmill.operators.engagement import N_FOLDS, with_folds
from reelmill.operators.forest import MAX_TRAINING_ROWS
from reelmill.operators.metrics import CONFUSION, METRICS
from reelmill.operators.validation import (
    MAX_DEPTHS,
    MIN_LEAVES,
    TREE_COUNTS,
    TUNED_SETTINGS,
    Candidate,
)
from reelmill.plans.classification import TUNED_FOREST, LabelledMovies, publish
from reelmill.plans.features import get_movies_version
from reelmill.sources.workspace import Workspace

COMPARISON_REPORT = "model_comparison"


def cross_validate_classifiers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_folds: int = N_FOLDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return five metrics per fold for the three classifiers, and report a summary across folds."""
    workspace = Workspace(spark, data_dir, work_dir)
    labelled = LabelledMovies.of(workspace)
    candidates = [Candidate.untuned(kind, max_training_rows) for kind in KINDS]
    fold_metrics_df, summary_df = _validate(
        workspace, "cross_validation", labelled, candidates, n_folds
    )
    return (
        fold_metrics_df.join(
            summary_df.select("candidate", "mean_f1", "std_f1"), "candidate"
        )
        .withColumns(labelled.figures())
        .select("model", "fold", "n_movies", *CONFUSION, *METRICS, "mean_f1", "std_f1")
    )


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tree_counts: Sequence[int] = TREE_COUNTS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    min_leaves: Sequence[int] = MIN_LEAVES,
    n_folds: int = N_FOLDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Grid-search the forest by cross-validated F1, then refit the best on all movies and save it.

    A depth of 0 means unlimited.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    labelled = LabelledMovies.of(workspace)
    grid = validation.forest_grid(
        tree_counts, max_depths, min_leaves, max_training_rows
    )
    _, summary_df = _validate(workspace, "forest_grid", labelled, grid, n_folds)
    best = _refit_best(workspace, labelled, summary_df, grid)
    is_best = (F.col("candidate") == best.candidate).alias("is_best")
    return summary_df.withColumns(labelled.figures()).select(
        *TUNED_SETTINGS, "n_movies", "n_positive", "fold_f1", "mean_f1", is_best
    )


def validate_and_tune(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tree_counts: Sequence[int] = TREE_COUNTS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    min_leaves: Sequence[int] = MIN_LEAVES,
    n_folds: int = N_FOLDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Cross-validate the three classifiers, tune and save the forest, and flag if F1 improved."""
    workspace = Workspace(spark, data_dir, work_dir)
    labelled = LabelledMovies.of(workspace)
    baselines = [Candidate.untuned(kind, max_training_rows) for kind in KINDS]
    grid = validation.forest_grid(
        tree_counts, max_depths, min_leaves, max_training_rows
    )
    _, summary_df = _validate(
        workspace, "validation", labelled, [*baselines, *grid], n_folds
    )

    in_grid = F.col("candidate") >= len(baselines)
    best = _refit_best(
        workspace, labelled, summary_df.filter(in_grid), [*baselines, *grid]
    )
    is_tuned = F.col("candidate") == best.candidate
    is_baseline_forest = F.col("candidate") == KINDS.index(RANDOM_FOREST)
    baseline_f1 = summary_df.filter(is_baseline_forest).first().mean_f1
    comparison_df = summary_df.filter(~in_grid).select(
        "model",
        *(stat.alias(name) for name, stat in labelled.figures().items()),
        *(f"mean_{name}" for name in METRICS),
        F.when(is_baseline_forest, best.mean_f1).alias("tuned_f1"),
    )
    workspace.report(COMPARISON_REPORT, comparison_df, source=labelled.source)
    return (
        summary_df.filter(~in_grid | is_tuned)
        .withColumns(labelled.figures())
        .select(
            F.when(is_tuned, TUNED_FOREST).otherwise(F.col("model")).alias("model"),
            "n_movies",
            "n_positive",
            *TUNED_SETTINGS,
            "mean_f1",
            "std_f1",
            "mean_roc_auc",
            F.when(is_tuned, F.col("mean_f1") > baseline_f1).alias("improved"),
        )
    )


def model_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the three classifiers' saved cross-validation metrics and the tuned forest's F1.

    Models are trained only if ``validate_and_tune`` has not run for the current store version.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    report = workspace.report_table(COMPARISON_REPORT)
    if not report.stems_from(get_movies_version(workspace)):
        validate_and_tune(spark, data_dir, workspace.work.path)
    return report.read()


def _validate(
    workspace: Workspace,
    report_name: str,
    labelled: LabelledMovies,
    candidates: Sequence[Candidate],
    n_folds: int,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate the candidates, then report and return per-fold metrics and their summary."""
    metrics_df = validation.cross_validate(
        with_folds(labelled.rows, n_folds), candidates, n_folds
    )
    fold_metrics_df = workspace.report(f"{report_name}_folds", metrics_df)
    return fold_metrics_df, workspace.report(
        report_name, validation.summarize_folds(fold_metrics_df)
    )


def _refit_best(
    workspace: Workspace,
    labelled: LabelledMovies,
    grid_summary_df: DataFrame,
    candidates: Sequence[Candidate],
) -> Row:
    """Refit the forest with the highest mean F1 on all movies, save it and return its summary."""
    best = grid_summary_df.orderBy(F.desc("mean_f1"), "candidate").first()
    settings = candidates[best.candidate].settings
    tuned_model = Classifier.train(RANDOM_FOREST, Examples.of(labelled.rows), settings)
    publish(workspace, TUNED_FOREST, tuned_model, labelled)
    return best
