"""Reference results, computed with DuckDB SQL where possible and brute-force NumPy otherwise."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelmill.plans import clustering_sql, text_sql
from tests.builders import to_arrow_table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = list(path.glob("*.parquet")) if path.is_dir() else [path]
            table = pq.read_table(files) if files else to_arrow_table(path.stem, [])
            connection.register(path.stem, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _to_sorted_tuples(df.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], floats

    return sorted(
        (tuple(row.values()) for row in table.to_pylist()), key=floats_last_sort_key
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def to_pandas_by_movie_id(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index("movie_id", verify_integrity=True)
        .sort_index()
    )


def stored_movies(data_dir: str) -> pd.DataFrame:
    return (
        run_sql("FROM stored_movies", data_dir)
        .to_pandas()
        .set_index("movie_id")
        .sort_index()
    )


def query_dense_matrix(sql: str, data_dir: str) -> pd.DataFrame:
    """Pivot (movie_id, name, value) query results to a dense matrix, one row per stored movie."""
    long_df = run_sql(sql, data_dir).to_pandas()
    matrix = long_df.pivot(
        index="movie_id", columns=long_df.columns[1], values=long_df.columns[2]
    )
    return matrix.reindex(stored_movies(data_dir).index).fillna(0.0)


def overview_matrix(data_dir: str) -> pd.DataFrame:
    return query_dense_matrix(text_sql.VECTORIZE_OVERVIEWS, data_dir)


def structured_matrix(data_dir: str) -> pd.DataFrame:
    z_scores = run_sql(clustering_sql.STRUCTURED_MATRIX, data_dir).to_pandas()
    return z_scores.set_index("movie_id").sort_index()


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sq_distances = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.where(sq_distances > 1e-12, sq_distances, 0.0)


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, squared: bool = False
) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    distances = squared_distances(points, points) ** (1 if squared else 0.5)
    is_member = labels[:, None] == np.unique(labels)
    n_other_points = is_member.sum(axis=0) - is_member
    mean_distances = distances @ is_member / np.maximum(n_other_points, 1)
    intra = mean_distances[is_member]
    inter = np.where(is_member, np.inf, mean_distances).min(axis=1)
    is_defined = (
        (n_other_points[is_member] > 0)
        & np.isfinite(inter)
        & (np.maximum(intra, inter) > 0)
    )
    return np.divide(
        inter - intra,
        np.maximum(intra, inter),
        out=np.zeros(len(intra)),
        where=is_defined,
    )


def assign_nearest_centroid(
    points: pd.DataFrame, centroids: pd.DataFrame
) -> np.ndarray:
    return centroids.index[
        squared_distances(points.to_numpy(), centroids.to_numpy()).argmin(axis=1)
    ]


def roc_auc(labels, scores) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the total log loss plus half the squared L2 norm of the weights.

    The last weight is the intercept, which is not regularised.
    """
    margins = (features @ weights[:-1] + weights[-1]) * (2 * labels - 1)
    return np.logaddexp(0, -margins).sum() + weights[:-1] @ weights[:-1] / 2


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the weights that minimise ``logistic_objective`` using Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights
