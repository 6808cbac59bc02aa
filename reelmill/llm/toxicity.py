"""Toxicity scoring using character n-grams scaled by naive Bayes log-count ratios.

Implements the linear classifier of Wang and Manning (2012) with a logistic loss. To detect a few
abusive words in a long text without reacting to chance occurrences, each feature is the square
root of an n-gram's density, and only n-grams whose class counts differ significantly are selected.
Scoring takes one pass over the full texts with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelmill.llm.batches import slice_by_bytes
from reelmill.llm.char_ngrams import N_BUCKETS, count_ngrams
from reelmill.llm.corpus import sample_labelled_documents, stage

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 8192
_MIN_FEATURES = 128
# G-test critical value, reached by chance by about one n-gram in 15,000.
_SIGNIFICANCE_THRESHOLD = 16.0
_L2_PENALTY = 3.0
_SLICE_BYTES = 1 << 17
_TRAINING_TASKS = 12
_BUCKETS_PER_RANGE = N_BUCKETS // 32


class ToxicityModel(NamedTuple):
    """Sorted n-gram ``buckets``, their log-count ``ratios``, and the linear model parameters."""

    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` documents whose ``labels.toxic`` is 0 or 1.

    Features come from the text only. An id with conflicting labels is treated as toxic. If either
    class is missing, the model predicts a constant score, below 0.5 unless all examples are toxic.
    """
    label_df = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = sample_labelled_documents(
        documents, label_df.where("label IN (0, 1)"), max_training_rows
    )
    examples = stage(sample).coalesce(_TRAINING_TASKS)
    n_clean, n_toxic = examples.agg(
        *(F.count_if(F.col("label") == i) for i in (0, 1))
    ).first()
    prior_log_odds = math.log((n_toxic + 0.5) / (n_clean + 1))

    buckets, ratios = _compute_log_count_ratios(
        _compute_document_frequencies(examples), max_features
    )
    if not len(buckets):
        return ToxicityModel(buckets, ratios, np.zeros(0), prior_log_odds)
    # Square-root class weighting upweights the minority class without too many false positives.
    weight = F.when(F.col("label") == 1, math.sqrt(n_clean / n_toxic)).otherwise(1.0)
    lr_model = LogisticRegression(
        regParam=_L2_PENALTY / (n_clean + n_toxic),
        standardization=False,
        weightCol="weight",
        maxIter=60,
        tol=1e-4,
    ).fit(
        stage(_build_feature_vectors(examples, buckets, ratios)).withColumn(
            "weight", weight
        )
    )
    return ToxicityModel(
        buckets, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    Null and empty texts get the intercept-only score. Rows are scored independently, so ids are
    ignored and identical texts get the same score. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score_toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _FeatureExtractor(model.buckets, model.ratios)
        for texts in batches:
            margins = np.full(len(texts), model.intercept)
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                row_indices, col_indices, values = extractor.of(texts[row_slice])
                np.add.at(
                    margins[row_slice],
                    row_indices,
                    values * model.coefficients[col_indices],
                )
            yield pa.array(np.exp(-np.logaddexp(0, -margins)))

    return documents.withColumn("score", score_toxicity_udf("text"))


class _FeatureExtractor:
    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        self._buckets, self._ratios = buckets, ratios
        self._wanted = np.zeros(N_BUCKETS, bool)
        self._wanted[buckets] = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: row indices, column indices, values."""
        row_indices, buckets, counts, lengths = count_ngrams(texts, self._wanted)
        col_indices = np.searchsorted(self._buckets, buckets)
        # Occurrences per 1000 characters, smoothed so one word cannot dominate a very short text.
        densities = 1000 * counts / (lengths[row_indices] + 300)
        return row_indices, col_indices, np.sqrt(densities) * self._ratios[col_indices]


def _iter_labelled_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return the ``clean`` and ``toxic`` document frequencies of each observed ``bucket``.

    A small number of tasks each build a partial count array, which are then summed by bucket range.
    """

    def count_documents(batches):
        counts = np.zeros(2 * N_BUCKETS, np.int32)
        for batch in _iter_labelled_slices(batches):
            row_indices, buckets, _, _ = count_ngrams(batch["text"])
            np.add.at(
                counts,
                batch["label"].to_numpy()[row_indices] * N_BUCKETS + buckets,
                np.int32(1),
            )
        for range_start in range(0, N_BUCKETS, _BUCKETS_PER_RANGE):
            range_bytes = counts.reshape(2, -1)[
                :, range_start : range_start + _BUCKETS_PER_RANGE
            ].tobytes()
            yield pa.record_batch(
                {"first": [range_start], "counts": [zstandard.compress(range_bytes, 1)]}
            )

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        buffers = (
            zstandard.decompress(compressed.as_py())
            for compressed in partials["counts"]
        )
        clean, toxic = sum(
            np.frombuffer(buffer, np.int32) for buffer in buffers
        ).reshape(2, -1)
        nonzero = np.flatnonzero(clean + toxic)
        range_start = partials["first"][0].as_py()
        return pa.table(
            {
                "bucket": range_start + nonzero,
                "clean": clean[nonzero],
                "toxic": toxic[nonzero],
            }
        )

    ranges = examples.mapInArrow(count_documents, "first long, counts binary").groupBy(
        "first"
    )
    return stage(
        ranges.applyInArrow(sum_partial_counts, "bucket long, clean int, toxic int")
    )


def _compute_log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, sorted, and their naive Bayes log-count ratios."""
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (n_clean and n_toxic):
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    class_priors = {"toxic": toxic_fraction, "clean": 1 - toxic_fraction}.items()
    total = F.col("toxic") + F.col("clean")
    g_statistic = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * prior))
        for name, prior in class_priors
    )
    scored_df = counts.withColumn("g_statistic", g_statistic)
    top_df = scored_df.orderBy(F.desc("g_statistic"), "bucket").limit(max_features)
    top_rows = sorted(
        stage(top_df).collect(), key=lambda row: (-row.g_statistic, row.bucket)
    )
    n_features = max(
        sum(row.g_statistic >= _SIGNIFICANCE_THRESHOLD for row in top_rows),
        _MIN_FEATURES,
    )
    top_rows = sorted(top_rows[:n_features])
    toxic_freqs, clean_freqs = (
        np.array([row[name] for row in top_rows]) / prior + 2
        for name, prior in class_priors
    )
    return np.array([row.bucket for row in top_rows], np.int64), np.log(
        toxic_freqs / clean_freqs
    )


def _build_feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``(label, features)`` rows, writing MLlib sparse vectors directly as Arrow structs."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches):
        extractor = _FeatureExtractor(buckets, ratios)
        for batch in _iter_labelled_slices(batches):
            row_indices, col_indices, values = extractor.of(batch["text"])
            row_offsets = np.searchsorted(row_indices, np.arange(1, len(batch)))
            sparse_rows = zip(
                np.split(col_indices, row_offsets),
                np.split(values, row_offsets),
                strict=True,
            )
            vectors = [
                (0, len(buckets), indices.tolist(), row_values)
                for indices, row_values in sparse_rows
            ]
            yield batch.select(["label"]).append_column(
                "features", pa.array(vectors, vector_type)
            )

    schema = StructType.fromDDL("label int").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
