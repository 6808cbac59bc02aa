"""Sparse vector helpers for Spark columns and for NumPy arrays inside a task.

Arrow does not support MLlib's vector type, so tasks receive the ``indices`` and ``values`` columns
extracted by ``get_indices_and_values``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.arrays import find_run_starts

_CACHE_BLOCK_VALUES = 1 << 17


def get_indices_and_values(vector_col: str) -> tuple[Column, Column]:
    """Extract the ``indices`` and ``values`` of a sparse or dense MLlib vector."""
    unwrapped = F.unwrap_udt(vector_col)
    dense_indices = F.sequence(F.lit(0), F.size(unwrapped["values"]) - 1)
    indices = F.coalesce(unwrapped["indices"], dense_indices)
    return indices.alias("indices"), unwrapped["values"].alias("values")


def explode_components() -> Column:
    """Explode the ``indices`` and ``values`` columns into one (index, value) row per element."""
    return F.inline(F.arrays_zip("indices", "values")).alias("index", "value")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``, to amortize setup costs."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class SparseRows:
    """A batch of vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table | dict) -> "SparseRows":
        """Build an instance from a batch's ``indices`` and ``values`` columns."""
        lengths = pc.list_value_length(batch["indices"]).to_numpy()
        return cls(
            np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))),
            pc.list_flatten(batch["indices"]).to_numpy().astype(np.intp),
            pc.list_flatten(batch["values"]).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def narrowed(self) -> "SparseRows":
        """Downcast the indices to the smallest dtype that fits, for storage and transfer."""
        index_dtype = np.min_scalar_type(self.indices.max(initial=0))
        return SparseRows(self.offsets, self.indices.astype(index_dtype), self.values)

    def split(self, batch_size: int) -> Iterator["SparseRows"]:
        """Yield consecutive batches of at most ``batch_size`` vectors."""
        for start in range(0, len(self), batch_size):
            offsets = self.offsets[start : start + batch_size + 1]
            entries = slice(offsets[0], offsets[-1])
            yield SparseRows(
                offsets - offsets[0], self.indices[entries], self.values[entries]
            )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        entries = np.repeat(self.offsets[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(offsets, self.indices[entries], self.values[entries])

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.entry_rows(), self.values**2, len(self)).astype(
            np.float64
        )

    def transposed(self, width: int) -> "SparseRows":
        """Return the transpose: for each column index, the rows containing it and their values."""
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(width)), kind="stable"
        )
        offsets = np.concatenate(
            ([0], np.cumsum(np.bincount(self.indices, minlength=width)))
        )
        return SparseRows(offsets, self.entry_rows()[order], self.values[order])

    def as_columns(self, width: int) -> np.ndarray:
        """Return a dense matrix with one column per vector."""
        is_dense = len(self.indices) == len(self) * width
        if (
            is_dense
            and (self.indices.reshape(len(self), width) == np.arange(width)).all()
        ):
            return self.values.reshape(len(self), width).T.astype(float, order="C")
        matrix = np.zeros((width, len(self)))
        matrix[self.indices, self.entry_rows()] = self.values
        return matrix

    def is_crowded(self, width: int) -> bool:
        """Return whether the density is high enough for dense multiplication to be cheaper."""
        return len(self.values) * 20 > len(self) * width

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, using that matrix's dtype."""
        width = len(matrix)
        if self.is_crowded(width):
            return self.as_columns(width).T.astype(matrix.dtype) @ matrix
        product = np.empty((len(self), matrix.shape[1]), matrix.dtype)
        for rows, block in self.times_in_pieces(matrix):
            product[rows] = block
        return product

    def times_in_pieces(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matrix product as (row indices, block) pairs, in no particular order."""
        # Batch vectors with the same entry count and multiply in chunks that fit in the CPU cache.
        values = self.values.astype(matrix.dtype)
        lengths = np.diff(self.offsets)
        order = np.argsort(lengths)
        n_columns = max(1, matrix.shape[1])
        block_ids = (
            np.arange(len(self)) * n_columns // _CACHE_BLOCK_VALUES + lengths[order]
        )
        for rows in np.split(order, find_run_starts(block_ids))[1:]:
            entries = self.offsets[rows, None] + np.arange(lengths[rows[0]])
            weights = values[entries][:, None]
            indices = self.indices[entries].astype(np.intp)
            block = np.empty((len(rows), 1, matrix.shape[1]), matrix.dtype)
            chunk_size = max(
                1, _CACHE_BLOCK_VALUES // (2 * n_columns * max(1, entries.shape[1]))
            )
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                np.matmul(
                    weights[chunk],
                    matrix.take(indices[chunk], axis=0),
                    out=block[chunk],
                )
            yield rows, block[:, 0]

    def add_products(self, others: "SparseRows", products: np.ndarray) -> None:
        """Add the dot products with ``others`` to ``products``, which has a row per other vector.

        ``others`` must be the output of ``transposed``, and ``products`` must be contiguous.
        Only indices shared by both vectors are multiplied.
        """
        postings = others.take(self.indices)
        counts = np.diff(postings.offsets)
        flat_idx = postings.indices * len(self) + np.repeat(self.entry_rows(), counts)
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.repeat(self.values, counts) * postings.values,
        )
