"""Exact substring deduplication using a suffix array that is sorted bucket by bucket.

A substring of ``min_bytes`` bytes is a duplicate if and only if its suffix still shares a bucket
after all suffixes are sorted to that depth. As usual in bucket-pointer refinement, a suffix drops
out of the sort once its bucket is a singleton. Only these unique suffixes are tracked, and the
rest are duplicates. Even a passage shared by a third of the corpus therefore reduces to one row
per task before each shuffle.

1. Assign all suffixes to q-gram buckets and count each bucket in Spark. Most are already
   singletons, so their bytes are never shuffled.
2. Shuffle the bytes of the remaining suffixes by bucket. Each task refines its buckets using the
   bucket pointers at later offsets (``suffix_buckets``).
3. Repartition any bucket that is too large for one task using a longer q-gram.

Hashes are only used for bucketing. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import (
    enumerate_runs,
    counts_to_offsets,
    slice_by_bytes,
    rebatch_by_group,
)
from reelmill.llm.corpus import (
    join_by_key,
    wrap_with_key,
    stage,
    text_or_empty,
    unwrap_keyed_rows,
    with_column_computed_once,
)
from reelmill.llm.suffix_buckets import (
    GRAM_BYTES,
    SuffixRuns,
    compute_bucket_pointers,
    compute_bucket_runs,
)

MIN_BYTES = 200
MAX_BUCKET_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 16
# The q-gram length for each bucketing round, as a fraction of ``min_bytes``.
_GRAM_LENGTH_FRACTIONS = (0.16, 0.8, 1.0)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    Texts are compared as UTF-8. All occurrences are removed, including overlapping ones within a
    document. Matches never span documents. Returns every input row, adding or replacing:

    * ``text``: the remaining text, without partially removed characters; null stays null;
    * ``kept_bytes``: the exact remaining bytes;
    * ``removed_spans``: the maximal removed spans, as byte ranges ``[start, end)``;
    * ``n_bytes`` and ``n_removed``: the number of input bytes and removed bytes.

    Null, empty and short texts are unchanged. Duplicate rows count as repeated text regardless of
    id. Long texts are processed in overlapping blocks. Empty input produces empty output.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}")
    keyed_df = wrap_with_key(documents)
    gram_lengths = sorted(
        {
            max(GRAM_BYTES, round(fraction * min_bytes))
            for fraction in _GRAM_LENGTH_FRACTIONS
        }
    )

    singleton_ranges = stage(
        _merge_ranges_by_document(
            _find_singleton_ranges(keyed_df, min_bytes, gram_lengths[0])
        )
    )
    unique_range_dfs = [singleton_ranges.select("key", F.inline("alone"))]
    chunks = _extract_unsorted_pieces(
        join_by_key(keyed_df, singleton_ranges), min_bytes
    )
    for q in gram_lengths:
        bucketed = stage(_split_pieces_by_bucket(chunks, min_bytes, q))
        bucket_sizes = bucketed.groupBy("bucket").agg(F.sum("size").alias("size"))
        oversized_buckets = stage(
            bucket_sizes.filter(F.col("size") > max_bucket_bytes).select("bucket")
        )
        if q == min_bytes or oversized_buckets.isEmpty():
            unique_range_dfs.append(_refine_unique_ranges(bucketed, min_bytes))
            break
        within_limit = bucketed.join(oversized_buckets, "bucket", "left_anti")
        unique_range_dfs.append(_refine_unique_ranges(within_limit, min_bytes))
        chunks = bucketed.join(oversized_buckets, "bucket", "left_semi").drop(
            "bucket", "size"
        )

    unique_ranges = stage(
        _merge_ranges_by_document(reduce(DataFrame.unionByName, unique_range_dfs))
    )
    return _keep_unique_bytes(join_by_key(keyed_df, unique_ranges), min_bytes)


class _Block(NamedTuple):
    """Concatenated document chunks. ``copies`` holds each chunk's occurrence count."""

    data: bytes
    offsets: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, chunks: pa.RecordBatch) -> "_Block":
        contents = chunks["bytes"].to_numpy(zero_copy_only=False)
        offsets = counts_to_offsets(np.fromiter(map(len, contents), np.int64))
        columns = (chunks[name].to_numpy() for name in ("key", "start", "copies"))
        return cls(b"".join(contents), offsets, *columns)

    def locate(
        self, chunk_ids: np.ndarray, positions: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map block positions to document keys and byte offsets within those documents."""
        starts = self.starts[chunk_ids] + positions - self.offsets[chunk_ids]
        return {"key": self.keys[chunk_ids], "start": starts.astype(np.int32)}


def _iter_block_runs(
    batches: Iterable[pa.RecordBatch], depth: int, q: int
) -> Iterator[tuple[_Block, SuffixRuns]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["bytes"], _BLOCK_BYTES):
            block = _Block.of(batch[row_slice])
            yield block, compute_bucket_runs(block.data, block.offsets, depth, q)


def _find_singleton_ranges(df: DataFrame, depth: int, q: int) -> DataFrame:
    """Return the suffix ranges whose q-gram is a minimizer at only one position in the corpus."""

    def bucket_suffixes(batches):
        for block, runs in _iter_block_runs(batches, depth, q):
            location = block.locate(runs.piece, runs.start)
            sizes = {
                "length": runs.n_suffixes.astype(np.int32),
                "n_grams": runs.n_grams,
            }
            yield pa.record_batch({"bucket": runs.bucket} | location | sizes)

    unsorted_df = df.withColumn(
        "alone", F.lit(None).cast("array<struct<start:int,end:int>>")
    )
    runs = _extract_unsorted_pieces(unsorted_df, depth).mapInArrow(
        bucket_suffixes, "bucket long, key long, start int, length int, n_grams long"
    )
    location_aggs = (F.min(name).alias(name) for name in ("key", "start", "length"))
    buckets = runs.groupBy("bucket").agg(
        F.sum("n_grams").alias("n_grams"), *location_aggs
    )
    return buckets.filter("n_grams = 1").selectExpr(
        "key", "start", "start + length AS end"
    )


def _extract_unsorted_pieces(df: DataFrame, depth: int) -> DataFrame:
    """Extract the bytes of suffixes outside the ``alone`` ranges, in chunks of up to one block."""
    content = F.col("content")

    def split_into_chunks(gap: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            length = F.least(gap["end"] - start, F.lit(_BLOCK_BYTES)) + depth - 1
            return F.struct(
                start.alias("start"), content.substr(start + 1, length).alias("bytes")
            )

        return F.transform(
            F.sequence(gap["start"], gap["end"] - 1, F.lit(_BLOCK_BYTES)), build_chunk
        )

    gaps = _complement_ranges(F.col("alone"), F.length(content) - depth + 1)
    encoded = df.select(
        "key", "alone", text_or_empty("row.text").cast("binary").alias("content")
    )
    chunks = F.inline(F.flatten(F.transform(gaps, split_into_chunks)))
    return encoded.select("key", chunks, F.lit(1).cast("long").alias("copies"))


def _split_pieces_by_bucket(chunks: DataFrame, depth: int, q: int) -> DataFrame:
    """Split chunks at bucket boundaries, then deduplicate them and sum their occurrence counts."""

    def split_at_bucket_boundaries(batches):
        for block, runs in _iter_block_runs(batches, depth, q):
            ends = runs.start + runs.n_suffixes + depth - 1
            byte_slices = map(slice, runs.start.tolist(), ends.tolist())
            contents = pa.array(
                [block.data[byte_slice] for byte_slice in byte_slices], pa.binary()
            )
            columns = {
                "bucket": runs.bucket,
                "bytes": contents,
                "copies": block.copies[runs.piece],
            }
            yield pa.record_batch(columns | block.locate(runs.piece, runs.start))

    schema = "bucket long, bytes binary, copies long, key long, start int"
    # The location is only used for chunks that occur once, so min() is safe here.
    location_aggs = (F.min(name).alias(name) for name in ("key", "start"))
    return (
        chunks.mapInArrow(split_at_bucket_boundaries, schema)
        .groupBy("bucket", "bytes")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .withColumn("size", F.length("bytes"))
    )


def _refine_unique_ranges(bucketed: DataFrame, depth: int) -> DataFrame:
    """Sort each bucket's suffixes to the full depth and return the ranges of unique suffixes."""

    def refine_buckets(batches):
        for chunks in rebatch_by_group(batches, "bucket", "bytes", _BLOCK_BYTES):
            buckets = chunks["bucket"].to_numpy()
            copies = chunks["copies"].to_numpy()
            block = _Block.of(chunks.filter(np.isin(buckets, buckets[copies == 1])))
            chunk_ids, positions = enumerate_runs(np.diff(block.offsets) - depth + 1)
            suffixes = block.offsets[chunk_ids] + positions
            pointers = compute_bucket_pointers(block.data, depth)[suffixes]
            is_unique = np.zeros(len(block.data), bool)
            is_unique[suffixes] = (
                np.bincount(pointers, block.copies[chunk_ids])[pointers] == 1
            )

            starts, ends = (
                np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
            )
            location = block.locate(
                np.searchsorted(block.offsets, starts, "right") - 1, starts
            )
            ends = (location["start"] + ends - starts).astype(np.int32)
            yield pa.record_batch(location | {"end": ends})

    partitioned = (
        bucketed.drop("size").repartition("bucket").sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(refine_buckets, "key long, start int, end int")


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into ``alone``, sorting and merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    bounds = ranges.groupBy("key").agg(
        F.sort_array(F.array_except(starts, ends)).alias("start"),
        F.sort_array(F.array_except(ends, starts)).alias("end"),
    )
    return bounds.select("key", F.arrays_zip("start", "end").alias("alone"))


def _range_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _drop_empty_ranges(ranges: Column) -> Column:
    return F.filter(ranges, lambda span: span["start"] < span["end"])


def _complement_ranges(ranges: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint ranges in ``[0, length)``. Null counts as empty."""
    ranges = F.coalesce(ranges, F.array())
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], length)
    return _drop_empty_ranges(F.zip_with(starts, ends, _range_struct))


def _keep_unique_bytes(df: DataFrame, depth: int) -> DataFrame:
    """Keep the bytes covered only by unique suffixes (those in the ``alone`` ranges)."""
    content = F.col("content")
    kept_ranges = F.col("kept")
    n_bytes = F.length(content)
    duplicate_runs = _complement_ranges(F.col("alone"), n_bytes - depth + 1)
    duplicate_ranges = F.transform(
        duplicate_runs, lambda run: _range_struct(run["start"], run["end"] + depth - 1)
    )

    def concat_ranges(ranges: Column) -> Column:
        def slice_content(span: Column) -> Column:
            return content.substr(span["start"] + 1, span["end"] - span["start"])

        return F.array_join(
            F.transform(ranges, lambda span: slice_content(span).cast("string")), ""
        )

    def find_char_boundary(position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for candidate in (position + 2 * step, position + step, position):
            is_continuation_byte = content.substr(candidate + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            boundary = F.when(is_continuation_byte, boundary).otherwise(candidate)
        return boundary

    def trim_to_char_boundaries(span: Column) -> Column:
        return _range_struct(
            find_char_boundary(span["start"], 1), find_char_boundary(span["end"], -1)
        )

    text = concat_ranges(
        _drop_empty_ranges(F.transform(kept_ranges, trim_to_char_boundaries))
    )
    n_kept = F.aggregate(
        kept_ranges, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    encoded = with_column_computed_once(
        df, "content", text_or_empty("row.text").cast("binary")
    )
    return unwrap_keyed_rows(
        with_column_computed_once(
            encoded, "kept", _complement_ranges(duplicate_ranges, n_bytes)
        ),
        {
            "text": F.when(F.col("row.text").isNotNull(), text),
            "kept_bytes": concat_ranges(kept_ranges).cast("binary"),
            "removed_spans": _complement_ranges(kept_ranges, n_bytes),
            "n_bytes": n_bytes.cast("long"),
            "n_removed": (n_bytes - n_kept).cast("long"),
        },
    )
