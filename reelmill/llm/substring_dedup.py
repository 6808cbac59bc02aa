"""Remove word sequences that occurred earlier in the corpus.

Each word window gets a Rabin-Karp hash. Spark partitions the hashes into shards, and tasks count
them one shard at a time and find each hash's first occurrence. Windows are shuffled in packed rows
of about ten bytes per window. To limit skew, each corpus slice emits a hash only for its first
local occurrence, so a passage shared by a third of all documents adds just one hashed window per
slice to its shard. Duplicates are then repartitioned by document, in the same packed format, and
merged into maximal spans.

Windows are compared by 64-bit hashes: among ``n`` distinct windows, collisions give a false
positive rate of about ``n / 2**65``.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.arrays import find_run_starts, splitmix64
from reelmill.llm.batches import enumerate_runs, rabin_karp, slice_by_bytes, split_words
from reelmill.llm.corpus import (
    join_by_key,
    wrap_with_key,
    stage,
    text_or_empty,
    unwrap_keyed_rows,
    words,
)
from reelmill.llm.window_packets import (
    MAX_TASKS,
    PACKET_SCHEMA,
    Shards,
    group_by_shard,
    has_hashes,
    coalesce_windows,
)

WINDOW_WORDS = 20
SHARD_TEXT_BYTES = 6 << 20
_SLICE_BYTES = 4 << 20
_WINDOWS_PER_FOLD = 1 << 20
_SPANS = "key long, spans array<struct<start int, end int>>"
_WORD_AND_SPACE = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def remove_repeated_windows(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position within the document. Words are
    split on ASCII whitespace and compared without normalization. Returns every input row, with
    these columns added or replaced:

    * ``text``: the remaining words, each with its trailing whitespace; unchanged if the text is
      null or nothing is removed;
    * ``removed_spans``: the maximal removed spans, as word ranges ``[start, end)``;
    * ``n_words`` and ``n_removed``: the word counts of the input text and of the removed spans.

    Null and empty texts have no words. Rows with duplicate or null ids are ordered by text, and
    among identical rows exactly one counts as the first. Texts are never truncated, and an empty
    input returns an empty DataFrame.

    A task holds the windows for ``shard_text_bytes`` of text in memory at a time. There are at
    most ``max_tasks`` tasks, or one per core. Neither setting affects the result.
    """
    keyed_df = wrap_with_key(documents)
    texts_df = keyed_df.select("key", "row.text")
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    shards = Shards.of(n_bytes // shard_text_bytes, n_cores, max_tasks)

    def hash_windows(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                first_seen, duplicates = _split_first_occurrences(
                    _hash_windows(batch[row_slice], window)
                )
                # Partition known duplicates by hash too, so that no data is lost if a retried task
                # slices its rows differently.
                yield shards.packets(first_seen, routes=first_seen[0])
                yield shards.packets(duplicates[1:], routes=duplicates[0])

    def find_duplicates(batches):
        for duplicates in coalesce_windows(
            chain.from_iterable(map(_find_shard_duplicates, group_by_shard(batches)))
        ):
            yield shards.packets(duplicates, routes=splitmix64(duplicates[0]))

    def merge_duplicate_windows(batches):
        for duplicates in group_by_shard(batches):
            yield _merge_windows_into_spans(np.hstack(list(duplicates)), window)

    windows_by_hash_df = shards.deliver(
        texts_df.mapInArrow(hash_windows, PACKET_SCHEMA)
    )
    duplicates_by_doc_df = shards.deliver(
        windows_by_hash_df.mapInArrow(find_duplicates, PACKET_SCHEMA)
    )
    spans_df = stage(duplicates_by_doc_df.mapInArrow(merge_duplicate_windows, _SPANS))

    spans = F.coalesce("spans", F.array())
    text_to_dedup = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return unwrap_keyed_rows(
        join_by_key(keyed_df, spans_df),
        {
            "text": F.coalesce(
                F.arrow_udf(_remove_spans, "string")(text_to_dedup, "spans"), "row.text"
            ),
            "removed_spans": spans,
            "n_words": F.size(words(text_or_empty("row.text"))).cast("long"),
            "n_removed": n_removed.cast("long"),
        },
    )


def _hash_windows(documents: pa.RecordBatch, window: int) -> np.ndarray:
    """Return all windows as a three-row array: hashes, document keys and start word indices."""
    tokenized = split_words(documents["text"])
    doc_indices, starts = enumerate_runs(
        np.maximum(np.diff(tokenized.offsets) - window + 1, 0)
    )
    positions = tokenized.offsets[doc_indices] + starts
    hashes = rabin_karp(tokenized.hashes(), positions, positions + window)
    return np.stack(
        [hashes.view(np.int64), documents["key"].to_numpy()[doc_indices], starts]
    )


def _split_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into the first occurrence of each hash and the remaining duplicates."""
    order = np.argsort(windows[0])
    counts = np.diff(find_run_starts(windows[0][order]), append=len(order))
    repeated_indices = order[np.repeat(counts > 1, counts)]
    repeated_indices = repeated_indices[
        np.lexsort(windows.take(repeated_indices, axis=1)[::-1])
    ]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[
        np.delete(repeated_indices, find_run_starts(windows[0][repeated_indices]))
    ] = True
    return windows.compress(~is_duplicate, axis=1), windows.compress(
        is_duplicate, axis=1
    )


def _find_shard_duplicates(packets: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a shard's duplicate positions. Memory scales with distinct hashes, despite hot keys."""
    buffered, n_pending = [], 0
    for windows in packets:
        if not has_hashes(windows):
            yield windows
            continue
        buffered.append(windows)
        n_pending += windows.shape[1]
        if n_pending >= _WINDOWS_PER_FOLD:
            first_seen, duplicates = _split_first_occurrences(np.hstack(buffered))
            buffered, n_pending = [first_seen], 0
            yield duplicates[1:]
    if n_pending:
        yield _split_first_occurrences(np.hstack(buffered))[1][1:]


def _merge_windows_into_spans(places: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows at ``places`` into maximal word spans per document."""
    keys, starts = places.take(np.lexsort(places[::-1]), axis=1)
    doc_offsets = find_run_starts(keys)
    first_indices = np.union1d(
        doc_offsets, np.flatnonzero(np.diff(starts) > window) + 1
    )
    last_indices = np.append(first_indices[1:], len(starts)) - 1
    bounds = np.array([starts[first_indices], starts[last_indices] + window], np.int32)
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    offsets = np.append(np.searchsorted(first_indices, doc_offsets), len(first_indices))
    spans_by_doc = pa.ListArray.from_arrays(offsets, spans)
    return pa.record_batch({"key": keys[doc_offsets], "spans": spans_by_doc})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, removed_spans: list[dict]) -> str:
        tokens = _WORD_AND_SPACE.findall(text)
        span_pairs = pairwise([{"end": 0}, *removed_spans, {"start": len(tokens)}])
        return "".join(
            "".join(tokens[prev["end"] : curr["start"]]) for prev, curr in span_pairs
        )

    has_spans = spans.is_valid()
    deduped_texts = map(
        remove_from_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(deduped_texts, texts.type))
