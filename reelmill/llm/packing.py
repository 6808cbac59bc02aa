"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

``tokenize_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` builds the training rows. Bin packing is solved once for the whole corpus
on the length histogram, which has at most ``capacity`` rows. Spark then ranks the pieces within
each length, and a piece's rank determines its sequence and offset.
"""

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmill.llm.batches import (
    enumerate_runs,
    counts_to_offsets,
    slice_by_bytes,
    split_words,
)
from reelmill.llm.bin_patterns import Pattern, pack_histogram
from reelmill.llm.corpus import wrap_with_key, stage, unwrap_keyed_rows
from reelmill.llm.pre_tokens import (
    SPECIAL,
    PreTokenizer,
    drops_white_space,
    read_tokenizer,
)
from reelmill.llm.word_memo import get_or_compute
from reelmill.session import create_local_dataframe

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 6 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``ids`` (little-endian uint32) and ``doc_key``, which distinguishes
    rows with a duplicate or null ``doc_id``. Other input columns are dropped. Null or empty text
    produces one piece containing only ``eos_token_id``. Empty input produces no rows.
    """
    encoder_state = documents.sparkSession.sparkContext.broadcast(
        (read_tokenizer(tokenizer_path), {}, {})
    )

    def tokenize(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(*encoder_state.value)
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_piece_batch(
                    batch[row_slice], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    texts = wrap_with_key(documents).select(
        "key", F.col("row.doc_id").cast("long").alias("id"), "row.text"
    )
    schema = "doc_key long, doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, starting at 0 with no gaps.

    ``(doc_key, piece)`` must be unique, and ``length`` between 1 and ``capacity``. Other columns
    are preserved. Pieces of equal length are assigned in a deterministic pseudo-random order, so
    the result does not depend on input partitioning. Empty input produces no rows.
    """
    spark = pieces.sparkSession
    staged = stage(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens")
    slots = create_local_dataframe(
        spark,
        _iter_pattern_slots(pack_histogram(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, times long, before long",
    )

    rank = F.col("rank")
    # Safe to broadcast: capacity bounds the slot count, as each length adds only a few patterns.
    candidate_slots = _rank_within_length(staged).join(F.broadcast(slots), "length")
    return unwrap_keyed_rows(
        candidate_slots.filter(
            (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
        ),
        {
            "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV times"),
            "offset": F.expr("before + (rank - first_rank) % times * length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


class _Encoder:
    """Tokenizer wrapper that caches word encodings per worker when words encode independently."""

    def __init__(self, tokenizer_json: str, word_cache: dict, pre_token_cache: dict):
        self._word_memo = word_cache
        self._pre_token_memo = pre_token_cache
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitter = PreTokenizer(config) if drops_white_space(config) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._splitter:
            encoded = [
                np.array(
                    self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), counts_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = split_words(texts)
        ids = get_or_compute(self._word_memo, words.distinct, self._word_ids).take(
            words.codes
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        pre_tokens = self._splitter.split_each(words)
        encoded = pre_tokens.values.dictionary_encode()
        distinct_ids = get_or_compute(
            self._pre_token_memo, encoded.dictionary, self._pre_token_ids
        )
        ids = distinct_ids.take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def _pre_token_ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            if pre_token.startswith(SPECIAL):
                ids.append(self._tokenizer.token_to_id(pre_token.removeprefix(SPECIAL)))
            else:
                ids += [token.id for token in tokenize(pre_token)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, TOKEN_ID_DTYPE))


def _build_piece_batch(
    documents: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = enumerate_runs(-(-doc_lengths // capacity))
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = (counts_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_key": documents["key"].take(doc_indices),
            "doc_id": documents["id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _iter_pattern_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_bins in patterns:
        offset = 0
        for length, pieces_per_bin in length_counts:
            end_rank = next_rank[length] + n_bins * pieces_per_bin
            yield length, next_rank[
                length
            ], end_rank, first_sequence, pieces_per_bin, offset
            next_rank[length] = end_rank
            offset += length * pieces_per_bin
        first_sequence += n_bins


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return ``(row, length, rank)`` with zero-based ranks, salting to handle skewed lengths."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salts are ranges of the sort hash, so ranks do not depend on the number of salts.
    sort_hash = F.shiftrightunsigned(F.xxhash64("doc_key", "piece"), 32)
    salted = pieces.select(
        F.struct("*").alias("row"),
        "length",
        sort_hash.alias("draw"),
        F.shiftright(sort_hash * n_salts, 32).alias("salt"),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (running_count - F.col("count")).alias("skipped")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "draw", "row.doc_key", "row.piece"
    )
    rank = F.col("skipped") + F.row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "row", "length", rank.alias("rank")
    )
