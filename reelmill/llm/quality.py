"""Quality rules: two fixed checks, then a decision list learned from labelled documents.

All statistics are built-in row-level Spark expressions, so evaluating a corpus takes a single scan
with no shuffle or Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    unwrap_keyed_rows,
    with_column_computed_once,
    words,
)
from reelmill.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Ratio features available to rules, as (numerator, denominator) count names.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}
FEATURES = ("n_words", *RATIO_FEATURES)
_REPEAT_WINDOW = 3


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn ordered rejection rules, treating ``labels.quality`` of 0 as low quality.

    Collects the features of at most ``max_training_rows`` labelled documents to the driver.
    Returns no rules unless both classes are present.
    """
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    sample_counts = _with_counts(
        sample_labelled_documents(documents, labels, max_training_rows)
    )
    features = sample_counts.select(
        "row.doc_id", "row.label", *map(_feature_column, FEATURES)
    )
    examples = sorted(features.collect())
    feature_rows = np.array(
        [row[2:] for row in examples], [(name, float) for name in FEATURES]
    )
    return learn_rules(
        feature_rows, np.array([row.label == 0 for row in examples], bool)
    )


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every input row, with these columns added or replaced.

    * ``n_words`` and ``word_chars``: counts of words (split on ASCII whitespace) and of their
      code points;
    * ``n_symbols``: the number of characters in ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a trigram that occurs more than once;
    * ``base_failed``: fewer than 50 words, or more than half of them in repeated trigrams;
    * ``rejected_by``: the first matching rule in ``rules``, or null;
    * ``kept``: true if the base checks pass and no rule matches.

    Null or empty text has zero counts and fails the base checks. Rows are evaluated independently
    in O(n log n) time for n words, and ids are ignored. Empty input produces no rows.
    """
    counts = F.col("counts")
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    rejected_by = first_matching_rule(rules, _feature_column)
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return unwrap_keyed_rows(
        _with_counts(documents),
        {name: counts[name] for name in COUNT_COLUMNS} | result_columns,
    )


def _feature_column(name: str) -> Column:
    counts = F.col("counts")
    if name not in RATIO_FEATURES:
        return counts[name]
    numerator, denominator = RATIO_FEATURES[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _with_counts(documents: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct, with its text statistics in a ``counts`` struct."""
    text = text_or_empty("row.text")
    lines = F.col("lines")
    non_lowercase = F.col("marks")
    df = documents.select(F.struct("*").alias("row"))
    intermediate_columns = {
        "words": words(text),
        "hashed": _sorted_window_hashes(F.col("words")),
        "windows": _sorted_repeat_candidates(F.col("words"), F.col("hashed")),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        # Strip lowercase letters and whitespace once, so the regexes below scan far less text.
        "marks": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""),
    }
    for name, expr in intermediate_columns.items():
        df = with_column_computed_once(df, name, expr)

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace(non_lowercase, "[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace(non_lowercase, r"\P{Lu}+", "")),
        "n_non_letters": F.length(
            F.regexp_replace(non_lowercase, r"[\p{L}\p{M}]+", "")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    fields = (count.cast("long").alias(name) for name, count in counts.items())
    return with_column_computed_once(df, "counts", F.struct(*fields)).select(
        "row", "counts"
    )


def _word_window(word_array: Column, start: Column) -> list[Column]:
    return [word_array[start + offset] for offset in range(_REPEAT_WINDOW)]


def _sorted_window_hashes(word_array: Column) -> Column:
    """Return the windows as sorted longs: hash in the high 32 bits, start index in the low 32.

    Longs sort much faster than strings.
    """

    def encode_window(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*_word_window(word_array, start)).cast("long"), 32)
            + start
        )

    n_windows = F.greatest(F.size(word_array) - _REPEAT_WINDOW + 1, F.lit(0))
    return F.sort_array(
        F.transform(
            F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows), encode_window
        )
    )


def _sorted_repeat_candidates(word_array: Column, window_hashes: Column) -> Column:
    """Return ``(window, start)`` structs for windows that share a hash, sorted by their words."""

    def pair_if_same_hash(entry: Column, i: Column) -> Column:
        previous = F.get(window_hashes, i - 1)
        return F.when(
            F.shiftright(entry.bitwiseXOR(previous), 32) == 0, F.array(previous, entry)
        )

    def decode_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array(*_word_window(word_array, start)).alias("window"),
            start.alias("start"),
        )

    candidates = F.array_distinct(
        F.flatten(F.array_compact(F.transform(window_hashes, pair_if_same_hash)))
    )
    return F.sort_array(F.transform(candidates, decode_window))


def _count_repeated_words(windows: Column) -> Column:
    def positions_if_repeated(entry: Column, i: Column) -> Column:
        previous = F.get(windows, i - 1)
        spans = (
            F.sequence(e["start"], e["start"] + _REPEAT_WINDOW - 1)
            for e in (previous, entry)
        )
        return F.when(entry["window"] == previous["window"], F.concat(*spans))

    repeated_positions = F.flatten(
        F.array_compact(F.transform(windows, positions_if_repeated))
    )
    return F.size(F.array_distinct(repeated_positions))
