import datetime
import json
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelmill.functions import dates, json_text, numbers, text
from reelmill.functions.vectors import SparseRows
from reelmill.session import create_local_dataframe
from tests.builders import record


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(spark, enumerate(values), f"no int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("no", column_fn(F.col("value"))).collect())
    ]


def test_words_are_split_on_unicode_whitespace(spark):
    texts = ["a short plot", "", None, " \t\n", "one two\u3000three\u0085four", " x "]
    assert evaluate(spark, text.word_count, texts) == [3, 0, 0, 0, 4, 1]
    assert evaluate(spark, text.has_content, texts) == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]


def test_plain_words_keep_only_ascii_letters(spark):
    texts = ["Night, Ferry! 42", "wide    open\tsea", "Café2go", "霧灯", None]
    cleaned = ["night ferry", "wide open sea", "caf go", "", ""]
    assert evaluate(spark, text.plain_words, texts) == cleaned
    assert evaluate(spark, text.plain_words, cleaned) == cleaned


def test_keyword_tokens_never_span_two_keywords(spark):
    keywords = [["Déjà vu", None, "a", "b", "slow-burn", "3d", "one_take"], []]
    tokens = [["déjà", "vu", "slow", "burn", "3d", "one_take"], []]
    assert evaluate(spark, text.keyword_tokens, keywords, "array<string>") == tokens


def test_word_ngrams_require_at_least_n_words(spark):
    word_lists = [["old", "night", "ferry", "home"], ["old", "night"], []]
    ngrams = evaluate(
        spark, lambda words: text.word_ngrams(words, 3), word_lists, "array<string>"
    )
    assert ngrams == [["old night ferry", "night ferry home"], [], []]


def test_exact_date_parses_only_valid_iso_dates(spark):
    invalid = ["2023-02-29", "0000-01-01", "", None]
    invalid += ["2009", "2019-2-3", " 2019-02-03", "2019-02-03\n"]
    parsed = evaluate(spark, dates.exact_date, ["2024-02-29", *invalid])
    assert parsed == [datetime.date(2024, 2, 29)] + [None] * len(invalid)


def test_power_of_ten_is_lower_bound_of_its_log_bin(spark):
    exponents = range(-6, 16)
    bins = evaluate(
        spark, numbers.log_cell, [float(f"1e{p}") for p in exponents], "double"
    )
    assert bins == [4 * exponent for exponent in exponents]


def test_json_validation_matches_strict_parser_on_corrupted_bodies(spark):
    def is_non_empty_object(body: str) -> bool:
        try:
            parsed = json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return isinstance(parsed, dict) and bool(parsed)

    # Corrupt a valid synthetic body, both at random and in ways that lenient parsers accept.
    valid = json.dumps(record(title='Say "hi"\\', extra={"a": [1, None]}))
    rng = random.Random(1)
    bodies = [
        valid,
        f" {valid}\n",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f'{valid},{{"_seal":1}}]',
    ]
    bodies += ['{"a":NaN}', '{"a":01}', '{"a":1,}', '{"a":"\t"}', '{"a":"\\q"}']
    bodies += ['{"":0}', '{"_seal":"x"}']
    for _ in range(3000):
        offset = rng.randrange(len(valid))
        inserted = rng.choice([*'{}[]",:\\x1 \n', ""])
        bodies.append(valid[:offset] + inserted + valid[offset + rng.randrange(3) :])
    bodies += [valid[:end] for end in range(len(valid))]
    results = evaluate(spark, json_text.is_filled_object, bodies)
    assert [
        body
        for body, actual in zip(bodies, results)
        if actual != is_non_empty_object(body)
    ] == []


def test_sparse_multiplication_matches_dense():
    rng = np.random.default_rng(0)
    for density in (0.01, 0.6):
        dense = rng.normal(size=(30, 200)) * (rng.random((30, 200)) < density)
        dense[[0, 7, 29]] = 0
        batch = pa.record_batch(
            {
                "indices": [np.flatnonzero(r) for r in dense],
                "values": [r[r != 0] for r in dense],
            }
        )
        sparse, other = SparseRows.of(batch.slice(3)), rng.normal(size=(200, 4))
        product = np.vstack([chunk.times(other) for chunk in sparse.split(8)])
        np.testing.assert_allclose(product, dense[3:] @ other)
        np.testing.assert_allclose(
            sparse.squared_lengths(), (dense[3:] ** 2).sum(axis=1)
        )
