import re
from collections import Counter

import numpy as np

from reelmill.llm.corpus import read_table
from reelmill.llm.decision_list import Condition, learn_rules
from reelmill.llm.quality import COUNT_COLUMNS, apply_quality_rules, learn_quality_rules
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose, split


def brute_force_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    ]


def make_numbered_words(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_counts_and_base_rules_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "x\n\n \nx\nx \n\n \nx\r\nx",
        "#1 *$%& | <b> a b c d a b c",
        make_numbered_words(49),
        make_numbered_words(50),
        f"{make_numbered_words(25)} {make_numbered_words(50, 'x')} {make_numbered_words(25)}",
        f"{make_numbered_words(25)} {make_numbered_words(49, 'x')} {make_numbered_words(25)}",
        prose(1, 30_000) * 2,
    ]
    # The filter must not make Spark recompute a long text's trigrams for each of its words.
    result_df = apply_quality_rules(documents(spark, texts), []).filter(
        "n_repeat_words >= 0"
    )
    for row, text in zip(by_id(result_df), texts, strict=True):
        expected = brute_force_counts(text)
        assert [row[name] for name in COUNT_COLUMNS] == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[-1] > expected[0])
        assert row.kept == (not row.base_failed)


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 4)).view([(name, float) for name in "abcd"]).ravel()
    true_labels = (rows["a"] > 0.8) | ((rows["b"] <= 0.3) & (rows["c"] > 0.6))
    rules = learn_rules(rows, true_labels ^ (rng.random(3000) < 0.02))

    matches = [
        np.all([cond.holds(rows[cond.feature]) for cond in rule], axis=0)
        for rule in rules
    ]
    assert np.mean(np.any(matches, axis=0) == true_labels) > 0.99
    assert len(rules) <= 5


def test_single_class_or_constant_features_yield_no_rules():
    rows = np.zeros(9, [("a", float)])
    for labels in ([True] * 9, [False] * 9, [True, False, True] * 3):
        assert learn_rules(rows, np.array(labels)) == []


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        (Condition("capital_share", True, 0.5),),
        (Condition("n_words", False, 70),),
    ]
    texts = [prose(1, 60).upper(), prose(1, 60), prose(1, 80)]
    rows = by_id(apply_quality_rules(documents(spark, texts), rules))
    actual = [(row.rejected_by, row.kept) for row in rows]
    assert actual == [
        ("capital_share > 0.5", False),
        ("n_words <= 70", False),
        (None, True),
    ]


def test_learned_rules_generalize_and_run_without_python_udfs(spark, small_tables):
    docs_df, labels_df = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out = (
        result_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .filter("n_words >= 50")
        .collect()
    )
    assert np.mean([row.kept for row in held_out if row.quality]) >= 0.95
    assert np.mean([row.kept for row in held_out if not row.quality]) <= 0.2
    assert not re.search("Python|Arrow", result_df._jdf.queryExecution().toString())
