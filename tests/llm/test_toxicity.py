import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmill.llm.char_ngrams import count_ngrams
from reelmill.llm.corpus import read_table
from reelmill.llm.queries import is_held_out, toxicity_scores, with_toxicity
from reelmill.llm.toxicity import score_toxicity, train_toxicity
from reelmill.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose
from tests.stages import finished_stages

# Nonsense words that stand in for real insults.
INSULTS = ["grobnik", "flarghead", "Wuxwit", "quibjaw"]
LABELS = "doc_id long, toxic int"


def insulting(seed, n_words):
    insults = random.Random(seed).choices(INSULTS, k=2 + n_words // 100)
    return f"{prose(seed, n_words)} {' '.join(insults)}"


def test_ngram_counts_match_brute_force_and_respect_document_boundaries():
    texts = ["Abab\tabAB é", "", None, "ab", "abab abab é"]
    doc_indices, buckets, counts, _ = count_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        padded = f" {text or ''} ".lower().replace("\t", " ")
        ngrams = (
            padded[j : j + n] for n in range(4, 8) for j in range(len(padded) - n + 1)
        )
        assert sorted(counts[doc_indices == i]) == sorted(Counter(ngrams).values())
    assert buckets[doc_indices == 0].tolist() == buckets[doc_indices == 4].tolist()


def test_classifies_unseen_texts_including_long_texts_with_toxic_endings(spark):
    texts = [(prose if i % 5 else insulting)(i, 20 + i) for i in range(250)]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(250)),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        documents(spark, texts), create_local_dataframe(spark, labels, LABELS)
    )

    toxic = [insulting(f"new{n}", n) for n in (3, 50, 400, 20_000)]
    clean = [*EDGE_CASE_TEXTS, *(prose(f"new{n}", n) for n in (3, 50, 400, 20_000))]
    scores = [
        row.score
        for row in by_id(score_toxicity(documents(spark, toxic + clean), model))
    ]
    assert all(0.5 < score <= 1 for score in scores[:4])
    assert all(0 <= score < 0.5 for score in scores[4:])


@pytest.mark.parametrize(
    "labels, flagged", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, flagged):
    docs_df = documents(spark, ["some words", "others", None])
    model = train_toxicity(docs_df, create_local_dataframe(spark, labels, LABELS))
    (score,) = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert (score >= 0.5) == flagged


def test_predicts_held_out_labels_without_leakage(spark, small_tables):
    docs_df, labels_df = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    rows = by_id(toxicity_scores(spark, small_tables))
    labels = dict(labels_df.drop("quality").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.93

    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - is_held_out().cast("int"))
    )
    rescored = by_id(with_toxicity(docs_df, flipped_df).select("doc_id", "score"))
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in rows], abs=1e-3
    )


def test_training_collects_only_selected_features(spark):
    # Use random letters so that the n-grams populate many hash buckets.
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)))
        for i in range(300)
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string")
    with finished_stages(spark) as stages:
        model = train_toxicity(
            docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
        )
    assert len(model.buckets) == 128
    assert max(stage.resultSize() for stage in stages) < 500_000
