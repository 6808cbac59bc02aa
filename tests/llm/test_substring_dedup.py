import pytest

from reelmill.llm import substring_dedup
from reelmill.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose, split


def brute_force_removed_positions(texts, window_size):
    """Yield the positions of the words that deduplication should remove from each text."""
    seen = set()
    for words in map(split, texts):
        removed = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield removed


@pytest.mark.parametrize(
    "window, fold, shard_text_bytes, max_tasks",
    [(20, 1 << 20, 20_000, 100), (3, 500, 20_000, 100), (3, 500, 1000, 1)],
)
def test_matches_brute_force(
    spark, monkeypatch, window, fold, shard_text_bytes, max_tasks
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_FOLD", fold)
    passage = prose("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose("copy", 100)] * 7,
        *(f"{prose(i, 5 * i)}\n{passage}\t{prose(i + 50, 30)}" for i in range(6)),
        passage.replace(" ", " \n"),
        passage.upper(),
        " ".join(split(passage)[:19]),
        " ".join(split(passage)[5:25]),
        f"{prose('twice', 25)} | {prose('twice', 25)}",
        prose("long", 30_000),
    ]
    result_df = remove_repeated_windows(
        documents(spark, texts), window, shard_text_bytes, max_tasks
    )

    for row, text, removed in zip(
        by_id(result_df),
        texts,
        brute_force_removed_positions(texts, window),
        strict=True,
    ):
        assert split(row.text) == [
            word for i, word in enumerate(split(text)) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(split(text)), len(removed))
        assert [span.start for span in row.removed_spans] == sorted(
            i for i in removed if i - 1 not in removed
        )
        assert removed or row.text == text


def test_keeps_passage_in_lowest_doc_id_and_preserves_whitespace(spark):
    texts = ["Intro:\n\na b c d\nend.\n", "a b c d"]
    rows = by_id(
        remove_repeated_windows(documents(spark, texts, ids=[5, -(2**62)]), window=3)
    )
    assert [row.text for row in rows] == ["a b c d", "Intro:\n\nend.\n"]
