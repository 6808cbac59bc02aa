import random
from collections import Counter

import pytest

from reelmill.llm.mixing import MixtureConfig, explode_copies, compute_mixture
from reelmill.operators import skew
from reelmill.session import create_local_dataframe


@pytest.fixture(scope="module")
def corpus(spark):
    """Synthetic documents: 70% news, 20% code and 10% mixed, with 60% from a single source."""
    rng = random.Random(0)
    rows, labels = [], []
    for doc_id in range(3000):
        domains = rng.choices([["news"], ["code"], ["news", "code"]], [7, 2, 1])[0]
        words = [
            f"{rng.choice(domains)}{rng.randrange(30)}"
            for _ in range(rng.randint(4, 40))
        ]
        rows.append(
            (doc_id, " ".join(words), rng.choices(["big", "small", None], [6, 3, 1])[0])
        )
        if len(domains) == 1 and doc_id % 10 == 0:
            labels.append((doc_id, domains[0]))
    return (
        create_local_dataframe(
            spark, [*rows, (-1, None, "big")], "doc_id long, text string, source string"
        ),
        create_local_dataframe(
            spark, [*labels, (1, None), (2, "other")], "doc_id long, domain string"
        ),
    )


def shares(rows, weight_column):
    """Return the tokens sampled from each domain and source as fractions of all input tokens."""
    token_shares = Counter()
    total_tokens = sum(row.n_tokens for row in rows)
    for row in rows:
        for group, membership in {**row.posteriors, row.source: 1}.items():
            token_shares[group] += (
                row[weight_column] * row.n_tokens * membership / total_tokens
            )
    return dict(token_shares)


def test_expected_and_sampled_tokens_meet_domain_and_source_targets(corpus):
    config = MixtureConfig(
        {"news": 1, "code": 1}, {"big": 1, "small": 1}, token_share=1, max_rate=6
    )
    mixed = compute_mixture(*corpus, config)
    rows = mixed.collect()

    targets = {"news": 0.5, "code": 0.5, "big": 0.5, "small": 0.5, None: 0}
    assert shares(rows, "rate") == pytest.approx(targets, abs=0.003)
    assert shares(rows, "copies") == pytest.approx(targets, abs=0.03)
    assert all(0 <= row.rate <= 6 and abs(row.copies - row.rate) < 1 for row in rows)
    assert explode_copies(mixed).count() == sum(row.copies for row in rows)

    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rows)
    assert all(
        row.posteriors["code"] > 0.8
        for row in rows
        if "news" not in (row.text or "news")
    )
    assert sum(0.2 < row.posteriors["code"] < 0.8 for row in rows) > 30
    assert [(row.n_tokens, row.rate) for row in rows if row.text is None] == [(0, 0)]


def test_applies_temperature_to_sources_and_skips_missing_domain(corpus):
    rows = compute_mixture(
        *corpus, MixtureConfig({"news": 7, "code": 3, "poems": 5}, token_share=0.3)
    ).collect()
    source_tokens = {
        name: sum(r.n_tokens for r in rows if r.source == name)
        for name in ("big", "small")
    }
    token_shares = shares(rows, "rate")
    domain_shares = [token_shares["news"], token_shares["code"], token_shares["poems"]]
    assert domain_shares == pytest.approx([0.21, 0.09, 0], abs=0.002)
    ratio = source_tokens["big"] / source_tokens["small"]
    assert (token_shares["big"] / token_shares["small"]) ** 2 == pytest.approx(
        ratio, rel=0.05
    )


def make_one_document_per_source(spark, lengths: dict):
    """Build one synthetic news document of the given length per source, labelling the first."""
    rows = [
        (i, "news " * length, source)
        for i, (source, length) in enumerate(lengths.items())
    ]
    return (
        create_local_dataframe(spark, rows, "doc_id long, text string, source string"),
        create_local_dataframe(spark, [(0, "news")], "doc_id long, domain string"),
    )


@pytest.mark.parametrize("max_broadcast", [skew.MAX_BROADCAST_ROWS, 0])
def test_meets_per_source_targets_with_thousands_of_sources(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    lengths = {None: 9, "": 16} | {f"site{i}": 4 + i % 13 for i in range(2000)}
    mixed = compute_mixture(
        *make_one_document_per_source(spark, lengths),
        MixtureConfig({"news": 1}, token_share=0.5),
    )

    tokens_per_weight = (
        0.5 * sum(lengths.values()) / sum(n**0.5 for n in lengths.values())
    )
    expected_rates = {
        source: tokens_per_weight / n**0.5 for source, n in lengths.items()
    }
    assert dict(mixed.select("source", "rate").collect()) == pytest.approx(
        expected_rates, abs=0.002
    )


def test_corpus_that_meets_targets_is_not_resampled(spark):
    rows = compute_mixture(
        *make_one_document_per_source(spark, dict.fromkeys("abc", 9)),
        MixtureConfig({"news": 1}),
    ).collect()
    assert [(row.rate, row.copies) for row in rows] == [(1, 1)] * 3


def test_scarcest_source_limits_mixture_size_unless_its_share_is_negligible(spark):
    tables = make_one_document_per_source(
        spark, {"big": 8000, "small": 4000, "stub": 1}
    )
    mixed = compute_mixture(
        *tables, MixtureConfig({"news": 1}, {"big": 500, "small": 500, "stub": 1})
    )
    rates = dict(mixed.select("source", "rate").collect())
    assert rates == pytest.approx({"big": 0.5, "small": 1, "stub": 1}, abs=0.002)


def make_two_source_corpus(spark, domains_a: list[str], domains_b: list[str]):
    """Build labelled synthetic documents of equal length, each repeating its domain name."""
    domain_sources = [(domain, "a") for domain in domains_a] + [
        (domain, "b") for domain in domains_b
    ]
    rows = [
        (i, f"{domain} " * 100, source, domain)
        for i, (domain, source) in enumerate(domain_sources)
    ]
    df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string, domain string"
    )
    return df.drop("domain"), df.select("doc_id", "domain")


def test_maximises_mixture_size_under_joint_domain_and_source_constraints(spark):
    # Each constraint alone allows 8 documents, but a quarter must be code from "a", which has one.
    tables = make_two_source_corpus(spark, ["news"] * 5 + ["code"], ["code"] * 5)
    rows = compute_mixture(
        *tables, MixtureConfig({"news": 1, "code": 3}, {"a": 1, "b": 1})
    ).collect()
    targets = {"news": 1 / 11, "code": 3 / 11, "a": 2 / 11, "b": 2 / 11}
    assert shares(rows, "rate") == pytest.approx(targets, abs=0.005)


def test_converges_quickly_when_source_and_domain_are_highly_correlated(
    spark, monkeypatch, caplog
):
    # Synthetic data: only the short code document in "a" lets code exceed the 50% supplied by "b".
    doc_specs = [
        ("news", 20_000, "a"),
        ("code", 100, "a"),
        ("code", 20_000, "b"),
        ("news", 0, "c"),
    ]
    rows = [
        (i, f"{domain} " * n, source, domain)
        for i, (domain, n, source) in enumerate(doc_specs)
    ]
    df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string, domain string"
    )
    join_calls = []
    original_lookup_join = skew.lookup_join

    def lookup_join_spy(*args):
        join_calls.append(args)
        assert len(join_calls) < 80
        return original_lookup_join(*args)

    monkeypatch.setattr(skew, "lookup_join", lookup_join_spy)
    weights = {"news": 0.495, "code": 0.505, "poems": 1}
    config = MixtureConfig(weights, {"a": 1, "b": 1}, tolerance=0.0001)
    mixed = compute_mixture(
        df.drop("domain"), df.select("doc_id", "domain"), config
    ).sort("doc_id")
    assert [row.rate for row in mixed.collect()] == pytest.approx(
        [0.495, 1, 0.5, 0], abs=0.01
    )
    assert "were not met" not in caplog.text


def test_conflicting_targets_do_not_empty_the_corpus(spark, caplog):
    tables = make_two_source_corpus(spark, ["news"] * 3, ["code"] * 3)
    rows = compute_mixture(
        *tables, MixtureConfig({"news": 1, "code": 3}, {"a": 1, "b": 1})
    ).collect()
    assert "were not met" in caplog.text
    assert sum(row.rate for row in rows) == pytest.approx(4, abs=0.05)


def test_infeasible_targets_warn_and_return_closest_mixture(corpus, caplog):
    rows = compute_mixture(
        *corpus, MixtureConfig({"news": 1, "code": 9}, token_share=0.6)
    ).collect()
    assert "were not met" in caplog.text
    assert all(row.rate == 1 for row in rows if row.posteriors["code"] > 0.9)


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="negative"):
        compute_mixture(*corpus, MixtureConfig({"news": -1}))
