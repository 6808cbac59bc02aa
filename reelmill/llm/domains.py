"""Soft domain membership from a naive Bayes classifier, trained and applied in Spark SQL."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import stage, text_or_empty, words

N_WORD_BUCKETS = 1 << 16
# Weight of the overall word frequencies when interpolating them with each domain's frequencies.
_SMOOTHING = 0.1


def compute_domain_posteriors(
    texts: DataFrame, examples: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` (word count) and ``posteriors``, ordered as ``domains``.

    The other columns of ``texts`` must uniquely identify a row. ``examples`` has ``text`` and a
    ``label`` from ``domains``. A domain without examples gets probability 0, and a text without
    known words gets the priors. If there are no examples, the posteriors are uniform.

    Naive Bayes assumes that words are independent, which makes it overconfident on long texts.
    Dividing the log-likelihood by the square root of the token count keeps memberships soft.
    """
    examples = stage(examples)
    label_counts = dict(examples.groupBy("label").count().collect()) or dict.fromkeys(
        domains, 1
    )
    key_cols = [name for name in texts.columns if name != "text"]
    likelihood_cols = [f"evidence_{i}" for i in range(len(domains))]

    # The model has at most one row per word bucket. Broadcast it to pre-aggregate before the shuffle.
    text_likelihoods = (
        texts.select(*key_cols, F.explode_outer(words(text_or_empty())).alias("word"))
        .withColumn("bucket", _word_bucket(F.col("word")))
        .join(
            F.broadcast(_compute_log_likelihoods(examples, domains, likelihood_cols)),
            "bucket",
            "left",
        )
        .groupBy(*key_cols)
        .agg(
            F.count("word").alias("n_tokens"),
            *(F.sum(name).alias(name) for name in likelihood_cols),
        )
    )
    logits = [
        F.coalesce(F.try_divide(name, F.sqrt("n_tokens")), F.lit(0))
        + (math.log(label_counts[domain]) if domain in label_counts else -math.inf)
        for name, domain in zip(likelihood_cols, domains, strict=True)
    ]
    scored = text_likelihoods.select(
        *key_cols, "n_tokens", F.array(*logits).alias("logits")
    )
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total = F.aggregate("odds", F.lit(0.0), lambda acc, value: acc + value)
    posteriors = F.transform("odds", lambda value: value / total).alias("posteriors")
    return scored.withColumn("odds", odds).select(*key_cols, "n_tokens", posteriors)


def _word_bucket(word: Column) -> Column:
    return F.when(word.isNotNull(), F.xxhash64(word).bitwiseAND(N_WORD_BUCKETS - 1))


def _compute_log_likelihoods(
    examples: DataFrame, domains: Sequence[str], output_cols: list[str]
) -> DataFrame:
    """Return each word bucket's smoothed log probability per domain, in ``output_cols``."""
    domain_counts = (F.count_if(F.col("label") == domain) for domain in domains)
    counts = stage(
        examples.select("label", F.explode(words(F.col("text"))).alias("word"))
        .groupBy(_word_bucket(F.col("word")).alias("bucket"))
        .agg(F.count("*"), *domain_counts)
        .toDF("bucket", "overall", *output_cols)
    )
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in ("overall", *output_cols))
    ).first()

    def frequency(name: str) -> Column:
        return F.col(name) / (totals[name] or 1)

    background = _SMOOTHING * frequency("overall")
    smoothed = (
        F.log((1 - _SMOOTHING) * frequency(name) + background) for name in output_cols
    )
    return counts.select("bucket", *smoothed).toDF("bucket", *output_cols)
