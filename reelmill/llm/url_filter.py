"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule.

Each rule is indexed by its least frequent literal token, based on URL token counts from Spark.
A URL's tokens are used to look up a few candidate rules, and only their regular expressions are
evaluated. The index size depends only on the rules, and URLs are never shuffled, so a hot host
causes no skew.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import unwrap_keyed_rows
from reelmill.session import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Index key for rules with no literal token. These are candidates for every URL.
_NO_TOKEN = ""


class Rule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, with ``path`` as a path prefix.

    In both patterns, ``*`` matches any characters and ``^`` matches an alphanumeric token boundary.
    For example, the host ``*^casino^*`` matches ``my-casino.example`` but not
    ``occasinos.example``. If several rules match, the highest ``priority`` wins. Ties go to the
    longest pattern, then to block rules, then to the rule listed first.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    @property
    def name(self) -> str:
        return self._folded_host + self.path

    @property
    def _folded_host(self) -> str:
        return self.host.encode().lower().decode()

    def tokens(self) -> list[str]:
        """Return the literals that appear as complete tokens in every matching URL."""
        whole_token_pattern = f"(?<![*A-Za-z0-9]){_TOKEN_PATTERN}(?![*A-Za-z0-9])"
        return re.findall(whole_token_pattern, f"{self._folded_host} {self.path}*")

    def expression(self) -> str:
        """Return a regex matching a prefix of ``host?path``. Neither part can contain ``?``."""

        def to_regex(pattern: str) -> str:
            token_boundary = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
            return (
                re.escape(pattern)
                .replace(r"\^", token_boundary)
                .replace(r"\*", "[^?]*")
            )

        subdomains = "" if self.host.startswith("*") else r"(?:[^?]*\.)?"
        return rf"{subdomains}{to_regex(self._folded_host)}\?{to_regex(self.path)}"


# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_HOST_RULES = tuple(
    Rule(BLOCK, f"*^{word}^*", priority=-1) for word in BLOCKED_HOST_WORDS
)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def build_index(
    rules: Sequence[Rule], url_counts: Mapping[str, int]
) -> dict[str, list[tuple[int, str]]]:
    """Index each rule's position and regex by the rule's least frequent token in the URLs.

    Ties go to the token that appears in the fewest rules.
    """
    tokens_by_rule = [rule.tokens() for rule in rules]
    rule_counts = Counter(token for tokens in tokens_by_rule for token in tokens)
    index = defaultdict(list)
    for position, (rule, tokens) in enumerate(zip(rules, tokens_by_rule, strict=True)):
        rarest_token = min(
            tokens,
            key=lambda t: (url_counts.get(t, 0), rule_counts[t]),
            default=_NO_TOKEN,
        )
        index[rarest_token].append((position, rule.expression()))
    return dict(index)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``verdict``, and the matched ``rule`` and ``priority``.

    If no rule matches, ``rule`` and ``priority`` are null and the verdict is ``default``. A null
    ``url``, or one without ``://``, has an empty host and path. Rows are evaluated independently,
    so duplicate rows get the same verdict. Empty input produces empty output.
    """
    if unknown := {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")
    rules = sorted(
        rules, key=lambda rule: (-rule.priority, -len(rule.name), rule.verdict != BLOCK)
    )
    host, path = parse_host_and_path(F.col("url"))
    urls = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    match_key = F.concat_ws("?", "host", "path")

    index = build_index(rules, _count_rule_tokens(urls, match_key, rules))
    outcomes = [(rule.name, rule.priority, rule.verdict) for rule in rules]
    outcomes.append((None, None, default))
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((index, outcomes))
    outcome_type = pa.struct(
        {"rule": pa.string(), "priority": pa.int32(), "verdict": pa.string()}
    )

    @F.arrow_udf("struct<rule string, priority int, verdict string>")
    def match_rules_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, outcomes = broadcast_rules.value
        compile_regex = lru_cache(maxsize=1 << 16)(re.compile)

        def match_url(url: str) -> tuple:
            tokens = {_NO_TOKEN, *compile_regex(_TOKEN_PATTERN).findall(url)}
            candidates = sorted(
                entry for token in tokens for entry in index.get(token, ())
            )
            return outcomes[
                next(
                    (
                        i
                        for i, pattern in candidates
                        if compile_regex(pattern).match(url)
                    ),
                    -1,
                )
            ]

        for batch in batches:
            yield pa.array([match_url(url) for url in batch.to_pylist()], outcome_type)

    output_columns = {"host": F.col("host"), "path": F.col("path")}
    output_columns |= {name: F.col("outcome")[name] for name in outcome_type.names}
    return unwrap_keyed_rows(
        urls.withColumn("outcome", match_rules_udf(match_key)), output_columns
    )


def _count_rule_tokens(
    urls: DataFrame, match_key: Column, rules: Sequence[Rule]
) -> dict[str, int]:
    """Count the occurrences of each rule token across all URLs."""
    rule_tokens = {(token,) for rule in rules for token in rule.tokens()}
    rule_tokens = F.broadcast(
        create_local_dataframe(urls.sparkSession, rule_tokens, "token string")
    )
    url_tokens = urls.select(
        F.explode(F.regexp_extract_all(match_key, F.lit(_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    return dict(
        url_tokens.join(rule_tokens, "token").groupBy("token").count().collect()
    )
