"""Text expressions. All of them process the full text and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim and \s only handle ASCII whitespace; titles and overviews contain Unicode spaces too.
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}+"
_OVERVIEW_TOKEN_PATTERN = "[a-z]{2,}"
_KEYWORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_content(text: Column | str) -> Column:
    """Check that the text contains something other than Unicode whitespace. False for null."""
    return null_to_empty(text).rlike(_NON_WHITESPACE_PATTERN)


def word_count(text: Column | str) -> Column:
    """Count the words separated by Unicode whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(_NON_WHITESPACE_PATTERN))


def plain_words(text: Column | str) -> Column:
    """Normalize text to lowercase a-z words separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(null_to_empty(text)), "[^a-z]+", " "))


def tokenize_overview(text: Column | str) -> Column:
    """Return the words of ``plain_words`` that have at least two letters."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(_OVERVIEW_TOKEN_PATTERN), 0
    )


def keyword_tokens(keywords: Column | str) -> Column:
    """Split a keyword array into lowercase tokens of two or more letters, digits or underscores."""
    joined = null_to_empty(F.array_join(keywords, " "))
    return F.regexp_extract_all(F.lower(joined), F.lit(_KEYWORD_TOKEN_PATTERN), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of a word array as space-separated strings."""

    def build_ngram(last_word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(n - 1)), last_word
        )

    return F.transform(F.slice(words, n, F.size(words)), build_ngram)
