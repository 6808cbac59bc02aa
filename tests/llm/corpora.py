"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.session import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tor", "vé", "zü", "an", "pri", "do", "ßa"]


def prose(seed, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with three partitions. Ids default to 0, 1, 2, etc."""
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "no\u00a0break\u2003space\x1cand\x85more\x00nul",
    " lead and trail \x0b\x0c\r\n",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0308 漢字かな 🙂🙂 \U00010d50",
    "it's DON'T <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12½3",
    "a" * 3000,
    "ab " * 500,
]

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    *[(1, prose(1, 60), "en", "web", 1)] * 2,
    (2, prose(2, 60), "de", "web", 2),
    (2, prose(3, 60), "en", None, None),
    (3, None, None, None, None),
    (4, "", "en", "books", 0),
    (5, prose(5, 25_000), "xx", "books", 5),
    (None, prose(6, 60), "en", "web", 6),
    (None, None, None, None, None),
]
# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row a.b url root KEPT keep Score rate n_removed copy".split()
)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` plus the conflicting columns, each set to its own name."""
    df = create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
