"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import read_table, text_or_empty, words
from reelmill.llm.mixing import MixtureConfig, compute_mixture
from reelmill.llm.near_dedup import cluster_near_duplicates
from reelmill.llm.nearest_neighbours import nearest_neighbours
from reelmill.llm.packing import SEQUENCE_LENGTH, tokenize_into_pieces, pack_pieces
from reelmill.llm.quality import COUNT_COLUMNS, apply_quality_rules, learn_quality_rules
from reelmill.llm.substring_dedup import remove_repeated_windows
from reelmill.llm.suffix_dedup import remove_repeated_bytes
from reelmill.llm.token_counts import count_tokens
from reelmill.llm.toxicity import score_toxicity, train_toxicity
from reelmill.llm.url_filter import ALLOW, BLOCK, BLOCKED_HOST_RULES, Rule, filter_urls

SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
JUNK_DOMAIN = "junk"
# Use as much of the corpus as possible without upsampling, while downsampling English and junk
# and flattening the source distribution.
MIXTURE = MixtureConfig(
    {"en": 0.45, "de": 0.19, "fr": 0.19, "es": 0.13, JUNK_DOMAIN: 0.04}
)
TOXICITY_THRESHOLD = 0.5


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and an output digest per document."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return word counts and an output digest per document."""
    digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256)
    deduplicated = remove_repeated_windows(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum instead of its token ids."""
    pieces = (
        tokenize_into_pieces(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces).drop("doc_key")


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the plan for packing all documents into 2048-token sequences."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, falling back to a host blocklist ``pattern``."""
    evaluated = filter_urls(
        read_table(spark, sf_dir, "pages"), SITE_RULES + BLOCKED_HOST_RULES
    )
    is_site_rule = F.col("priority") == 0
    return evaluated.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "class_id", "keep")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def with_mixing_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply ``MIXTURE``. A labelled document's domain is junk if quality is 0, else its language."""
    quality_labels = (
        labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).dropna()
    )
    languages = documents.groupBy("doc_id").agg(F.max("lang").alias("lang"))
    domain = F.when(F.col("quality") == 0, JUNK_DOMAIN).otherwise(F.col("lang"))
    return compute_mixture(
        documents,
        quality_labels.join(languages, "doc_id").withColumn("domain", domain),
        MIXTURE,
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the mixture."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    mixture = with_mixing_rates(*tables)
    return mixture.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the fixed and learned rules."""
    documents = read_table(spark, sf_dir, "documents")
    rules = learn_quality_rules(documents, read_table(spark, sf_dir, "labels"))
    evaluated = apply_quality_rules(documents, rules)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model trained on labelled documents outside the holdout set."""
    return score_toxicity(
        documents, train_toxicity(documents, labels.filter(~is_held_out()))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return with_toxicity(*tables).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
