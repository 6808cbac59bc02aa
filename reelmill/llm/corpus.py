"""DataFrame helpers for the corpus operators: row keys, tokenization and staged tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.session import stage

_MAX_ROWS_TO_REPARTITION = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning a small single-file table for parallelism."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if len(table.inputFiles()) == 1 and table.count() <= _MAX_ROWS_TO_REPARTITION:
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Return ``(key, row)`` per document: a unique numeric key and a struct of all its columns.

    Keys follow ``doc_id`` order. Each row is treated as a separate document: duplicate ids are
    ordered by text, and null ids come last. The table is only sorted if it contains such rows.
    The struct prevents name collisions between the caller's columns and an operator's.
    """
    row = F.struct("*").alias("row")
    n_rows, n_ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return documents.select(F.col("doc_id").cast("long").alias("key"), row)
    row_id = F.monotonically_increasing_id()
    sorted_docs = documents.select(row, row_id.alias("tie")).orderBy(
        F.asc_nulls_last("row.doc_id"), "row.text", "tie"
    )
    return stage(sorted_docs.select(row_id.alias("key"), "row"))


def join_by_key(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a wide table with a narrow one that has at most a few rows per ``key``.

    A shuffle hash join avoids sorting the texts. It also stops Spark from broadcasting a table
    that grows with the corpus, whose size it would underestimate from files compressed tenfold.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), "key", how)


def unwrap_keyed_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo ``wrap_with_key`` and add ``results``, replacing input columns of the same name."""
    names = df.schema["row"].dataType.names
    retained_names = [
        name for name in names if name in results or name.lower() not in results
    ]
    columns = {name: F.col("row")[name] for name in retained_names} | dict(results)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def with_group_aggregates(
    df: DataFrame, group_col: str, **aggs: tuple[Callable, str]
) -> DataFrame:
    """Add per-group min, max or sum columns to a narrow table, given as ``name=(F.min, column)``.

    A plain window would send a skewed group to one task. Instead, each group is salted into as
    many buckets as there are shuffle partitions, and the window merges their partial aggregates.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets)))
    partial_aggs = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()
    )
    group_window = Window.partitionBy(group_col)
    final_aggs = {
        name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()
    }
    aggregated = (
        salted.groupBy(group_col, "part").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted.join(
        aggregated.repartition(group_col, "part"), [group_col, "part"]
    ).drop("part")


def with_column_computed_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    The optimizer would inline a plain column's expression into later filters, including the
    lambdas of higher-order array functions. It never inlines the output of a generator.
    """
    return df.withColumn(name, F.array(column)).withColumn(name, F.explode_outer(name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Literal replacements and a single-character split are several times faster than a regex.
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, as ``(doc_id, label, text)``.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored, and an id with several labels
    gets the maximum. The sampled labels are broadcast to avoid shuffling the corpus.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(F.broadcast(sampled_labels), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
