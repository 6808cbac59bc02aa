"""The raw catalogue's exchange format: UTF-8 files that each contain one JSON array of movies.

Each array is read by a single task, so split a large catalogue into many files or use JSON Lines.
"""

import math

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmill.functions.json_text import STRICT_JSON
from reelmill.operators.raw_catalog import assign_positions_after
from reelmill.schemas import INPUT_SCHEMAS, MOVIE_FIELDS
from reelmill.session import materialize_and_aggregate

RECORDS_PER_FILE = 5_000

_FILE_ORDER = ("file_path", "file_block_start", "item_no")


def read_json_records(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read nested raw records from JSON files, parsing them once and raising on malformed input.

    Records without an ``ingest_seq`` are numbered after the others, ordered by file name and then
    by position within the file.
    """
    if not json_lines:
        _validate_json_array_files(spark, path)
    reader = spark.read.schema(INPUT_SCHEMAS["raw_movies"]).options(**STRICT_JSON)
    parsed_df = _with_file_order_columns(
        reader.json(path, multiLine=not json_lines, mode="FAILFAST")
    )
    is_missing_seq = F.isnull("ingest_seq")
    try:
        result = materialize_and_aggregate(
            parsed_df, F.max("ingest_seq"), F.count_if(is_missing_seq)
        )
    except Py4JJavaError as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        raise ValueError(f"{path} is not well-formed JSON") from error
    records_df, max_seq, n_missing_seq = result
    if n_missing_seq:
        sequenced_df = assign_positions_after(
            max_seq or 0, records_df.filter(is_missing_seq), _FILE_ORDER, "ingest_seq"
        )
        records_df = records_df.filter(~is_missing_seq).unionByName(sequenced_df)
    return records_df.drop(*_FILE_ORDER)


def _with_file_order_columns(df: DataFrame) -> DataFrame:
    item_no = F.monotonically_increasing_id().alias("item_no")
    return df.select("*", "_metadata.file_path", "_metadata.file_block_start", item_no)


def _validate_json_array_files(spark: SparkSession, path: str) -> None:
    """Reject empty files and content after a file's first value, which Spark's reader ignores.

    Files are split into chunks at closing brackets. A running quote count identifies the
    brackets outside string literals, which gives the nesting depth at the start of each chunk.
    """
    chunks_df = spark.read.text(path, lineSep="]")
    if (
        n_empty := len(chunks_df.inputFiles())
        - spark.read.format("binaryFile").load(path).count()
    ):
        raise ValueError(
            f"{path} is not well-formed JSON: {n_empty} of its files are empty"
        )

    def count_open_brackets(text: Column) -> Column:
        return F.regexp_count(F.regexp_replace(text, '"[^"]*"?', ""), F.lit(r"\["))

    without_escapes = F.regexp_replace("value", r"\\.", "")
    chunk_stats_df = _with_file_order_columns(chunks_df).select(
        *_FILE_ORDER,
        F.regexp_extract("value", r"[^\s\uFEFF]", 0).alias("first"),
        F.regexp_count(without_escapes, F.lit('"')).alias("quotes"),
        F.array(
            count_open_brackets(without_escapes),
            count_open_brackets(F.concat(F.lit('"'), without_escapes)),
        ).alias("opened"),
    )
    file_window = Window.partitionBy("file_path").orderBy(*_FILE_ORDER)
    running_quotes = F.sum("quotes").over(file_window)
    depth_change = F.col("opened")[(running_quotes - F.col("quotes")) % 2] - (
        1 - running_quotes % 2
    )
    is_outside_array = F.sum("change").over(file_window) <= F.col("change")
    is_invalid = F.when(
        F.row_number().over(file_window) == 1, F.col("first") != "["
    ).otherwise(is_outside_array & (F.col("first") != ""))
    flagged_df = chunk_stats_df.withColumn("change", depth_change).withColumn(
        "is_stray", is_invalid
    )
    if (
        malformed_path := flagged_df.filter("is_stray")
        .agg(F.min("file_path"))
        .first()[0]
    ):
        raise ValueError(
            f"{malformed_path} is not well-formed JSON: it must hold one array alone"
        )


def write_json_arrays(
    raw_df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write nested raw records as JSON array files. The output folder must not already exist.

    An array cannot be split across tasks, so records are hash-partitioned by their unique
    ``ingest_seq`` into files of roughly ``records_per_file`` records each.
    """
    n_files = max(1, math.ceil(raw_df.count() / records_per_file))
    bucketed_df = raw_df.select(
        F.pmod(F.xxhash64("ingest_seq"), F.lit(n_files)).cast("int").alias("file_no"),
        F.to_json(F.struct("ingest_seq", "id", *MOVIE_FIELDS, "adult")).alias("record"),
    )
    file_numbers_df = raw_df.sparkSession.range(n_files).selectExpr(
        "int(id) AS file_no"
    )
    padded_df = bucketed_df.unionByName(file_numbers_df, allowMissingColumns=True)
    partitioned_df = padded_df.repartitionById(n_files, "file_no")
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")
    )
    arrays_df = partitioned_df.groupBy("file_no").agg(json_array.alias("text"))
    arrays_df.select("text").write.option("maxRecordsPerFile", 1).text(path)
