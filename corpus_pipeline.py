"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``. ``sf_dir`` is the directory containing the
``labels`` table. See the operator docstrings for how null, empty and duplicate rows are handled.

To write the training sequences themselves::

    spark-submit corpus_pipeline.py --data DIR --work DIR --output DIR
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.corpus import read_table, unwrap_keyed_rows
from reelmill.llm.mixing import explode_copies
from reelmill.llm.near_dedup import cluster_near_duplicates
from reelmill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from reelmill.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    with_mixing_rates,
    with_toxicity,
)
from reelmill.llm.suffix_dedup import remove_repeated_bytes
from reelmill.session import build_session, temporary_staging
from reelmill.sources.workspace import Workspace

logger = logging.getLogger("reelmill.llm.pipeline")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled ones."""
    scored = with_toxicity(
        _to_operator_input(docs), read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(scored.filter(F.col("score") < TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return _restore_columns(
        cluster_near_duplicates(_to_operator_input(docs)).filter("keep")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop documents that become blank."""
    deduplicated = remove_repeated_bytes(_to_operator_input(docs))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    retained = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return unwrap_keyed_rows(retained, {"text": F.col("text"), "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each domain's and source's token share matches its target weight."""
    with_rates = with_mixing_rates(
        _to_operator_input(docs, "lang", "source"), read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(explode_copies(with_rates))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back.

    Reusing a previous run's ``work_dir`` resumes after the last completed stage, unless
    ``documents`` or ``labels`` have changed. Use a new directory after changing the code.
    """
    return _run_stale_stages(Workspace(spark, sf_dir, work_dir), STAGES)


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, work_dir: str | None = None
) -> None:
    """Write the sequences planned by ``run``, with their token ids, to a new Parquet table."""
    docs = _run_stale_stages(Workspace(spark, sf_dir, work_dir), STAGES[:-1])
    with temporary_staging(spark):
        assemble_sequences(pack_pieces(tokenize_into_pieces(docs))).write.parquet(
            output
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", dest="sf_dir", required=True, help="holds documents and labels"
    )
    parser.add_argument(
        "--work", dest="work_dir", help="keeps each stage's result, to resume from"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder that gets the sequences"
    )
    options = vars(parser.parse_args())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    write_sequences(build_session("corpus pipeline"), **options)


def _run_stale_stages(workspace: Workspace, stages: list) -> DataFrame:
    """Run each stage whose published output is missing or out of date with its input."""
    spark, data = workspace.spark, workspace.data
    docs = read_table(spark, data.path, "documents")
    inputs = (data / "documents.parquet", data / "labels.parquet")
    source_version = "; ".join(
        f"{table.path}, {table.fingerprint()}" for table in inputs
    )
    for name, transform in stages:
        output_table = workspace.table(f"corpus_{name}")
        if not output_table.stems_from(source_version):
            with temporary_staging(spark):
                output_table.replace(
                    transform(spark, docs, data.path), source=source_version
                )
        docs = output_table.read()
        source_version = output_table.version()
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s: %d rows in %s", name, docs.count(), output_table.current().path
            )
    return docs


def _to_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting other columns in ``row`` so they aren't overwritten."""
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    return docs.select("doc_id", "text", *extra_columns, row)


def _restore_columns(df: DataFrame) -> DataFrame:
    return unwrap_keyed_rows(df, {"text": F.col("text")})


if __name__ == "__main__":
    main()
