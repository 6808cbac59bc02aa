"""Tests that the core operators stay exact on skewed keys and tables too large for one task."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmill.operators import ranking, side_input, skew, summaries
from reelmill.operators.side_input import SideInput
from reelmill.operators.skew import lookup_join
from reelmill.operators.summaries import Summary, summarize
from reelmill.plans import lookups
from reelmill.session import (
    CHECKPOINT_SETTING,
    concurrently,
    create_local_dataframe,
    materialize,
    new_scratch_path,
    temporary_staging,
)
from reelmill.sources.folders import Folder
from tests.expected import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 3000 rows, a third of which have key 0."""
    ids = spark.range(3000, numPartitions=5)
    return ids.selectExpr("id", "if(id % 3 = 0, 0, 1 + id % 50) AS key")


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("max_sorted", [10, 1_000_000])
def test_quantiles_are_exact_with_range_narrowing_or_full_sort(
    spark, monkeypatch, max_sorted
):
    monkeypatch.setattr(summaries, "MAX_SORTED_VALUES", max_sorted)
    rng, n = np.random.default_rng(0), 40_001
    columns = {
        "tail": rng.lognormal(0, 3, n),
        "ties": np.where(rng.random(n) < 0.4, 7.0, rng.normal(7, 1, n)),
        "two": np.arange(n) % 2.0,
        "flat": np.full(n, -2.5),
    }
    probabilities = [0, 0.1, 0.25, 0.5, 0.50001, 0.75, 0.99999, 1]
    df = spark.createDataFrame(pa.table(columns)).repartition(7)
    stats = summarize(df, list(columns), probabilities)
    for name, values in columns.items():
        expected = np.quantile(values, probabilities)
        assert list(stats[name].quantiles.values()) == pytest.approx(
            expected, rel=1e-12
        )
        assert stats[name].variance == pytest.approx(values.var(), abs=1e-12, rel=1e-9)


def test_quantiles_are_exact_after_multiple_narrowing_passes(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_SORTED_VALUES", 10)
    n = 3_000_000
    permuted_df = spark.range(n).selectExpr(f"id * 1000003 % {n} AS value")
    stats = summarize(permuted_df, ["value"], [0.75])
    assert stats["value"].quantiles == {0.75: 0.75 * (n - 1)}


def test_summaries_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [(a, None) for a in (1, 2, None, 3, 4)], "a int, b int"
    )
    stats = summarize(df, ["a", "b"], [0.75])
    assert stats["a"] == Summary(4, 1, 4, 2.5, 1.25, {0.75: 3.25})
    assert stats["b"] == Summary(quantiles={0.75: None})


def test_rows_are_numbered_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.number_rows(
        session.range(5000, numPartitions=3), [F.desc("id")], "number"
    )
    assert collect_sorted_rows(
        numbered_df.select(F.col("id") + F.col("number")).distinct()
    ) == [(5000,)]
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_matches_pandas_for_small_and_large_limits(spark, limit):
    df = spark.range(6000).selectExpr("id", "if(id < 2000, 0, id div 500) AS key")
    actual = ranking.top_per_group(df, ["key"], [F.desc("id")], limit).toPandas()
    expected = (
        df.toPandas().sort_values("id", ascending=False).groupby("key").head(limit)
    )
    expected["place"] = expected.groupby("key").cumcount() + 1
    assert sorted(map(tuple, actual.to_numpy())) == sorted(
        map(tuple, expected.to_numpy())
    )


def test_top_per_group_applies_small_limit_before_shuffle(skewed, capsys):
    plan = get_physical_plan(ranking.top_per_group(skewed, ["key"], ["id"], 10), capsys)
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("n_rows", [60, skew.MAX_BROADCAST_ROWS + 1])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(spark, skewed, how, n_rows):
    facts_df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(60).selectExpr("id div 2 AS key", "id AS value")
    joined_df = lookup_join(facts_df, lookup_df, n_rows, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_prefilter_applies_only_within_broadcast_key_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    assert skew.prefilter_by_keys(skewed, spark.range(1).toDF("key")).count() == 1000
    assert skew.prefilter_by_keys(skewed, spark.range(2).toDF("key")) is skewed


@pytest.mark.parametrize(
    "row_bytes, is_split", [(8, False), (side_input.MAX_BROADCAST_BYTES // 4, True)]
)
def test_full_side_input_is_applied_once_per_row(
    spark, monkeypatch, row_bytes, is_split
):
    def append_chunk_total(chunk, batches):
        for batch in batches:
            yield batch.append_column(
                "total", pa.repeat(sum(chunk["id"].to_pylist()), len(batch))
            )

    side = SideInput.of(spark.range(20), ["id"], F.lit(row_bytes))
    totals_df = side.apply(
        append_chunk_total, spark.range(100), "id bigint, total bigint"
    )
    assert side.is_split == is_split
    assert dict(totals_df.groupBy("id").sum("total").collect()) == dict.fromkeys(
        range(100), 190
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_temporary_staging_deletes_only_its_own_tables(spark):
    existing_files = materialize(spark.range(3)).inputFiles()
    with temporary_staging(spark):
        (temp_files,) = concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()]
        )
    assert all(Folder(spark, path).exists() for path in existing_files)
    assert temp_files and not any(Folder(spark, path).exists() for path in temp_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_lookups_use_predicate_pushdown_and_column_pruning(spark, tiny_tables, capsys):
    plan = get_physical_plan(lookups.top_rated_movies(spark, tiny_tables), capsys)
    assert "GreaterThanOrEqual(vote_count,1000)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "overview" not in plan and "Exchange" not in plan


def test_medians_of_typical_columns_are_exact_without_sketching(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_SORTED_VALUES", 100)
    monkeypatch.delattr(summaries, "_measure")
    columns = {
        "spread": "exp(randn(1))",
        "tied": "double(id % 7)",
        "constant": "2D",
        "halved": "double(id % 2)",
    }
    df = spark.range(30_000).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    stats = summaries.summarize(df, list(columns), [0, 0.5, 1])
    for name, values in df.toPandas().items():
        expected = values.quantile([0, 0.5, 1]).to_dict()
        assert stats[name].quantiles == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("outlier", ["1e15D", "double('inf')"])
def test_quantiles_are_exact_when_outlier_forces_values_into_one_bin(
    spark, monkeypatch, outlier
):
    monkeypatch.setattr(summaries, "MAX_SORTED_VALUES", 10)
    n = 3_000_000
    df = spark.range(n + 1).selectExpr(
        f"if(id < {n}, id * 1000003 % {n}, {outlier}) AS value"
    )
    assert summarize(df, ["value"], [0.75])["value"].quantiles == {0.75: 0.75 * n}
