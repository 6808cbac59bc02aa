"""Tests for the catalog jobs' workspace outputs and rerun behavior."""

import json
from pathlib import Path

import pytest

from reelmill import cli
from reelmill.plans import exploration, ingest, lookups, store
from reelmill.sources.workspace import Workspace
from tests.builders import (
    append_input_file,
    make_listing_page,
    make_response,
    write_tables,
)
from tests.expected import collect_sorted_rows, run_sql, stored_movies


def test_extraction_adds_only_missing_records(spark, tmp_path, work):
    pages = [make_listing_page(1, 1, 1, [3, 2]), make_listing_page(2, 1, 2, [2, 1])]
    data_dir = write_tables(tmp_path / "data", listing_pages=pages)
    append_input_file(
        data_dir,
        "detail_responses",
        [
            make_response(1, 1),
            make_response(2, 2, http_status=404),
            make_response(3, 3),
        ],
    )
    assert collect_sorted_rows(ingest.extract_catalog(spark, data_dir, work)) == [
        (2, 0, 1, 3, 2)
    ]

    append_input_file(
        data_dir,
        "detail_responses",
        [make_response(4, 2, 2), make_response(5, 1, 2, title="Fetched Again")],
    )
    assert collect_sorted_rows(ingest.extract_catalog(spark, data_dir, work)) == [
        (1, 2, 0, 3, 3)
    ]
    saved_df = ingest.load_saved_records(spark, data_dir, work)
    assert collect_sorted_rows(saved_df.select("ingest_seq", "movie_id")) == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]
    assert saved_df.filter("title = 'Fetched Again'").isEmpty()

    forced_df = ingest.extract_catalog(spark, data_dir, work, n_movies=2, force=True)
    assert collect_sorted_rows(forced_df) == [(2, 0, 0, 2, 2)]


def test_discovery_reuses_saved_ids_when_enough_exist(spark, tmp_path, work):
    def discover_ids(**options) -> list[int]:
        ids_df = ingest.discover_movie_ids(spark, str(tmp_path), work, **options)
        return [row.movie_id for row in sorted(ids_df.collect())]

    append_input_file(
        tmp_path,
        "listing_pages",
        [make_listing_page(1, 1, 1, [1, 2, 3]), make_listing_page(2, 2, 1, [4])],
    )
    assert discover_ids(n_movies=3) == [1, 2, 3, 4]
    append_input_file(
        tmp_path,
        "listing_pages",
        [make_listing_page(3, 1, 1, [7, 8, 9]), make_listing_page(4, 2, 1, [5, 6])],
    )
    assert discover_ids(n_movies=2) == [1, 2, 5, 6]
    assert discover_ids(n_movies=3) == [1, 2, 3, 5, 6]
    assert discover_ids(n_movies=2, force=True) == [7, 8, 5, 6]


def test_raw_catalog_upsert_is_idempotent(spark, odd_tables, work):
    ingest.upsert_raw_catalog(spark, odd_tables, work)
    initial_rows = collect_sorted_rows(Workspace(spark, odd_tables, work).raw_movies())
    rerun_df = ingest.upsert_raw_catalog(spark, odd_tables, work)
    assert (
        collect_sorted_rows(Workspace(spark, odd_tables, work).raw_movies())
        == initial_rows
    )
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [
        ("kept",),
        ("updated",),
    ]


@pytest.mark.parametrize("tables", ["odd_tables", "tiny_tables"])
def test_exported_json_round_trips_to_source_rows(spark, request, tables, work):
    data_dir = request.getfixturevalue(tables)
    docs_df = store.export_store_documents(spark, data_dir, work)
    exported = {row.movie_id: row for row in docs_df.collect()}
    sql = """SELECT * EXCLUDE load_seq REPLACE (release_date::VARCHAR AS release_date)
        FROM stored_movies"""
    for movie in run_sql(sql, data_dir).to_pylist():
        assert json.loads(exported[movie["movie_id"]].document) == movie
        assert exported[movie["movie_id"]].null_fields == [
            k for k, v in movie.items() if v is None
        ]
    lines_df = spark.read.text(
        Workspace(spark, data_dir, work).export("store_documents").current().path
    )
    assert collect_sorted_rows(lines_df) == sorted(
        (row.document,) for row in exported.values()
    )


def test_zero_limit_returns_all_rows_in_order(spark, tiny_tables):
    result_df = lookups.movies_by_language(spark, tiny_tables, language="en", limit=0)
    rows = sorted(result_df.collect())
    expected = (
        stored_movies(tiny_tables)
        .query("original_language == 'en'")
        .sort_values("load_seq")
    )
    assert [(row.place, row.movie_id) for row in rows] == list(
        enumerate(expected.index, start=1)
    )


def test_schema_is_independent_of_limit(spark, odd_tables):
    dtypes = [
        lookups.top_rated_movies(spark, odd_tables, limit=n).dtypes
        for n in (0, 10, 10_001)
    ]
    assert dtypes[0] == dtypes[1] == dtypes[2] and dtypes[0][0] == ("place", "int")


def test_exploration_publishes_nine_chart_tables(spark, tiny_tables, work):
    exploration.explore_catalog(spark, tiny_tables, work)
    names = [path.name for path in Path(work, "tables").glob("chart_*")]
    assert len(names) == 9
    workspace = Workspace(spark, tiny_tables, work)
    assert not any(workspace.table(name).read().isEmpty() for name in names)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for stats in exploration.approx_box_statistics(spark, data_dir).collect():
        values = stored_movies(data_dir)[stats.column_name].dropna()
        assert stats.n_values == len(values)
        assert (stats.min_value, stats.max_value) == (values.min(), values.max())
        for quantile, estimate in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
        margin = 1.5 * (stats.q3 - stats.q1)
        assert (
            stats.n_outliers
            == (~values.between(stats.q1 - margin, stats.q3 + margin)).sum()
        )


def test_cli_passes_options_to_job(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(cli, "show_reports_in_log", lambda: None)
    output = str(tmp_path / "result")
    cli.main(
        [
            "search_by_keyword",
            "--data",
            odd_tables,
            "--keyword",
            "3d",
            "--output",
            output,
        ]
    )
    assert [row.movie_id for row in spark.read.parquet(output).collect()] == [43]

    options = cli.build_parser().parse_args(
        "forest_grid_search --data d --max-depths 0 5".split()
    )
    assert (options.max_depths, options.n_folds) == ([0, 5], 5)
