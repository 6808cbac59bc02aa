import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmill.plans import ingest
from reelmill.session import create_local_dataframe
from reelmill.sources import published
from reelmill.sources.folders import Folder
from reelmill.sources.json_files import read_json_records, write_json_arrays
from reelmill.sources.workspace import Workspace
from tests.expected import collect_sorted_rows


@pytest.fixture
def table(spark, empty_tables, work):
    return Workspace(spark, empty_tables, work).table("things", key="id")


def things(spark, *rows):
    return create_local_dataframe(spark, rows, "name string, id int")


def test_fingerprint_tracks_file_changes_and_ignores_directory_mtime(spark, tmp_path):
    part_file = tmp_path / "year=2020" / "part-0"
    part_file.parent.mkdir()
    part_file.write_text("old")
    os.utime(part_file, (1000, 1000))
    folder = Folder(spark, str(tmp_path))
    original_fingerprint = folder.fingerprint()

    os.utime(tmp_path, (2000, 2000))
    assert folder.fingerprint() == original_fingerprint
    part_file.write_text("new")
    assert folder.fingerprint() != original_fingerprint


def test_table_can_be_replaced_from_its_own_rows(spark, table):
    assert not table.exists()
    original_df = table.replace(things(spark, ("a", 1), ("b", 2)))
    table.replace(table.read().filter("id = 2"))
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 2)]
    assert len(table.superseded_versions()) == 1


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(things(spark, ("a", 1)))
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("stop")).otherwise("x")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert (
        collect_sorted_rows(table.replace(things(spark, ("c", 3))))
        == collect_sorted_rows(table.read())
        == [("c", 3)]
    )


def test_upserts_apply_in_order_and_compact_at_patch_limit(spark, table, monkeypatch):
    monkeypatch.setattr(published, "MAX_PATCHES", 3)
    table.replace(things(spark, ("old", 1), ("kept", 2), ("no id", None)))
    table.upsert(things(spark, ("newer", 1), ("added", 3)))
    table.upsert(things(spark, ("newest", 1)))
    expected = [("added", 3), ("kept", 2), ("newest", 1), ("no id", None)]
    assert (collect_sorted_rows(table.read()), len(table.live_versions())) == (
        expected,
        3,
    )
    table.upsert(things(spark))
    assert (collect_sorted_rows(table.read()), len(table.live_versions())) == (
        expected,
        1,
    )


def test_small_patches_are_merged_without_rewriting_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(published, "MAX_PATCHES", 2)
    monkeypatch.setattr(published, "MAX_BROADCAST_PATCH_BYTES", 0)
    table.replace(
        spark.range(5000).selectExpr("md5(string(id)) AS name", "int(id) AS id")
    )
    (base_version,) = table.live_versions()
    for name, key in (("old", 1), ("added", -1), ("new", 1)):
        table.upsert(things(spark, (name, key)), last=name)
    assert table.live_versions()[0] == base_version and len(table.live_versions()) == 2
    assert len(table.superseded_versions()) == 4 and table.notes() == {"last": "new"}
    assert collect_sorted_rows(table.read().filter("abs(id) = 1")) == [
        ("added", -1),
        ("new", 1),
    ]


def test_reading_unpublished_table_raises_with_its_path(table):
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


@pytest.mark.parametrize("tables", ["odd_tables", "tiny_tables", "empty_tables"])
def test_records_round_trip_through_json_array_files(spark, request, tables, tmp_path):
    records_df = Workspace(spark, request.getfixturevalue(tables)).delivered(
        "raw_movies"
    )
    write_json_arrays(records_df, str(tmp_path / "json"), records_per_file=10)
    arrays = [
        json.loads(path.read_text()) for path in (tmp_path / "json").glob("part-*")
    ]
    assert sum(map(len, arrays)) == records_df.count()
    assert collect_sorted_rows(
        read_json_records(spark, str(tmp_path / "json"))
    ) == collect_sorted_rows(records_df)


def test_import_assigns_missing_ingest_seq_in_source_order(
    spark, empty_tables, tmp_path, work
):
    json_dir = tmp_path / "json"
    json_dir.mkdir()
    Path(json_dir, "b.json").write_text('[{"id": 1}, {"id": 7, "ingest_seq": 40}]')
    Path(json_dir, "a.json").write_text(
        '[\n{"id": 9, "unknown": true},\n{"id": 2, "genres": null}\n]'
    )
    imported_df = ingest.import_json_files(
        spark, empty_tables, work, json_dir=str(json_dir)
    )
    actual = collect_sorted_rows(imported_df.select("ingest_seq", "movie_id"))
    assert actual == [(40, 7), (41, 9), (42, 2), (43, 1)]
    assert ingest.export_json_files(spark, empty_tables, work).first().n_records == 4


@pytest.mark.parametrize("json_lines", [False, True])
def test_json_array_and_json_lines_preserve_brackets_and_quotes(
    spark, tmp_path, json_lines
):
    titles = ["]] a", 'say "]" \\', "[[", '\\"]']
    items = [json.dumps({"title": title, "genres": []}) for title in titles]
    content = "\n".join(items) if json_lines else f"[{','.join(items)}]\n"
    Path(tmp_path, "a.json").write_text(content)
    records_df = read_json_records(spark, str(tmp_path), json_lines)
    assert collect_sorted_rows(records_df.select("ingest_seq", "title")) == list(
        enumerate(titles, start=1)
    )


# Synthetic, deliberately malformed file contents.
@pytest.mark.parametrize(
    "content",
    [
        '[{"id": 1}, {"id": 2',
        '[{"id": 1}] trailing',
        '[{"title": "["}] [{"id": 2}]',
        '{"id": 1}\n{"id": 2}',
        "<html>",
        "",
    ],
)
def test_import_fails_on_malformed_file(spark, empty_tables, tmp_path, work, content):
    Path(tmp_path, "movies.json").write_text(content)
    with pytest.raises(Exception, match="movies.json is not well-formed"):
        ingest.import_json_files(
            spark, empty_tables, work, json_dir=str(tmp_path / "movies.json")
        )
    assert not Workspace(spark, empty_tables, work).raw_catalog.exists()
