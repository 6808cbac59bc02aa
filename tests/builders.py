"""Builders for test rows and table files. All titles, plots and responses are synthetic."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.schemas import INPUT_SCHEMAS


def at(day: int, hour: int = 12) -> datetime.datetime:
    return datetime.datetime(2025, 3, day, hour, tzinfo=datetime.UTC)


def make_named_entries(*names) -> list[dict]:
    return [{"id": index, "name": name} for index, name in enumerate(names)]


def record(**overrides) -> dict:
    """Build a nested movie record from valid defaults and the given overrides."""
    return {
        "title": "Harbour Lights",
        "overview": "A pilot crosses the harbour.",
        "release_date": "2013-09-14",
        "runtime": 108.0,
        "original_language": "en",
        "genres": make_named_entries("Mystery"),
        "keywords": {"keywords": make_named_entries("lighthouse")},
        "budget": 2.4e6,
        "revenue": 8.1e6,
        "popularity": 23.5,
        "vote_average": 6.25,
        "vote_count": 340,
        "adult": False,
    } | overrides


def make_raw_movie(ingest_seq: int, movie_id: int | None, **overrides) -> dict:
    return record(ingest_seq=ingest_seq, id=movie_id, **overrides)


def make_stored_movie(movie_id: int, **overrides) -> dict:
    clean_fields = {"genres": ["Mystery"], "keywords": ["lighthouse"]}
    clean_fields["release_date"] = datetime.date(2013, 9, 14)
    return (
        record(
            movie_id=movie_id,
            load_seq=movie_id,
            title=f"Movie {movie_id}",
            **clean_fields,
        )
        | overrides
    )


def make_response(response_id: int, movie_id: int, day: int = 1, **overrides) -> dict:
    """Build a detail response. Overrides that are not response columns go into its JSON body."""
    row = {"response_id": response_id, "movie_id": movie_id, "fetched_at": at(day)}
    row |= {"attempt": 1, "http_status": 200, "body": None}
    body = json.dumps(record(**{k: v for k, v in overrides.items() if k not in row}))
    return row | {"body": body} | {k: v for k, v in overrides.items() if k in row}


def make_listing_page(
    page_id: int, crawl_id: int, page_no: int, movie_ids: list | None
) -> dict:
    row = {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "fetched_at": at(1),
    }
    return row | {"results": movie_ids and [{"id": movie_id} for movie_id in movie_ids]}


def make_title_request(request_id: int, title: str | None, **overrides) -> dict:
    return {"request_id": request_id, "requested_at": at(1), "title": title} | overrides


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_input_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Add a part file to an input table stored as a directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # A running stream ignores names with a leading underscore, so it never reads a partial file.
    pq.write_table(to_arrow_table(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
