"""DuckDB reference SQL for the daily quality table after all responses are processed."""

from reelmill.plans.shared_sql import FETCH_DAY, RECORDS, SUSPECT_COUNTS

STREAM_QUALITY_BY_DAY = f"""
WITH {RECORDS}
SELECT as_of AS fetch_day, count(*) AS n_records, {SUSPECT_COUNTS}
FROM (SELECT *, {FETCH_DAY} AS as_of FROM records) GROUP BY as_of"""
