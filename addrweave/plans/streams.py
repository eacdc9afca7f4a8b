"""Streaming jobs as (spark, data_dir) functions: each runs its stream to the end of the
available input (``Trigger.AvailableNow``) into a run folder, then returns what it wrote. Called again
with the same ``run``, a job continues from its checkpoint and takes only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import delta as dl
from ..session import run_dir
from ..sources.tables import table_path
from ..streaming import landings, requests
from .listings import _WS
from .matching import canonical, raw_listings


def lookup_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Answer the request stream: one response per request id with status 400, 200 or 404."""
    return requests.stream_lookups(spark, table_path(data_dir, "lookup_request"), canonical(spark, data_dir),
                                   run_dir(spark, "lookup_stream", run))


def dedupe_lookup_requests(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Each request id once, across micro-batches and restarts, with its delivery count."""
    return requests.stream_dedupe(spark, table_path(data_dir, "lookup_request"), run_dir(spark, "request_dedupe", run))


def lookup_requests_by_window(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Distinct requests per five-minute arrival window and validity (three-hour watermark)."""
    return requests.stream_request_windows(spark, table_path(data_dir, "lookup_request"),
                                           run_dir(spark, "request_windows", run))


def lookup_status_by_window(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Lookup answers per five-minute window by status and match type, streamed from the answers."""
    out = run_dir(spark, "lookup_dashboard", run)
    requests.stream_lookups(spark, table_path(data_dir, "lookup_request"), canonical(spark, data_dir), out)
    return requests.stream_status_windows(spark, f"{out}/answers", out)


def lookup_latency_by_window(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Waiting time of lookup requests, and how many got no answer, per five-minute window of arrival."""
    return requests.stream_latency_windows(spark, table_path(data_dir, "lookup_request"), table_path(data_dir, "lookup_response"),
                                           run_dir(spark, "lookup_latency", run))


def stream_listing_landings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Listings table after streaming the landed files in with insert-ignore."""
    base = dl.loaded_base(raw_listings(spark, data_dir))
    return landings.stream_landings(spark, base, table_path(data_dir, "listing_delta"),
                                    run_dir(spark, "listing_landings", run))


def stream_match_landings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Match results of newly landed listings (ids not yet loaded), appended as their files arrive."""
    loaded = dl.loaded_base(raw_listings(spark, data_dir)).select("id")
    return landings.stream_match_landings(spark, canonical(spark, data_dir), table_path(data_dir, "listing_delta"),
                                          run_dir(spark, "landing_matches", run), loaded_ids=loaded)


# ---- reference SQL (standard SQL with DuckDB functions) over the table views ------------------------------

# Batch form of the de-duplicated stream: one row per request id with its delivery count.
DEDUPED_LOOKUP_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body, count(*) AS deliveries
FROM lookup_request
GROUP BY request_id
"""

# Batch form of the windowed request counts: five-minute epoch-aligned windows, distinct ids per validity.
REQUESTS_BY_WINDOW_SQL = f"""
WITH one AS (
    SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM lookup_request GROUP BY request_id
), checked AS (
    SELECT request_id, time_bucket(INTERVAL '5 minutes', received_at) AS window_start,
           CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN false
                WHEN json_type(body, '$.raw_address') IS DISTINCT FROM 'VARCHAR' THEN false
                ELSE regexp_replace(json_extract_string(body, '$.raw_address'), '^{_WS}+|{_WS}+$', '', 'g') <> ''
           END AS valid
    FROM one
)
SELECT window_start, window_start + INTERVAL '5 minutes' AS window_end, valid, count(DISTINCT request_id) AS requests
FROM checked
GROUP BY window_start, valid
"""
