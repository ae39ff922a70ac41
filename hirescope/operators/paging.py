"""Cursor-based pagination of many searches in parallel."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import defaults, schemas
from hirescope.functions.page_json import parse_page, posting_count
from hirescope.operators.pages import flatten_postings
from hirescope.scale.lookup import lookup_join
from hirescope.session import checkpoint
from hirescope.sources.listing_service import ListingService

# Outcomes in which a search's last request failed to return a page.
FAILURE_REASONS = ("no_answer", "http_error", "bad_body")


def build_title_searches(
    spark: SparkSession, titles: Iterable[str], page_size: int = defaults.PAGE_SIZE
) -> DataFrame:
    """Create one search per title phrase."""
    rows = [
        (search_id, [title], page_size)
        for search_id, title in enumerate(titles, start=1)
    ]
    return spark.createDataFrame(rows, schemas.SEARCH)


def paginate_searches(
    searches: DataFrame, service: ListingService, max_pages: int = defaults.MAX_PAGES
) -> DataFrame:
    """Paginate every search and return one row per request made.

    Cursor pagination is sequential, so the work is parallelized across searches: all fetch their first page
    together, then their second, and so on. Each batch of responses is checkpointed, so neither executor loss
    nor reuse of the result calls the service again. ``body`` and ``job_count`` are null where a request
    returned no page, and ``outcome`` is set on each search's last request. A failure stops only the affected search.
    """
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    next_cursor = F.col("next_cursor")
    initial_state = {
        "request_cursor": F.lit(None).cast("string"),
        "used_cursors": F.array().cast("array<string>"),
    }
    next_state = next_cursor.alias("request_cursor"), F.array_append(
        "used_cursors", next_cursor
    ).alias("used_cursors")
    page = F.when(F.col("status_code") == 200, parse_page("body"))
    status_columns = _response_status_columns(max_pages)

    requests = searches.select(*schemas.SEARCH.names).withColumns(initial_state)
    response_batches = []
    for _ in range(max_pages):
        response_batches.append(
            checkpoint(
                service(requests)
                .withColumn("page", page)
                .withColumns(status_columns)
                .drop("page")
            )
        )
        requests = (
            response_batches[-1]
            .where("outcome IS NULL")
            .select(*schemas.SEARCH.names, *next_state)
        )
        if requests.isEmpty():
            break
    return reduce(DataFrame.unionByName, response_batches).select(
        "search_id",
        "page_number",
        "response_id",
        "status_code",
        "fetched_at",
        "body",
        "job_count",
        "outcome",
    )


def _response_status_columns(max_pages: int) -> dict[str, Column]:
    """Build the content and pagination status columns for a response already parsed into ``page``."""
    page = F.col("page")
    status = F.col("status_code")
    page_number = F.size("used_cursors") + 1
    cursor = page["metadata"]["next_cursor"]
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(page.isNull(), "bad_body")
        .when(cursor.isNull() | (cursor == ""), "last_page")
        .when(F.array_contains("used_cursors", cursor), "repeated_cursor")
        .when(page_number == max_pages, "page_cap")
    )
    return {
        "page_number": page_number,
        "body": F.when(page.isNotNull(), F.col("body")),
        "job_count": F.when(page.isNotNull(), posting_count(page)),
        "next_cursor": cursor,
        "outcome": outcome,
    }


def select_fetched_pages(requests: DataFrame) -> DataFrame:
    """Select the successfully fetched pages from ``paginate_searches`` output, ready for the landing zone."""
    return requests.where(F.col("body").isNotNull()).select(
        F.col("response_id").alias("file_id"),
        "page_number",
        "fetched_at",
        "body",
        "search_id",
    )


def summarize_search_outcomes(requests: DataFrame) -> DataFrame:
    """Summarize ``paginate_searches`` output per search: stop reason, page and posting counts, and last HTTP status."""
    return requests.groupBy("search_id").agg(
        F.max("outcome").alias("outcome"),
        F.count("job_count").cast("int").alias("pages"),
        F.coalesce(F.sum("job_count"), F.lit(0)).alias("postings"),
        F.max_by("status_code", "page_number").alias("last_status"),
    )


def search_yield(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute the yield of each search in ``paginate_searches`` output, so searches that waste quota can be dropped.

    ``found_jobs`` counts its distinct ids, ``new_jobs`` those not yet in ``bronze``, and ``exclusive_jobs`` the new
    ones that no other search found.
    """
    postings = flatten_postings(
        select_fetched_pages(requests), ["search_id"], fields=["id"]
    )
    search_hits = checkpoint(postings.select("search_id", "id").dropna().distinct())
    searches_per_job = search_hits.groupBy("id").agg(F.count("*").alias("finders"))
    new_jobs = searches_per_job.join(bronze.select("id").distinct(), "id", "left_anti")
    counts = (
        lookup_join(search_hits, new_jobs, ["id"], "left")
        .groupBy("search_id")
        .agg(
            F.count("*").alias("found_jobs"),
            F.count("finders").alias("new_jobs"),
            F.count_if(F.col("finders") == 1).alias("exclusive_jobs"),
        )
    )
    return (
        requests.groupBy("search_id")
        .agg(F.count("*").alias("requests"))
        .join(counts, "search_id", "left")
        .fillna(0)
    )
