"""Queries that fetch API pages, land them in the raw zone, and parse them into postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.page_json import parse_page, posting_count
from hirescope.operators import pages, paging
from hirescope.plans import stages
from hirescope.queries import sql_parts as sql
from hirescope.session import checkpoint
from hirescope.sources.inputs import (
    read_input,
    load_recorded_service,
    create_seeded_lake,
)
from hirescope.sources.lake import Lake

_PAGE_OBJECT = "CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END"

_REQUESTS = f"""(
    WITH RECURSIVE answers AS (
        SELECT *, CASE WHEN status_code = 200 THEN {_PAGE_OBJECT} END AS page FROM api_responses
        QUALIFY row_number() OVER (PARTITION BY search_id, request_cursor ORDER BY response_id) = 1),
    walk (search_id, page_number, next_cursor, used, response_id, outcome) AS (
        SELECT search_id, 0, NULL::VARCHAR, []::VARCHAR[], NULL::BIGINT, NULL::VARCHAR FROM job_searches
        UNION ALL
        SELECT w.search_id, w.page_number + 1, (page ->> '$.metadata.next_cursor') AS onward,
               list_append(w.used, onward), a.response_id,
               CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code <> 200 THEN 'http_error'
                    WHEN page IS NULL THEN 'bad_body' WHEN coalesce(onward, '') = '' THEN 'last_page'
                    WHEN list_contains(w.used, onward) THEN 'repeated_cursor' WHEN w.page_number = 4 THEN 'page_cap' END
        FROM walk w LEFT JOIN answers a
          ON a.search_id = w.search_id AND a.request_cursor IS NOT DISTINCT FROM w.next_cursor
        WHERE w.outcome IS NULL)
    SELECT walk.*, status_code, fetched_at, body,
           CASE WHEN page IS NOT NULL THEN coalesce(json_array_length(page, '$.data'), 0)::INT END AS job_count
    FROM walk LEFT JOIN answers USING (response_id) WHERE page_number > 0)"""

_PAGES = f"(SELECT *, {sql.utc_date('fetched_at')} AS ingest_date, {_PAGE_OBJECT} AS page FROM raw_pages)"

_ELEMENTS = f"""(
    SELECT file_id, page_number, fetched_at, ingest_date, unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(page, '$.data[*]') AS elements FROM {_PAGES}))"""

_FIELD_READERS = {
    "string": "(element ->> '$.{0}')",
    "boolean": "CASE WHEN json_type(element, '$.{0}') = 'BOOLEAN' THEN (element ->> '$.{0}') = 'true' END",
    "array<string>": """from_json((element -> '$.{0}'), '["VARCHAR"]')""",
    "array<struct<provider:string>>": """from_json((element -> '$.{0}'), '[{{"provider": "VARCHAR"}}]')""",
}
_FIELDS = ", ".join(
    f"{_FIELD_READERS[f.dataType.simpleString()].format(f.name)} AS {f.name}"
    for f in schemas.BRONZE
)

PAGE_POSTINGS_SQL = f"SELECT * EXCLUDE (element), {_FIELDS} FROM {_ELEMENTS}"

FETCHED_PAGES_SQL = f"""
SELECT response_id AS file_id, page_number, fetched_at, body FROM {_REQUESTS} WHERE job_count IS NOT NULL"""


def api_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate every search, land the responses, and list the pages in the raw zone."""
    lake = Lake.scratch(spark)
    stages.fetch_pages(
        lake,
        read_input(spark, data_dir, "job_searches"),
        load_recorded_service(spark, data_dir),
    )
    return lake.raw.read().select(
        "search_id",
        "page_number",
        F.col("file_id").alias("response_id"),
        "fetched_at",
        "ingest_date",
        posting_count(parse_page("body")).alias("job_count"),
    )


API_INGESTION_SQL = f"""
SELECT search_id, page_number, response_id, fetched_at, {sql.utc_date("fetched_at")} AS ingest_date, job_count
FROM {_REQUESTS} WHERE job_count IS NOT NULL"""


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's page and posting counts, and the reason its pagination stopped."""
    searches = read_input(spark, data_dir, "job_searches")
    return paging.summarize_search_outcomes(
        paging.paginate_searches(searches, load_recorded_service(spark, data_dir))
    )


FETCH_OUTCOMES_SQL = f"""
SELECT search_id, any_value(outcome) AS outcome, count(job_count)::INT AS pages,
       coalesce(sum(job_count), 0)::BIGINT AS postings,
       any_value(status_code) FILTER (outcome IS NOT NULL) AS last_status
FROM {_REQUESTS} GROUP BY search_id"""


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's requests, postings found, new postings, and new postings that no other search found."""
    requests = paging.paginate_searches(
        read_input(spark, data_dir, "job_searches"),
        load_recorded_service(spark, data_dir),
    )
    return paging.search_yield(requests, read_input(spark, data_dir, "bronze_jobs"))


SEARCH_YIELD_SQL = f"""
WITH found AS (
    SELECT search_id, r.page_number, id, id NOT IN (SELECT id FROM bronze_jobs WHERE id IS NOT NULL) AS is_new,
           count(DISTINCT search_id) OVER (PARTITION BY id) AS finders
    FROM {_REQUESTS} r LEFT JOIN ({sql.over(PAGE_POSTINGS_SQL, raw_pages=FETCHED_PAGES_SQL)}) ON file_id = response_id)
SELECT search_id, count(DISTINCT page_number) AS requests, count(DISTINCT id) AS found_jobs,
       count(DISTINCT id) FILTER (is_new) AS new_jobs,
       count(DISTINCT id) FILTER (is_new AND finders = 1) AS exclusive_jobs
FROM found GROUP BY search_id"""


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages by ingest date, then read them back and compute a checksum of each body."""
    return pages.compute_page_checksums(
        create_seeded_lake(spark, data_dir, "raw").raw.read()
    )


RAW_LANDING_SQL = f"""
SELECT file_id, {sql.utc_date("fetched_at")} AS ingest_date,
       'jobs_page_' || page_number || strftime(timezone('UTC', fetched_at), '_%Y-%m-%dT%H-%M-%SZ.json') AS page_name,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM raw_pages"""


def raw_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, unreadable and empty page counts, plus posting counts, per ingest date."""
    return pages.audit_pages(read_input(spark, data_dir, "raw_pages"))


RAW_ZONE_AUDIT_SQL = f"""
WITH by_page AS (
    SELECT ingest_date, count(*) AS pages, count(*) - count(page) AS unreadable_pages,
           count(page) FILTER (coalesce(json_array_length(page, '$.data'), 0) = 0) AS empty_pages
    FROM {_PAGES} GROUP BY ingest_date)
SELECT by_page.*, count(position) AS postings, count(position) - count(id) AS missing_ids,
       count(DISTINCT id) AS distinct_ids
FROM by_page LEFT JOIN ({PAGE_POSTINGS_SQL}) USING (ingest_date) GROUP BY ALL"""


def flatten_postings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Explode readable pages into one row per posting, and report the unreadable pages."""
    decoded = checkpoint(
        pages.decode_pages(read_input(spark, data_dir, "raw_pages", spread=True))
    )
    stages.report_unreadable_pages(
        Lake.at(spark, destination), decoded.where("NOT readable")
    )
    return pages.filter_posting_rows(decoded).drop("page_number", "fetched_at")


FLATTEN_POSTINGS_SQL = f"SELECT * EXCLUDE (page_number, fetched_at, ingest_date) FROM ({PAGE_POSTINGS_SQL})"


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types received per ingest date, and whether the bronze schema declares each field."""
    return pages.schema_drift(read_input(spark, data_dir, "raw_pages"))


RAW_SCHEMA_DRIFT_SQL = f"""
SELECT ingest_date, field_name,
       CASE json_type(element, '$."' || field_name || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS postings, field_name IN {sql.string_list_literal(schemas.BRONZE.names)} AS declared
FROM (SELECT *, unnest(json_keys(element)) AS field_name FROM {_ELEMENTS}) GROUP BY ALL"""
