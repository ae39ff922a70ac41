"""SQL fragments and builders shared by the query modules."""

from collections.abc import Iterable

from hirescope import defaults, schemas


def string_list_literal(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def percentage(numerator: str, denominator: str) -> str:
    return f"round(({numerator})::DOUBLE / nullif({denominator}, 0) * 100, 2)"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def distinct_in_order(items: str) -> str:
    return f"list_filter({items}, lambda item, place: list_position({items}, item) = place)"


def read_time(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    time_pattern = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d({time_pattern})?')
        THEN timezone('UTC', try_cast({trimmed} AS TIMESTAMP))
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d{time_pattern}(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast({trimmed} AS TIMESTAMPTZ)
    END"""


def read_number(column: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{decimal_pattern}') THEN {column}::DOUBLE END"


def select_cleaned(bronze: str, *extra_columns: str) -> str:
    """Build a SELECT that maps the ``bronze`` relation to the silver schema and appends ``extra_columns``."""
    return f"""
    SELECT id AS job_id, job_title, company, location, country, country_code, remote, hybrid, work_arrangement,
           {read_time("raw.date_posted")} AS date_posted, {read_time("raw.discovered_at")} AS discovered_at,
           seniority, salary_string, url, description, visa_sponsorship, employment_statuses[1] AS employment_status,
           {JOINED_SLUGS} AS technologies, sources[1].provider AS source,
           {read_number("min_annual_salary_usd")} AS min_salary_usd,
           {read_number("max_annual_salary_usd")} AS max_salary_usd, {", ".join(extra_columns)}
    FROM {bronze} AS raw"""


def deduplicate_jobs(silver: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("discovered_at", *schemas.SILVER.names)
    )
    return f"SELECT * FROM {silver} QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1"


def select_upserted(target: str, batch: str, key: str, equals: str = "=") -> str:
    join_condition = f"kept.{key} {equals} sent.{key}"
    return f"""
    SELECT kept.* FROM {target} AS kept ANTI JOIN {batch} AS sent ON {join_condition}
    UNION ALL SELECT sent.* FROM {batch} AS sent LEFT JOIN {target} AS kept ON {join_condition}"""


def over(statement: str, **tables: str) -> str:
    """Wrap ``statement`` in CTEs that replace each named input table with the result of the given query."""
    inner_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    outer_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({query})" for name, query in tables.items()
    )
    return f"WITH {outer_ctes} SELECT * FROM (WITH {inner_ctes} SELECT * FROM ({statement}))"


PROFILE = string_list_literal(defaults.PROFILE)
MATCHES_ROLE = f"contains(lower(job_title), '{defaults.ROLE.lower()}')"

JOINED_SLUGS = "coalesce(array_to_string(technology_slugs, ','), '')"
TOKENS = (
    "list_transform(string_split(technologies, ','), lambda piece: trim(piece, ' '))"
)
SKILLS = f"list_distinct(list_filter({TOKENS}, lambda token: token <> ''))"

# One row per silver row and skill; row_id distinguishes rows with the same job_id.
MENTIONS = f"(SELECT *, unnest({SKILLS}) AS skill FROM (SELECT *, row_number() OVER () AS row_id FROM silver_jobs))"

SKILL_COUNTS = f"(SELECT skill, count(*) AS job_count FROM {MENTIONS} GROUP BY skill)"

SKILL_LINKS = f"""(
    WITH mentions AS MATERIALIZED (SELECT row_id, skill FROM {MENTIONS})
    SELECT a.skill AS source, b.skill AS target, count(*) AS together
    FROM mentions a JOIN mentions b ON a.row_id = b.row_id AND a.skill <> b.skill GROUP BY ALL)"""

PROFILE_SKILLS = """(
    SELECT DISTINCT profile_id, trim(typed, ' ') AS skill
    FROM (SELECT profile_id, unnest(skills) AS typed FROM skill_profiles))"""

SALARY = """CASE WHEN min_salary_usd > 0 AND min_salary_usd <= max_salary_usd AND isfinite(max_salary_usd)
    THEN (min_salary_usd + max_salary_usd) / 2 END"""

JOBS_WITH_SALARY = (
    f"(SELECT *, {SALARY} AS salary FROM silver_jobs WHERE salary IS NOT NULL)"
)

LATEST_DELIVERIES = """(
    SELECT * FROM posting_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1)"""

DISTINCT_DELIVERIES = "(SELECT DISTINCT * FROM posting_feed)"

BLOCKING_CHECKS = {
    "required_fields": "job_id IS NULL OR job_title IS NULL OR company IS NULL",
    "negative_salary": "min_salary_usd < 0 OR max_salary_usd < 0",
    "salary_range": "min_salary_usd > max_salary_usd",
    "timestamp_parsing": "date_posted IS NULL OR discovered_at IS NULL",
    "country_codes": "length(country_code) <> 2",
}
IS_FAILING = " OR ".join(BLOCKING_CHECKS.values())
CHECK_STATUS = "CASE WHEN violations = 0 THEN 'PASS' WHEN check_name = 'timestamp_order' THEN 'WARNING' ELSE 'FAIL' END"
