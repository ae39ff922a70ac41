"""Explicit schemas for every input and storage layer. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(TEXT)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEARCH = build_schema(search_id=LONG, job_title_or=STRING_ARRAY, page_limit=INT)

RESPONSE = build_schema(
    response_id=LONG,
    search_id=LONG,
    request_cursor=TEXT,
    status_code=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

PAGE = build_schema(file_id=LONG, page_number=INT, fetched_at=TIMESTAMP, body=TEXT)

LANDED_PAGE = build_schema(PAGE, search_id=LONG, page_name=TEXT, ingest_date=DATE)

# A raw posting from the listing API. IDs, timestamps and salaries stay strings so no value is lost before cleaning.
BRONZE = build_schema(
    id=TEXT,
    job_title=TEXT,
    company=TEXT,
    location=TEXT,
    country=TEXT,
    country_code=TEXT,
    remote=BOOLEAN,
    hybrid=BOOLEAN,
    work_arrangement=TEXT,
    date_posted=TEXT,
    discovered_at=TEXT,
    seniority=TEXT,
    employment_statuses=STRING_ARRAY,
    salary_string=TEXT,
    min_annual_salary_usd=TEXT,
    max_annual_salary_usd=TEXT,
    url=TEXT,
    technology_slugs=STRING_ARRAY,
    description=TEXT,
    sources=ArrayType(build_schema(provider=TEXT)),
    visa_sponsorship=TEXT,
)

SILVER = build_schema(
    job_id=TEXT,
    job_title=TEXT,
    company=TEXT,
    location=TEXT,
    country=TEXT,
    country_code=TEXT,
    remote=BOOLEAN,
    hybrid=BOOLEAN,
    work_arrangement=TEXT,
    date_posted=TIMESTAMP,
    discovered_at=TIMESTAMP,
    seniority=TEXT,
    salary_string=TEXT,
    url=TEXT,
    description=TEXT,
    visa_sponsorship=TEXT,
    employment_status=TEXT,
    technologies=TEXT,
    source=TEXT,
    min_salary_usd=DOUBLE,
    max_salary_usd=DOUBLE,
)

DELIVERY = build_schema(build_schema(delivery_id=LONG, fetched_at=TIMESTAMP), BRONZE)

SKILL_PROFILE = build_schema(profile_id=LONG, skills=STRING_ARRAY)

BOARD_POSTING = build_schema(posting_id=LONG, date_posted=TIMESTAMP, technologies=TEXT)

# Ordering columns for deduplicating postings: the record with the greatest values is the latest.
PAGE_RECENCY = ("fetched_at", "page_number", "file_id", "position")
DELIVERY_RECENCY = ("fetched_at", "delivery_id")
