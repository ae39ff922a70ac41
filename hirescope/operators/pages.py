"""Parse raw JSON pages into bronze rows and audit their contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions import page_json
from hirescope.functions.times import utc_date
from hirescope.scale.ranking import newest_per_key

_PAGE_COLUMNS = ("file_id", "page_number", "fetched_at")
_BRONZE_FIELDS = tuple(schemas.BRONZE.names)


def decode_pages(
    pages: DataFrame,
    keep: Sequence[str] = _PAGE_COLUMNS,
    fields: Sequence[str] = _BRONZE_FIELDS,
) -> DataFrame:
    """Parse pages into one row per posting: the page's ``keep`` columns, ``readable``, ``position`` and ``fields``.

    A page without postings yields one row with a null position, so a job can load and audit pages from a single parse.
    """
    parsed = pages.withColumn("page", _extract_page_postings()).withColumn(
        "readable", F.col("page").isNotNull()
    )
    raw_postings = parsed.select(
        *keep, "readable", F.posexplode_outer("page.texts").alias("position", "text")
    )
    # The explode is an optimizer barrier: downstream filters and field accesses cannot make Spark repeat the parse.
    postings = raw_postings.withColumn(
        "posting", F.explode(F.array(page_json.parse_posting(F.col("text"), fields)))
    )
    return postings.select(*keep, "readable", "position", "posting.*")


def _extract_page_postings() -> Column:
    """Return a struct whose ``texts`` field holds the JSON of each posting in ``body``, or null if it is unreadable."""

    def extract_texts(page: Column) -> Column:
        return F.when(
            page.isNotNull(),
            F.struct(
                page_json.extract_posting_json(page, F.col("body")).alias("texts")
            ),
        )

    return F.transform(F.array(page_json.parse_page("body")), extract_texts)[0]


def flatten_postings(
    pages: DataFrame,
    keep: Sequence[str] = _PAGE_COLUMNS,
    fields: Sequence[str] = _BRONZE_FIELDS,
) -> DataFrame:
    """Flatten readable pages into one row per posting: the page's ``keep`` columns, ``position`` and ``fields``."""
    return filter_posting_rows(decode_pages(pages, keep, fields))


def filter_posting_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("position").isNotNull()).drop("readable")


def deduplicate_postings(decoded: DataFrame) -> DataFrame:
    """Deduplicate ``decode_pages`` output, keeping the latest record per id.

    Null ids are treated as a single id. Rows for pages without postings are all retained.
    """
    keyed = decoded.withColumn(
        "bare_page", F.when(F.col("position").isNull(), F.col("file_id"))
    )
    return newest_per_key(keyed, ["id", "bare_page"], schemas.PAGE_RECENCY).drop(
        "bare_page"
    )


def to_bronze(pages: DataFrame) -> DataFrame:
    """Return the latest record for each id in ``pages``, in the bronze schema."""
    return filter_posting_rows(deduplicate_postings(decode_pages(pages))).select(
        *_BRONZE_FIELDS
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is not a single complete JSON object and therefore yields no postings."""
    return pages.where(page_json.parse_page("body").isNull())


def compute_page_checksums(landed_pages: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each landed body, for verifying the integrity of an archive copy."""
    size = F.octet_length("body").cast("long")
    digest = F.sha2("body", 256)
    return landed_pages.select(
        "file_id",
        "ingest_date",
        "page_name",
        size.alias("body_bytes"),
        digest.alias("body_sha256"),
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count total, unreadable and empty pages, postings, and missing and distinct ids per ingestion date."""
    decoded = decode_pages(
        pages.withColumn("ingest_date", utc_date("fetched_at")), ["ingest_date"], ["id"]
    )
    position = F.col("position")
    readable = F.col("readable")
    counts_by_id = decoded.groupBy("ingest_date", "id").agg(
        F.count_if(position.isNull() | (position == 0)).alias("pages"),
        F.count_if(~readable).alias("unreadable_pages"),
        F.count_if(readable & position.isNull()).alias("empty_pages"),
        F.count(position).alias("postings"),
    )
    return counts_by_id.groupBy("ingest_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("pages", "unreadable_pages", "empty_pages", "postings")
        ),
        F.sum(F.when(F.col("id").isNull(), F.col("postings")).otherwise(0)).alias(
            "missing_ids"
        ),
        F.count("id").alias("distinct_ids"),
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Count postings per ingestion date, field and JSON type, flagging whether the field is in the bronze schema."""
    raw_postings = pages.select(
        utc_date("fetched_at").alias("ingest_date"),
        F.explode(_extract_page_postings()["texts"]).alias("text"),
    )
    return (
        raw_postings.select(
            "ingest_date", F.inline(page_json.infer_field_types(F.col("text")))
        )
        .groupBy("ingest_date", "field_name", "json_type")
        .agg(F.count("*").alias("postings"))
        .withColumn("declared", F.col("field_name").isin(schemas.BRONZE.names))
    )
