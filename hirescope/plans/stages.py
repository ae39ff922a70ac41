"""The four stages of the daily load: fetch, bronze, silver and gold.

Stages share state only through the lake, so each can run independently. Each returns and logs a small summary;
results that grow with the data are written to tables under ``reports/``. Given a ``run_id``, stages are
idempotent: a rerun skips the writes that are already committed.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.times import utc_date
from hirescope.operators import audits, cleaning, gold, pages, paging, quality
from hirescope.plans.merges import upsert_into
from hirescope.scale.lookup import Lookup
from hirescope.session import run_concurrently
from hirescope.sources.lake import Lake
from hirescope.sources.listing_service import ListingService

GOLD_TABLES = (
    "skill_demand",
    "country_market",
    "job_matches",
    "skill_gaps",
    "co_occurrence",
    "recommendations",
)

Summary = dict[str, Any]

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """A batch failed its quality checks and was not merged."""


def fetch_pages(
    lake: Lake,
    searches: DataFrame,
    service: ListingService,
    max_pages: int = defaults.MAX_PAGES,
    run_id: str | None = None,
) -> Summary:
    """Paginate ``searches`` and land the pages in the raw zone. Failed searches go to ``reports/failed_searches``.

    If this run has already landed its pages, skip the service calls and report the original ingest dates.
    """
    if run_id and (saved_summary := lake.raw.resume(run_id)):
        return saved_summary
    requests = paging.paginate_searches(searches, service, max_pages)
    is_failed = F.col("outcome").isin(*paging.FAILURE_REASONS)
    ingest_date = F.when(
        F.col("job_count").isNotNull(), utc_date("fetched_at").cast("string")
    )
    totals = requests.agg(
        F.count("outcome").alias("searches"),
        F.count_if(is_failed).alias("failed_searches"),
        F.count("job_count").alias("pages"),
        F.sort_array(F.collect_set(ingest_date)).alias("ingest_dates"),
    )
    write_report = partial(
        lake.report("failed_searches").overwrite,
        paging.summarize_search_outcomes(requests).where(is_failed),
    )
    summary = run_concurrently(lake.spark, [totals.first, write_report])[0].asDict()
    lake.raw.land(paging.select_fetched_pages(requests), run_id, summary)
    return _log_summary("fetch", summary, troubled=summary["failed_searches"] > 0)


def report_unreadable_pages(
    lake: Lake, unreadable_pages: DataFrame, name: str = "unreadable_pages"
) -> int:
    """List ``unreadable_pages`` in ``reports/<name>`` and return their count."""
    report = lake.report(name)
    report.overwrite(unreadable_pages.select("file_id", "page_number", "fetched_at"))
    count = report.read().count()
    if count:
        log.warning("%d unreadable pages are listed in %s", count, report.path)
    return count


def load_bronze(lake: Lake, ingest_date: date, run_id: str | None = None) -> Summary:
    """Upsert the latest record of each posting landed on ``ingest_date`` into bronze, and audit the table's keys."""
    raw_pages = lake.raw.read([ingest_date])
    decoded = Lookup.of(pages.deduplicate_postings(pages.decode_pages(raw_pages)))
    batch = decoded.where("position IS NOT NULL")
    unreadable_pages = decoded.frame.where("NOT readable")
    _, page_count, unreadable_count, batch_row_count = run_concurrently(
        lake.spark,
        [
            lambda: upsert_into(
                lake.bronze, batch, ["id"], _make_write_stamp(run_id, ingest_date)
            ),
            raw_pages.count,
            lambda: report_unreadable_pages(
                lake, unreadable_pages, f"unreadable_pages/{ingest_date}"
            ),
            batch.frame.count,
        ],
    )

    audit = audits.audit_keys(lake.bronze.read(), "id").first().asDict()
    summary = {
        "pages": page_count,
        "unreadable_pages": unreadable_count,
        "batch_rows": batch_row_count,
        **audit,
    }
    return _log_summary(
        f"bronze {ingest_date}", summary, troubled=audit["duplicates"] > 0
    )


def load_silver(
    lake: Lake, run_id: str | None = None, *, fail_on_error: bool = False
) -> Summary:
    """Clean all of bronze, run quality checks, upsert into silver, and audit the result.

    Check results go to ``reports/silver_quality`` and category values to ``reports/silver_categories``. Failed
    checks are only reported, unless ``fail_on_error`` is set, which raises ``QualityError`` before the merge.
    """
    write_stamp = _make_write_stamp(run_id, "silver")
    if lake.silver.has(write_stamp):
        check_results = _read_check_results(lake)
    else:
        batch = Lookup.of(cleaning.to_silver(lake.bronze.read()))
        check_results = _run_quality_checks(lake, batch.frame, fail_on_error)
        upsert_into(lake.silver, batch, ["job_id"], write_stamp)

    audit = audits.audit_keys(lake.silver.read(), "job_id").first().asDict()
    _log_summary(
        "silver", audit, troubled=audit["duplicates"] + audit["required_violations"] > 0
    )
    return {"checks": check_results, **audit}


def _run_quality_checks(lake: Lake, batch: DataFrame, fail_on_error: bool) -> Summary:
    reports = {
        "silver_quality": quality.build_quality_report(batch),
        "silver_categories": quality.count_category_values(batch),
    }
    run_concurrently(
        lake.spark,
        [partial(lake.report(name).overwrite, df) for name, df in reports.items()],
    )
    check_results = _read_check_results(lake)
    failed_checks = [
        name for name, result in check_results.items() if result["status"] == "FAIL"
    ]
    _log_summary("silver checks", check_results, troubled=bool(failed_checks))
    if failed_checks and fail_on_error:
        raise QualityError(f"the batch failed these checks: {', '.join(failed_checks)}")
    return check_results


def _read_check_results(lake: Lake) -> Summary:
    check_rows = lake.report("silver_quality").read().collect()
    return {
        name: {"violations": violations, "status": status}
        for name, violations, status in check_rows
    }


def get_gold_builders(
    silver: DataFrame,
    profile: Sequence[str] = defaults.PROFILE,
    role: str = defaults.ROLE,
    unique_ids: bool = False,
) -> dict[str, Callable[[], DataFrame]]:
    """Map each gold table name to a function that builds its unsorted DataFrame."""
    return {
        "skill_demand": lambda: gold.skill_demand(silver, ordered=False),
        "country_market": lambda: gold.country_market(silver, ordered=False),
        "job_matches": lambda: gold.job_matches(silver, profile),
        "skill_gaps": lambda: gold.skill_gaps(silver, profile, ordered=False),
        "co_occurrence": lambda: gold.co_occurrence(
            silver, role, unique_ids=unique_ids, ordered=False
        ),
        "recommendations": lambda: gold.recommendations(
            silver, profile, role, ordered=False
        ),
    }


def publish_gold(
    lake: Lake,
    run_id: str | None = None,
    *,
    profile: Sequence[str] = defaults.PROFILE,
    role: str = defaults.ROLE,
    tables: Collection[str] = GOLD_TABLES,
    unique_ids: bool = False,
    together: bool = True,
) -> Summary:
    """Overwrite the given gold ``tables`` from a single snapshot of silver, concurrently if ``together`` is true.

    Set ``unique_ids`` only if job ids are unique in silver; it skips duplicate id handling when counting skill pairs.
    """
    if not tables or not set(tables) <= set(GOLD_TABLES):
        raise ValueError(f"choose tables among {', '.join(GOLD_TABLES)}")
    silver = lake.silver.read()
    write_stamp = _make_write_stamp(run_id, "gold")
    builders = get_gold_builders(silver, profile, role, unique_ids)
    if "skill_gaps" in tables:
        builders["recommendations"] = lambda: gold.recommend_from_gaps(
            lake.gold("skill_gaps").read(), silver, role
        )

    def publish_tables(*names: str) -> None:
        for name in names:
            if name in tables and not (table := lake.gold(name)).has(write_stamp):
                table.overwrite(builders[name](), write_stamp)

    if together:
        # Recommendations depend on the newly written skill gaps, so publish those two sequentially.
        sequential_tables = ("skill_gaps", "recommendations")
        independent_tasks = (
            partial(publish_tables, name)
            for name in GOLD_TABLES
            if name not in sequential_tables
        )
        run_concurrently(
            lake.spark,
            [partial(publish_tables, *sequential_tables), *independent_tasks],
        )
    else:
        publish_tables(*GOLD_TABLES)
    return _log_summary("gold", dict(count_gold_rows(lake, tables).collect()))


def count_gold_rows(lake: Lake, tables: Collection[str] = GOLD_TABLES) -> DataFrame:
    """Return ``(table_name, row_count)`` for the stored gold tables."""
    return audits.count_table_rows({name: lake.gold(name).read() for name in tables})


def _make_write_stamp(run_id: str | None, step: object) -> str | None:
    return f"{run_id}/{step}" if run_id else None


def _log_summary(stage: str, summary: Summary, troubled: bool = False) -> Summary:
    log.log(logging.WARNING if troubled else logging.INFO, "%s: %s", stage, summary)
    return summary
