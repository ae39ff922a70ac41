"""Tests for the persisted output of batch jobs, including failure recovery and idempotency."""

from collections import Counter
from contextlib import suppress
from datetime import date

import pytest

from hirescope import schemas
from hirescope.operators import gold
from hirescope.plans import expiry, incremental, quality_gates, reporting, stages
from hirescope.plans.backfill import backfill_bronze
from hirescope.plans.workflow import Workflow
from hirescope.queries import loads
from hirescope.queries.index import QUERIES, get_reference_sql
from hirescope.queries.sql_parts import over
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.inputs import (
    read_input,
    load_recorded_service,
    create_seeded_lake,
)
from hirescope.sources.lake import Lake
from tests.comparing import assert_same_rows, run_sql
from tests.rows import at, make_delivery, frame, make_page_body, silver
from tests.stopping import SimulatedFailure, FailOncePerTable

VALID_FIELDS = {
    "job_title": "Data Engineer",
    "company": "Acme",
    "date_posted": "2026-06-01",
    "discovered_at": "2026-06-02",
}


def test_workflow_recovers_from_failure_after_each_write(spark, tiny_data):
    root = create_seeded_lake(spark, tiny_data, "raw", "bronze", "silver").root
    fault_injector = FailOncePerTable()
    summaries = None
    while summaries is None:
        lake = Lake(spark, root, fault_injector)
        with suppress(SimulatedFailure):
            summaries = Workflow(lake, "run-1", gold_together=False).run_from_raw(
                lake.raw.dates()[-1:]
            )

    merged_silver_sql = over(
        loads.SILVER_TRANSFORMATION_SQL, bronze_jobs=loads.BRONZE_INGESTION_SQL
    )
    assert_same_rows(lake.bronze.read(), run_sql(loads.BRONZE_INGESTION_SQL, tiny_data))
    assert_same_rows(lake.silver.read(), run_sql(merged_silver_sql, tiny_data))
    for name in stages.GOLD_TABLES:
        assert_same_rows(
            lake.gold(name).read(),
            run_sql(
                over(get_reference_sql(name), silver_jobs=merged_silver_sql), tiny_data
            ),
        )
    assert [
        count
        for name, count in fault_injector.writes.items()
        if not name.startswith("reports/")
    ] == [1] * 8

    writes_before_rerun = Counter(fault_injector.writes)
    assert Workflow(lake, "run-1").run_from_raw(lake.raw.dates()[-1:]) == summaries
    assert fault_injector.writes == writes_before_rerun


def test_pages_land_exactly_once_despite_failures_after_file_moves(
    spark, lake, tiny_data, monkeypatch
):
    original_move = HadoopFileSystem.move
    move_counts = Counter()

    def move_then_fail(fs: HadoopFileSystem, source: str, destination: str) -> None:
        original_move(fs, source, destination)
        directory = destination.rpartition("/")[0]
        move_counts[directory] += 1
        if move_counts[directory] == 1 and any(
            part in destination
            for part in ("/raw/", "/failed_searches/", "/fetch.json")
        ):
            raise SimulatedFailure(destination)

    monkeypatch.setattr(HadoopFileSystem, "move", move_then_fail)
    inputs = (
        read_input(spark, tiny_data, "job_searches"),
        load_recorded_service(spark, tiny_data),
    )
    summaries = None
    while summaries is None:
        with suppress(SimulatedFailure):
            summaries = Workflow(Lake(spark, lake.root), "run-1").run(*inputs)
    expected_pages = run_sql(get_reference_sql("api_ingestion"), tiny_data)
    assert_same_rows(
        lake.raw.read().select("file_id", "ingest_date"),
        expected_pages.select(["response_id", "ingest_date"]),
    )
    assert summaries["fetch"]["ingest_dates"] == [
        day.isoformat() for day in lake.raw.dates()
    ]


def test_stages_report_metrics_and_failed_check_can_abort_run(spark, lake):
    postings = [
        {"id": "a"},
        {"id": "a", "seniority": "lead"},
        {"id": "b", "company": None},
    ]
    body = make_page_body(*(VALID_FIELDS | posting for posting in postings))
    lake.raw.land(
        frame(
            spark,
            schemas.PAGE,
            [(1, 1, at("2026-06-24"), body), (2, 2, at("2026-06-24"), "")],
        )
    )
    with pytest.raises(stages.QualityError, match="required_fields"):
        Workflow(lake, "run-1", fail_on_error=True).run_from_raw(lake.raw.dates())
    assert not lake.silver.exists() and not lake.gold("skill_demand").exists()

    summaries = Workflow(lake, "run-1").run_from_raw(lake.raw.dates())
    assert (
        summaries["bronze-2026-06-24"].items()
        >= {"pages": 2, "unreadable_pages": 1, "batch_rows": 2}.items()
    )
    assert (
        summaries["silver"].items()
        >= {"total_rows": 2, "duplicates": 0, "required_violations": 1}.items()
    )
    assert summaries["silver"]["checks"]["required_fields"] == {
        "violations": 1,
        "status": "FAIL",
    }
    assert (
        summaries["gold"] == stages.publish_gold(lake)
        and summaries["gold"]["job_matches"] == 2
    )
    assert_same_rows(
        lake.report("unreadable_pages/2026-06-24").read().select("file_id"), [(2,)]
    )
    expected_categories = [
        ("seniority", "lead", 1),
        ("seniority", None, 1),
        ("work_arrangement", None, 2),
    ]
    assert_same_rows(lake.report("silver_categories").read(), expected_categories)


@pytest.mark.parametrize(
    "ids, together", [(["a", "b", None, None], 2), (["a", "a", None], 4)]
)
def test_workflow_uses_co_occurrence_fast_path_only_for_unique_ids(
    spark, lake, ids, together
):
    rows = [
        {"job_id": job_id, "job_title": "Data Engineer", "technologies": "dbt,sql"}
        for job_id in ids
    ]
    lake.silver.overwrite(silver(spark, rows))
    Workflow(lake, "run-1").run_from_raw([])
    assert_same_rows(lake.gold("co_occurrence").read(), [("dbt", "sql", together)])


def test_interrupted_backfill_resumes_without_reapplying_dates(spark, tiny_data):
    root = create_seeded_lake(spark, tiny_data, "raw", "bronze").root
    fault_injector = FailOncePerTable()
    log_df = None
    while log_df is None:
        lake = Lake(spark, root, fault_injector)
        with suppress(SimulatedFailure):
            log_df = backfill_bronze(lake, dates_per_merge=3)
    assert_same_rows(
        lake.bronze.read(), run_sql(loads.BRONZE_AFTER_ALL_DATES_SQL, tiny_data)
    )
    assert_same_rows(log_df, run_sql(loads.BRONZE_BACKFILL_SQL, tiny_data))

    writes_before_rerun = Counter(fault_injector.writes)
    assert_same_rows(backfill_bronze(lake), log_df)
    assert fault_injector.writes == writes_before_rerun


def test_backfills_late_pages_without_overwriting_newer_postings(spark, lake):
    def land_page(file_id: int, day_and_time: str, *posting_ids: str) -> None:
        body = make_page_body(
            *({"id": posting_id, "url": day_and_time} for posting_id in posting_ids)
        )
        lake.raw.land(
            frame(
                spark, schemas.PAGE, [(file_id, 1, at(f"2026-06-{day_and_time}"), body)]
            )
        )

    land_page(1, "25T12:00", "kept", "revised")
    backfill_bronze(lake)
    land_page(2, "25T18:00", "revised", "late")
    land_page(3, "25T06:00", "kept")
    land_page(4, "20T00:00", "kept", "revised", "old")
    log_df = backfill_bronze(lake)
    expected = [
        ("kept", "25T12:00"),
        ("revised", "25T18:00"),
        ("late", "25T18:00"),
        ("old", "20T00:00"),
    ]
    assert_same_rows(lake.bronze.read().select("id", "url"), expected)
    expected_log = [(date(2026, 6, 20), 1, 1), (date(2026, 6, 25), 3, 3)]
    assert_same_rows(log_df.select("ingest_date", "pages", "inserted"), expected_log)


def test_interrupted_expiry_archives_rows_once_and_preserves_existing_archive(
    spark, lake
):
    before_cutoff = at("2025-05-31T23:59:59")
    cutoff = at("2025-06-01")
    active_rows = [
        {"job_id": "revived", "discovered_at": before_cutoff},
        {"job_id": "revived", "date_posted": cutoff},
    ]
    active_rows += [{"job_id": "timeless"}, {"discovered_at": cutoff}, {}]
    expired_rows = [
        {"job_id": "old", "discovered_at": before_cutoff, "date_posted": cutoff}
    ] * 2 + [{"job_id": "old"}]
    expired_rows += [
        {"date_posted": before_cutoff},
        {"job_id": "ancient", "date_posted": at("2020-01-01")},
    ]
    lake.silver.overwrite(silver(spark, active_rows + expired_rows))
    expiry.expire_postings(lake, date(2021, 1, 1))

    fault_injector = FailOncePerTable()
    for _ in range(3):
        with suppress(SimulatedFailure):
            expiry.expire_postings(Lake(spark, lake.root, fault_injector))
    assert_same_rows(lake.silver.read(), silver(spark, active_rows))
    assert_same_rows(expiry.get_archive_table(lake).read(), silver(spark, expired_rows))
    assert fault_injector.writes == {"silver_archive": 1, "silver": 1}


def test_dashboard_uses_published_profile_without_reading_silver(spark, lake):
    posting = {
        "job_id": "a",
        "job_title": "Data Engineer",
        "technologies": "rye,sql",
        "remote": True,
    }
    lake.silver.overwrite(silver(spark, [posting]))
    stages.publish_gold(lake)
    reporting.republish_reports(
        lake, ["recommendations", "job_matches"], ["rye", "oats"]
    )
    assert [lake.gold(name).version for name in stages.GOLD_TABLES] == [
        1,
        1,
        2,
        1,
        1,
        2,
    ]
    lake.silver.overwrite(silver(spark, []))

    dashboard_df = reporting.refresh_dashboard(lake)
    assert dashboard_df.select("item").distinct().count() == 11
    selected_items_df = dashboard_df.where(
        "item IN ('recommendations', 'work_arrangement')"
    ).select("label", "value", "percentage")
    assert_same_rows(
        selected_items_df, [("sql", 1, 100.0), ("remote", 1, None), ("hybrid", 0, None)]
    )
    assert_same_rows(QUERIES["market_kpis"](spark, lake.root), [(1, 0, 2, 1)])
    top_lists_df = QUERIES["dashboard_top_lists"](spark, lake.root).where(
        "list_name IN ('skill_gaps', 'recommendations')"
    )
    assert_same_rows(
        top_lists_df.select("list_name", "skill"),
        [("skill_gaps", "rye"), ("recommendations", "sql")],
    )


def test_report_overwrites_its_table_at_given_destination(spark, lake, tiny_data):
    for _ in range(2):
        report_df = QUERIES["country_market"](spark, tiny_data, destination=lake.root)
    assert_same_rows(lake.gold("country_market").read(), report_df)
    assert (lake.gold("country_market").version, lake.gold("skill_demand").version) == (
        2,
        0,
    )


def test_incremental_load_upserts_only_new_discoveries_and_is_idempotent(spark, lake):
    lake.silver.overwrite(
        silver(
            spark, [{"job_id": "stored", "discovered_at": at("2026-06-02T01:00")}] * 2
        )
    )
    discoveries = [
        ("stored", "2026-06-03"),
        ("west", "2026-06-01T23:00:00-05:00"),
        ("padded", " 2026-06-03"),
        ("at the mark", "2026-06-02T01:00:00Z"),
        ("unreadable", "soon"),
        ("missing", None),
        (None, "2026-06-03"),
    ]
    rows = [
        {"id": posting_id, "discovered_at": discovered_at}
        for posting_id, discovered_at in discoveries
    ]
    lake.bronze.overwrite(frame(spark, schemas.BRONZE, rows))

    upserted_df = incremental.load_new_discoveries(lake).select(
        "job_id", "merge_action"
    )
    assert_same_rows(
        upserted_df, [("stored", "update"), ("west", "insert"), ("padded", "insert")]
    )
    expected_skipped = [
        ("missing_id", 1),
        ("missing_discovery_time", 1),
        ("unreadable_discovery_time", 1),
    ]
    assert_same_rows(lake.report("skipped_discoveries").read(), expected_skipped)
    assert (
        incremental.load_new_discoveries(lake).isEmpty()
        and lake.silver.read().count() == 4
    )


def test_skill_demand_refresh_matches_full_rebuild_and_is_idempotent(spark, lake):
    lake.silver.overwrite(
        silver(spark, [{"job_id": "twice", "technologies": "cobol,sql"}] * 2 + ["sql"])
    )
    batch_df = silver(
        spark,
        [
            {"job_id": "twice", "technologies": "rust,rust"},
            {"job_id": "new", "technologies": "sql"},
        ],
    )

    changes_df = incremental.refresh_skill_demand(lake, batch_df, "first")
    assert_same_rows(changes_df, [("cobol", 2, 0), ("rust", 0, 4), ("sql", 3, 2)])
    assert_same_rows(
        incremental.refresh_skill_demand(lake, batch_df, "again"),
        [("rust", 4, 4), ("sql", 2, 2)],
    )
    assert_same_rows(
        lake.gold("skill_demand").read(), gold.skill_demand(lake.silver.read())
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tiny_data):
    lake = create_seeded_lake(spark, tiny_data, "silver")
    quarantined_df = quality_gates.quarantine_failing_rows(lake).drop(
        "failed_checks", "order_warning"
    )
    assert_same_rows(
        lake.table("silver_sound").read().unionByName(quarantined_df),
        lake.silver.read(),
    )


def test_quality_gate_holds_entire_failing_batch_out_of_silver(spark, lake):
    invalid_fields = {**VALID_FIELDS, "company": None}
    published_rows = [
        make_delivery(1, "2026-06-01", "a", **VALID_FIELDS),
        make_delivery(2, "2026-06-01", "b", **invalid_fields),
    ]
    held_rows = [
        make_delivery(3, "2026-06-02", "a", **invalid_fields),
        make_delivery(4, "2026-06-02", None, **VALID_FIELDS),
        make_delivery(5, "2026-06-02", "c", **VALID_FIELDS),
    ]
    deliveries_df = frame(
        spark, schemas.DELIVERY, published_rows + held_rows + held_rows
    )

    gate_results_df = quality_gates.load_gated_batches(
        lake, deliveries_df, max_failing_percent=50
    )
    assert_same_rows(
        gate_results_df,
        [(date(2026, 6, 1), 2, 1, "published", 2), (date(2026, 6, 2), 3, 2, "held", 2)],
    )
    assert_same_rows(
        lake.silver.read().select("job_id", "company"), [("a", "Acme"), ("b", None)]
    )
    assert_same_rows(
        lake.table("held_deliveries").read(), frame(spark, schemas.DELIVERY, held_rows)
    )
