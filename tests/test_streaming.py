"""Tests for streaming jobs with late and duplicate rows, and a failure injected after each write of the second batch."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hirescope import schemas
from hirescope.sources.lake import Lake
from hirescope.streaming import alerts, bursts, counts, upserts
from hirescope.streaming.batches import read_parquet_stream
from tests.comparing import assert_same_rows
from tests.rows import make_arrow_table, at, make_delivery, frame, make_page_body
from tests.stopping import FailOncePerTable


@pytest.fixture
def stream(spark, tmp_path):
    def run(job, *batches, schema=schemas.DELIVERY, **options) -> Lake:
        input_dir = tmp_path / "inbox"
        fault_injector = FailOncePerTable(nth=2)
        failure_count = 0
        input_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(schema, rows), input_dir / f"{batch_id}.parquet"
            )
            while True:
                lake = Lake(spark, str(tmp_path / "lake"), fault_injector)
                try:
                    job(
                        lake,
                        read_parquet_stream(spark, str(input_dir), schema),
                        availableNow=True,
                        **options,
                    ).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "stopped after writing" in str(error)
                    failure_count += 1
        assert failure_count
        return lake

    return run


def test_older_page_does_not_overwrite_newer_record(stream):
    def make_page(file_id: int, timestamp: str, *job_ids: str | None) -> tuple:
        return (
            file_id,
            1,
            at(timestamp),
            make_page_body(*({"id": job_id} for job_id in job_ids)),
        )

    late_batch = [
        make_page(2, "2026-06-20", "a", "b", None),
        (3, 1, at("2026-06-20"), ""),
    ]
    batches = (
        [make_page(1, "2026-06-25", "a")],
        late_batch,
        [make_page(4, "2026-06-21", "b")],
    )
    lake = stream(upserts.ingest_pages, *batches, schema=schemas.PAGE)
    assert_same_rows(
        upserts.get_live_bronze_table(lake).read().select("id", "file_id"),
        [("a", 1), ("b", 4)],
    )
    assert_same_rows(lake.table("rejected/pages").read().select("file_id"), [(3,)])
    assert_same_rows(
        lake.table("rejected/postings").read().select("file_id", "position"), [(2, 2)]
    )


def test_raw_zone_pages_are_ingested_incrementally(spark, lake):
    for file_id, day in enumerate(["2026-06-25", "2026-06-24"]):
        lake.raw.land(
            frame(
                spark,
                schemas.PAGE,
                [(file_id, 1, at(day), make_page_body({"id": day}, {}))],
            )
        )
        upserts.ingest_pages(
            lake,
            read_parquet_stream(spark, lake.raw.path, schemas.PAGE),
            availableNow=True,
        ).awaitTermination()
    assert_same_rows(
        upserts.get_live_bronze_table(lake).read().select("id"),
        [("2026-06-24",), ("2026-06-25",)],
    )
    assert lake.table("rejected/postings").read().count() == 2


def test_late_delivery_does_not_overwrite_newer_record(stream):
    first_batch = [
        make_delivery(5, "2026-06-05", "a"),
        make_delivery(6, "2026-06-05", "b"),
    ]
    second_batch = [
        make_delivery(7, "2026-06-01", "a"),
        make_delivery(8, "2026-06-05", "b"),
        make_delivery(9, "2026-06-05", None),
    ]
    lake = stream(upserts.upsert_deliveries, first_batch, second_batch)
    assert_same_rows(
        upserts.get_live_silver_table(lake).read().select("job_id", "delivery_id"),
        [("a", 5), ("b", 8)],
    )
    assert_same_rows(
        lake.table("rejected/deliveries").read().select("delivery_id"), [(9,)]
    )


def test_skill_demand_retracts_removed_skills_and_ignores_stale_deliveries(stream):
    first_batch = [
        make_delivery(1, "2026-06-02", "a", technology_slugs=["sql", "cobol"])
    ]
    update_batch = [
        make_delivery(2, "2026-06-03", "a", technology_slugs=["sql, rust"]),
        make_delivery(3, "2026-06-03", "b", technology_slugs=["sql"]),
    ]
    stale_batch = [
        make_delivery(4, "2026-06-01", "a", technology_slugs=["perl"]),
        *first_batch,
        *update_batch,
    ]
    lake = stream(counts.track_skill_demand, first_batch, update_batch, stale_batch)
    assert_same_rows(
        counts.get_live_skill_demand_table(lake).read(), [("sql", 2), ("rust", 1)]
    )


def test_windows_count_posting_once_across_batches(stream):
    first = make_delivery(1, "2026-06-02T00:00", "a")
    second = make_delivery(2, "2026-06-02T05:59", "a", remote=True)
    missing_id = make_delivery(3, "2026-06-02T03:00", None)
    lake = stream(
        counts.track_country_windows, [first], [first, second], [second, missing_id]
    )
    window_starts = [
        "2026-06-01T06:00",
        "2026-06-01T12:00",
        "2026-06-01T18:00",
        "2026-06-02T00:00",
    ]
    assert_same_rows(
        counts.get_live_country_windows_table(lake).read(),
        [(at(start), None, 3, 1, 1, 0) for start in window_starts],
    )


def test_late_violation_updates_quality_status_of_earlier_day(stream):
    valid = make_delivery(1, "2026-06-01", "a")
    late_invalid = make_delivery(3, "2026-06-01", "b", country_code="DEU")
    lake = stream(
        counts.monitor_quality,
        [valid, make_delivery(2, "2026-09-01", "a")],
        [late_invalid, valid],
        [late_invalid],
    )
    quality_df = (
        counts.get_live_quality_table(lake)
        .read()
        .where("check_name = 'country_codes'")
        .drop("check_name")
    )
    assert_same_rows(
        quality_df, [(date(2026, 6, 1), 2, 1, "FAIL"), (date(2026, 9, 1), 1, 0, "PASS")]
    )


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that runs one more batch through a job and returns its state operator metrics, if any."""

    def run(job, rows) -> dict | None:
        input_dir = str(tmp_path / "inbox")
        frame(spark, schemas.DELIVERY, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        query = job(
            lake,
            read_parquet_stream(spark, input_dir, schemas.DELIVERY),
            availableNow=True,
        )
        query.awaitTermination()
        return next(iter(query.lastProgress["stateOperators"]), None)

    return run


def read_last_write(table):
    return table.spark.read.parquet(table.folders()[-1])


@pytest.mark.parametrize(
    "job, keys",
    [
        (counts.track_country_windows, 2 + 4),
        (bursts.track_hiring_bursts, 2),
        (counts.track_skill_demand, 1),
    ],
)
def test_state_does_not_grow_with_duplicate_deliveries(deliver, job, keys):
    rows = [
        make_delivery(
            delivery_id, "2026-06-01", "a", company="Acme", remote=True, hybrid=True
        )
        for delivery_id in (1, 2)
    ]
    assert [deliver(job, rows * copies)["numRowsTotal"] for copies in (1, 3)] == [
        keys,
        keys,
    ]


def test_upsert_writes_only_postings_in_current_batch(deliver, lake):
    deliver(
        upserts.upsert_deliveries,
        [make_delivery(n, "2026-06-01", f"id{n}") for n in range(50)],
    )
    deliver(upserts.upsert_deliveries, [make_delivery(99, "2026-06-02", "id7")])
    assert_same_rows(
        read_last_write(upserts.get_live_silver_table(lake)).select("job_id"),
        [("id7",)],
    )
    assert upserts.get_live_silver_table(lake).read().count() == 50


def test_late_delivery_for_hot_key_updates_only_adjacent_bursts(deliver, lake):
    timestamps = [
        f"2026-06-{day:02}T{hour:02}:00" for day in range(1, 29) for hour in (0, 12)
    ]
    history = [
        make_delivery(n, timestamp, f"id{n // 2}", company="Hot")
        for n, timestamp in enumerate(timestamps)
    ]
    deliver(bursts.track_hiring_bursts, history)
    deliver(
        bursts.track_hiring_bursts,
        [make_delivery(99, "2026-06-10T06:00", "late", company="Hot")],
    )
    midnight = at("2026-06-10")
    noon = at("2026-06-10T12:00")
    expected_deltas = [
        ("Hot", midnight, midnight, -1, -1),
        ("Hot", noon, noon, -1, -1),
        ("Hot", midnight, noon, 3, 2),
    ]
    assert_same_rows(
        read_last_write(bursts.get_live_bursts_table(lake)), expected_deltas
    )
    assert bursts.get_live_bursts_table(lake).read().count() == len(timestamps) - 1


def test_posting_is_announced_only_in_first_batch_containing_it(stream):
    second_batch = [
        make_delivery(2, "2026-06-01", "a"),
        make_delivery(8, "2026-06-08", "b"),
        make_delivery(3, "2026-06-01", None),
    ]
    first_batch = [make_delivery(9, "2026-06-09", "a")] * 2
    third_batch = [make_delivery(1, "2020-01-01", "b")]
    lake = stream(alerts.announce_postings, first_batch, second_batch, third_batch)
    assert_same_rows(
        alerts.get_announcements_table(lake).read().select("id", "delivery_id"),
        [("a", 9), ("b", 8)],
    )


def test_profile_is_alerted_once_per_matching_posting(spark, stream):
    def make_posting(delivery_id: int, job_id: str, slugs: str) -> dict:
        return make_delivery(
            delivery_id, "2026-06-01", job_id, technology_slugs=list(slugs)
        )

    profiles_df = frame(
        spark,
        schemas.SKILL_PROFILE,
        [(1, ["a", " b ", "c", None]), (2, ["a", "b"]), (3, None)],
    )
    first_batch = [make_posting(1, "edited", "xyzabc"), make_posting(2, "fits", "abc")]
    second_batch = [make_posting(4, "edited", "xyabc"), make_posting(5, "fits", "x")]
    lake = stream(
        alerts.alert_profiles,
        first_batch,
        second_batch,
        [make_posting(3, "edited", "abc")],
        profiles=profiles_df,
    )
    assert_same_rows(
        alerts.get_profile_alerts_table(lake).read(),
        [(1, "fits", 2, 3), (1, "edited", 4, 3)],
    )


def test_late_delivery_merges_adjacent_bursts(stream):
    def make_event(
        delivery_id: int, day_and_time: str, job_id: str, company: str = "Acme"
    ) -> dict:
        return make_delivery(
            delivery_id, f"2026-06-{day_and_time}", job_id, company=company
        )

    first_batch = [
        make_event(1, "01T00:00", "a"),
        make_event(2, "05T00:00", "a"),
        make_event(3, "05T12:00", "a"),
    ]
    first_batch.append(make_event(4, "05T00:00", "z", company="Bolt"))
    late_event = make_event(5, "05T06:00", "b")
    lake = stream(
        bursts.track_hiring_bursts,
        first_batch,
        [late_event],
        [late_event, make_event(6, "05T18:00:01", "a")],
    )
    expected = [
        ("Acme", at("2026-06-01"), at("2026-06-01"), 1, 1),
        ("Acme", at("2026-06-05"), at("2026-06-05T12:00"), 3, 2),
        ("Acme", at("2026-06-05T18:00:01"), at("2026-06-05T18:00:01"), 1, 1),
        ("Bolt", at("2026-06-05"), at("2026-06-05"), 1, 1),
    ]
    assert_same_rows(bursts.get_live_bursts_table(lake).read(), expected)
