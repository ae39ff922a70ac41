"""Tests for versioned table storage, upserts and catalog integration."""

import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from hirescope.operators.merge import net_counts, upsert
from hirescope.plans.merges import upsert_into
from hirescope.schemas import LONG, TEXT, build_schema
from hirescope.sources.catalog import merge_into_catalog, publish_view
from hirescope.sources.table import Table
from tests.comparing import assert_same_rows, count_shuffled_rows
from tests.conftest import LARGE_DATA_SETTINGS, create_session
from tests.rows import frame

SCHEMA = build_schema(key=TEXT, value=LONG)


def rows(spark, *pairs):
    return frame(spark, SCHEMA, pairs).coalesce(1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000", "60", "0"], ids=["rows fit", "keys fit", "nothing fits"]
)
def test_upsert_writes_nulls_and_preserves_duplicate_and_unmatched_rows(
    spark, broadcast_bytes
):
    session = create_session(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.hirescope.broadcastBytes": broadcast_bytes},
    )
    target_df = rows(session, ("a", 1), ("b", 2), ("b", 3), (None, 4))
    batch_df = rows(session, ("b", None), ("c", 5), (None, 6))
    non_null_key_rows = [("a", 1), ("b", None), ("b", None), ("c", 5)]
    assert_same_rows(
        upsert(target_df, batch_df, ["key"]), [*non_null_key_rows, (None, 4), (None, 6)]
    )

    merged_df = upsert(target_df, batch_df, ["key"], null_safe=True)
    assert_same_rows(merged_df, [*non_null_key_rows, (None, 6)])
    assert_same_rows(upsert(merged_df, batch_df, ["key"], null_safe=True), merged_df)


@pytest.mark.parametrize(
    "broadcast_bytes",
    ["9000", "3000", "1500"],
    ids=["rows fit", "keys fit", "a filter fits"],
)
def test_upsert_shuffle_scales_with_batch_size_not_table_size(spark, broadcast_bytes):
    session = create_session(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.hirescope.broadcastBytes": broadcast_bytes},
    )
    target_df = session.range(20_000).selectExpr("string(id) AS key", "id AS value")
    batch_df = session.range(19_950, 20_050).selectExpr(
        "string(id) AS key", "-id AS value"
    )
    merged_df = upsert(target_df, batch_df, ["key"])
    assert sorted(row.value for row in merged_df.collect()) == [
        *range(-20_049, -19_949),
        *range(19_950),
    ]
    assert count_shuffled_rows(merged_df) < 1_000


def test_upsert_by_recency_ignores_older_rows(spark):
    merged_df = upsert(
        rows(spark, ("a", 5), ("b", 5)),
        rows(spark, ("a", 4), ("b", 6)),
        ["key"],
        recency=["value"],
    )
    assert_same_rows(merged_df, [("a", 5), ("b", 6)])


def test_no_op_upsert_writes_no_data(spark, table):
    table.overwrite(rows(spark, ("a", 1), ("b", None), ("c", 1), ("c", 2), (None, 3)))
    upsert_into(table, rows(spark, ("a", 1), ("b", None)), ["key"], "idle")
    upsert_into(table, rows(spark, (None, 3)), ["key"], null_safe=True)
    assert table.version == 1 and table.has("idle")

    upsert_into(table, rows(spark, ("c", 2)), ["key"])
    upsert_into(table, rows(spark, (None, 3)), ["key"])
    assert_same_rows(
        table.read(), [("a", 1), ("b", None), ("c", 2), ("c", 2), (None, 3), (None, 3)]
    )
    assert_same_rows(spark.read.parquet(table.folders()[-1]), [(None, 3)])


def test_commit_marker_size_is_independent_of_file_count_and_history(
    spark, table, tmp_path
):
    for batch_id, num_files in enumerate([1, 70, 1]):
        table.append(
            spark.range(num_files, numPartitions=num_files).selectExpr(
                "'a' AS key", "id AS value"
            ),
            f"batch/{batch_id}",
        )
    assert (
        len(
            {
                path.stat().st_size
                for path in (tmp_path / "a table" / "markers").glob("*.json")
            }
        )
        == 1
    )
    assert table.read().count() == 72 and all(
        table.has(f"batch/{batch_id}") for batch_id in range(3)
    )


@pytest.mark.parametrize("partitions", [[], ["key"]], ids=["flat", "partitioned"])
def test_upsert_does_not_modify_adopted_source_files(
    spark, table, tmp_path, partitions
):
    source_path = str(tmp_path / "source")
    rows(spark, ("a", 1), ("b", 1)).write.parquet(source_path, partitionBy=partitions)
    table.adopt(source_path)
    upsert_into(table, rows(spark, ("b", 1), ("c", 3)), ["key"])
    upsert_into(table, rows(spark, ("a", 2)), ["key"])
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 3)])
    assert_same_rows(
        spark.read.parquet(source_path).select("key", "value"), [("a", 1), ("b", 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(rows(spark, ("a", 1)))
    failing_df = spark.range(8).select(
        F.lit("b").alias("key"), F.expr("if(id = 7, raise_error('lost'), id) AS value")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, "run")
    assert_same_rows(Table(spark, table.path).read(), [("a", 1)])
    assert not table.has("run")


def test_append_with_same_idempotency_key_is_applied_once(spark, table):
    for batch_id, deltas in [
        (0, [("a", 2), ("b", 1)]),
        (0, [("a", 2)]),
        (1, [("a", 3), ("b", -1)]),
        (0, [("a", 2)]),
    ]:
        totals_table = Table(
            spark, table.path, SCHEMA, partial(net_counts, keys=["key"])
        )
        totals_table.append(rows(spark, *deltas), f"stream/{batch_id}")
    assert_same_rows(totals_table.read(), [("a", 5)])

    totals_table.compact()
    totals_table.append(rows(spark, ("a", 3)), "stream/1")
    assert_same_rows(totals_table.entries(), [("a", 5)])


def test_reads_are_snapshot_isolated_and_table_directory_is_relocatable(
    spark, table, tmp_path
):
    table.overwrite(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    for value in range(2, 7):
        table.overwrite(rows(spark, ("a", value)))
    copied_table = Table(
        spark, str(shutil.copytree(tmp_path / "a table", tmp_path / "copy"))
    )

    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(copied_table.read(), [("a", 6)])
    assert all(path.startswith(copied_table.path) for path in copied_table.folders())


def test_write_fails_if_concurrent_writer_commits_first(spark, table, monkeypatch):
    original_write = type(rows(spark).write).parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        Table(spark, table.path).overwrite(rows(spark, ("first", 1)))
        original_write(writer, path)

    monkeypatch.setattr(
        type(rows(spark).write), "parquet", write_after_concurrent_commit
    )
    with pytest.raises(FileExistsError):
        table.overwrite(rows(spark, ("second", 2)))
    assert_same_rows(table.read(), [("first", 1)])


def test_missing_data_and_schema_mismatch_raise_errors(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_publish_view_exposes_compacted_table_by_name(spark, table):
    table.overwrite(rows(spark, ("a", 1)))
    publish_view(table, "default.shown")
    assert_same_rows(spark.table("default.shown"), [("a", 1)])

    table.append(rows(spark, ("b", 2)))
    with pytest.raises(ValueError, match="compact"):
        publish_view(table, "default.shown")
    table.compact()
    publish_view(table, "default.shown")
    assert_same_rows(spark.table("default.shown"), [("a", 1), ("b", 2)])


def test_catalog_merge_resolves_but_fails_without_merge_support(spark):
    rows(spark, ("a", 1)).write.saveAsTable("default.plain_parquet")
    with pytest.raises(Exception, match="does not support MERGE"):
        merge_into_catalog(
            rows(spark, ("a", 2)), "default.plain_parquet", ["key"], null_safe=True
        )
