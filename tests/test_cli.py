"""Tests for the CLI, run in the shared test SparkSession."""

from hirescope.cli import main
from hirescope.queries.index import QUERIES, get_reference_sql
from hirescope.sources.inputs import input_path, create_seeded_lake
from hirescope.streaming.upserts import get_live_bronze_table
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_page_body


def test_full_run_publishes_views(spark, lake, tiny_data):
    searches_path = input_path(tiny_data, "job_searches")
    responses_path = input_path(tiny_data, "api_responses")
    input_args = ["--searches", searches_path, "--responses", responses_path]
    main(
        [
            "run",
            "--lake",
            lake.root,
            "--run-id",
            "first",
            "--database",
            "default",
            *input_args,
        ]
    )
    assert spark.table("default.job_matches").count() == lake.silver.read().count() > 0


def test_each_stage_runs_standalone(lake, tmp_path):
    pages_dir = tmp_path / "archive" / "2026-06-24"
    pages_dir.mkdir(parents=True)
    posting = {"id": 1, "job_title": "Head Baker", "technology_slugs": ["rye", "wheat"]}
    (pages_dir / "jobs_page_1_2026-06-24T08-00-00Z.json").write_text(
        make_page_body(posting)
    )

    for command in (
        ["import-pages", str(pages_dir.parent)],
        ["bronze", "--date", "2026-06-24"],
        ["silver"],
        ["gold"],
        ["expire", "--before", "2020-01-01"],
        [
            "gold",
            "--profile",
            "wheat",
            "--role",
            "baker",
            "--tables",
            "recommendations",
        ],
        ["dashboard"],
        ["stream", "bronze", "--inbox", lake.raw.path],
    ):
        main([*command, "--lake", lake.root])
    assert_same_rows(lake.gold("recommendations").read(), [("rye", 1, 100.0)])
    skill_gaps_df = lake.table("dashboard").read().where("item = 'skill_gaps'")
    assert_same_rows(skill_gaps_df.select("label"), [("rye",), ("wheat",)])
    assert_same_rows(get_live_bronze_table(lake).read().select("id"), [("1",)])


def test_lists_and_runs_queries_by_name(spark, tiny_data, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

    main(
        [
            "query",
            "market_kpis",
            "--data",
            tiny_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(get_reference_sql("market_kpis"), tiny_data),
    )


def test_query_results_match_between_lake_and_input_tables(spark, tiny_data):
    root = create_seeded_lake(spark, tiny_data, "raw", "bronze", "silver").root
    for name in ("raw_zone_audit", "layer_reconciliation", "quality_quarantine"):
        assert_same_rows(
            QUERIES[name](spark, root), run_sql(get_reference_sql(name), tiny_data)
        )
