"""Command-line interface. See ``python -m hirescope --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirescope import defaults, schemas
from hirescope.operators.paging import build_title_searches
from hirescope.plans import expiry, incremental, stages
from hirescope.plans.backfill import backfill_bronze
from hirescope.plans.reporting import refresh_dashboard
from hirescope.plans.workflow import Workflow
from hirescope.queries.index import QUERIES
from hirescope.sources.catalog import publish_gold_views
from hirescope.sources.lake import Lake
from hirescope.sources.listing_service import (
    HttpService,
    ListingService,
    RecordedService,
    token_from_environment,
)
from hirescope.sources.raw_zone import read_page_files
from hirescope.streaming import alerts, bursts, counts, upserts
from hirescope.streaming.batches import read_parquet_stream

_STREAMING_JOBS = {
    "bronze": upserts.ingest_pages,
    "silver": upserts.upsert_deliveries,
    "skill-demand": counts.track_skill_demand,
    "country-windows": counts.track_country_windows,
    "quality": counts.monitor_quality,
    "new-postings": alerts.announce_postings,
    "profile-alerts": alerts.alert_profiles,
    "hiring-bursts": bursts.track_hiring_bursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hirescope").setLevel(logging.INFO)
    args.action(args)


def _run_pipeline(args: argparse.Namespace) -> None:
    """Run fetch, bronze, silver and gold in order. Repeat a run id to resume that run."""
    lake = _open_lake(args)
    workflow = Workflow(
        lake, args.run_id, args.profile, args.role, args.max_pages, args.fail_on_error
    )
    workflow.run(_build_searches(args), _create_service(args))
    _publish_views(lake, args)


def _run_fetch(args: argparse.Namespace) -> None:
    """Page through the searches and land the responses."""
    stages.fetch_pages(
        _open_lake(args), _build_searches(args), _create_service(args), args.max_pages
    )


def _run_import_pages(args: argparse.Namespace) -> None:
    """Land an archive that has one JSON file per page."""
    _open_lake(args).raw.land(read_page_files(_get_spark(), args.archive, args.date))


def _run_bronze(args: argparse.Namespace) -> None:
    """Upsert one date's landed postings into bronze."""
    stages.load_bronze(_open_lake(args), args.date)


def _run_backfill(args: argparse.Namespace) -> None:
    """Load all landed pages that have not been backfilled yet."""
    backfill_bronze(_open_lake(args), args.until).orderBy(
        "ingest_date", ascending=False
    ).show()


def _run_silver(args: argparse.Namespace) -> None:
    """Clean and check bronze, and upsert it into silver."""
    stages.load_silver(_open_lake(args), fail_on_error=args.fail_on_error)


def _run_incremental_silver(args: argparse.Namespace) -> None:
    """Upsert into silver only what was discovered since its newest posting."""
    incremental.load_new_discoveries(_open_lake(args))


def _run_gold(args: argparse.Namespace) -> None:
    """Rebuild the six reporting tables from silver, or only some of them."""
    lake = _open_lake(args)
    stages.publish_gold(lake, profile=args.profile, role=args.role, tables=args.tables)
    _publish_views(lake, args)


def _refresh_dashboard(args: argparse.Namespace) -> None:
    """Refresh the dashboard's items from the published reporting tables."""
    refresh_dashboard(_open_lake(args)).show(truncate=40)


def _run_expire(args: argparse.Namespace) -> None:
    """Move old postings from silver to the archive, and rebuild the reporting tables."""
    expiry.expire_postings(_open_lake(args), args.before)
    _run_gold(args)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = _STREAMING_JOBS[args.job]
    schema = schemas.PAGE if args.job == "bronze" else schemas.DELIVERY
    options = {"processingTime": args.every} if args.every else {"availableNow": True}
    if job is alerts.alert_profiles:
        if not args.profiles:
            raise SystemExit("profile-alerts needs --profiles")
        options["profiles"] = (
            _get_spark().read.schema(schemas.SKILL_PROFILE).parquet(args.profiles)
        )
    job(
        _open_lake(args),
        read_parquet_stream(_get_spark(), args.inbox, schema, args.max_batch_bytes),
        **options,
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a query over a lake or a folder of input tables, which it only reads."""
    query = QUERIES[args.name]
    options = {"destination": args.destination} if args.destination else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} takes no destination; use --output to keep its result"
        )
    result_df = query(_get_spark(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("hirescope").getOrCreate()


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(_get_spark(), args.lake)


def _build_searches(args: argparse.Namespace) -> DataFrame:
    if args.searches:
        return _get_spark().read.schema(schemas.SEARCH).parquet(args.searches)
    return build_title_searches(_get_spark(), args.titles, args.page_size)


def _create_service(args: argparse.Namespace) -> ListingService:
    if args.responses:
        return RecordedService(
            _get_spark().read.schema(schemas.RESPONSE).parquet(args.responses)
        )
    return HttpService(
        args.url, token_from_environment(args.token_variable), args.connections
    )


def _publish_views(lake: Lake, args: argparse.Namespace) -> None:
    if args.database:
        publish_gold_views(lake, args.database, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    lake_options, fetch_options, quality_options, report_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_options.add_argument(
        "--lake", required=True, help="root folder of the stored layers"
    )

    service_group = fetch_options.add_mutually_exclusive_group(required=True)
    service_group.add_argument("--url", help="search endpoint of the listing service")
    service_group.add_argument(
        "--responses", help="Parquet table of recorded responses to answer from"
    )
    fetch_options.add_argument(
        "--token-variable",
        default="LISTING_API_TOKEN",
        help="executors' variable with the token",
    )
    fetch_options.add_argument(
        "--connections",
        type=int,
        default=HttpService.connections,
        help="most requests at a time",
    )
    fetch_options.add_argument(
        "--searches", help="Parquet table of searches, instead of --titles"
    )
    fetch_options.add_argument(
        "--titles",
        nargs="+",
        default=[defaults.ROLE],
        help="title phrases, one search each",
    )
    fetch_options.add_argument("--page-size", type=int, default=defaults.PAGE_SIZE)
    fetch_options.add_argument("--max-pages", type=int, default=defaults.MAX_PAGES)

    quality_options.add_argument(
        "--fail-on-error",
        action="store_true",
        help="merge nothing if a quality check fails",
    )

    report_options.add_argument(
        "--profile",
        nargs="+",
        default=defaults.PROFILE,
        help="skills to compare postings with",
    )
    report_options.add_argument(
        "--role", default=defaults.ROLE, help="title phrase of the role under study"
    )
    report_options.add_argument(
        "--database", help="also publish the tables as views in this catalog database"
    )
    report_options.set_defaults(tables=stages.GOLD_TABLES)

    parser = argparse.ArgumentParser(
        prog="hirescope", description="Job-posting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "run",
        _run_pipeline,
        lake_options,
        fetch_options,
        quality_options,
        report_options,
    ).add_argument("--run-id", required=True)
    add_command("fetch", _run_fetch, lake_options, fetch_options)
    add_command("bronze", _run_bronze, lake_options).add_argument(
        "--date", type=date.fromisoformat, required=True
    )
    add_command("silver", _run_silver, lake_options, quality_options)
    add_command("gold", _run_gold, lake_options, report_options).add_argument(
        "--tables", nargs="+", choices=stages.GOLD_TABLES
    )
    add_command("dashboard", _refresh_dashboard, lake_options)
    add_command("expire", _run_expire, lake_options, report_options).add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    add_command("backfill", _run_backfill, lake_options).add_argument(
        "--until", type=date.fromisoformat
    )
    add_command("catch-up", _run_incremental_silver, lake_options)

    import_parser = add_command("import-pages", _run_import_pages, lake_options)
    import_parser.add_argument("archive", help="folder with one subfolder per date")
    import_parser.add_argument("--date", type=date.fromisoformat, help="only this date")

    stream_parser = add_command("stream", _run_stream, lake_options)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder of raw pages (bronze) or of feed deliveries",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when caught up",
    )
    stream_parser.add_argument("--max-batch-bytes", type=int)
    stream_parser.add_argument(
        "--profiles", help="Parquet table of skill profiles, for profile-alerts"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a lake, or a folder of input tables"
    )
    query_parser.add_argument(
        "--destination",
        help="lake in which the query replaces the tables that it publishes",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; else the first rows are shown",
    )
    add_command("queries", _list_queries)
    return parser
