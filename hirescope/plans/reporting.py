"""Jobs that rebuild selected gold tables and refresh the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.operators import audits, dashboard
from hirescope.plans.stages import GOLD_TABLES, publish_gold
from hirescope.sources.lake import Lake


def refresh_dashboard(lake: Lake, top_n: int = 10) -> DataFrame:
    """Overwrite the ``dashboard`` table using only the gold tables, so that it reflects the published profile."""
    table = lake.table("dashboard")
    table.overwrite(
        dashboard.build_dashboard_items(
            {name: lake.gold(name).read() for name in GOLD_TABLES}, top_n
        )
    )
    return table.read()


def republish_reports(
    lake: Lake, tables: Sequence[str], profile: Sequence[str], role: str = defaults.ROLE
) -> DataFrame:
    """Rebuild only the given gold ``tables`` in place, and summarize the changes for all six gold tables.

    Returns ``(table_name, previous_rows, row_count, new_rows)``; new rows have no exact match in the previous version.
    """
    previous = {name: lake.gold(name).read() for name in GOLD_TABLES}
    publish_gold(lake, profile=profile, role=role, tables=tables)

    def summarize_changes(name: str) -> DataFrame:
        if name in tables:
            return audits.compare_versions(previous[name], lake.gold(name).read())
        counts = F.count("*").alias("previous_rows"), F.count("*").alias("row_count")
        return previous[name].agg(*counts, F.lit(0).cast("long").alias("new_rows"))

    return audits.union_with_label(
        "table_name", {name: summarize_changes(name) for name in GOLD_TABLES}
    )
