"""Market dashboard metrics. All except ``arrangement_mix`` are computed from gold tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import percentage
from hirescope.operators.audits import union_with_label
from hirescope.scale.ranking import top_n_per_group
from hirescope.scale.totals import row_count


def market_kpis(country_market: DataFrame, skill_demand: DataFrame) -> DataFrame:
    """Return a single row of KPIs: the number of postings, countries, skills and remote postings."""
    return country_market.agg(
        F.coalesce(F.sum("job_count"), F.lit(0)).alias("total_jobs"),
        F.count("country").alias("countries"),
        row_count(skill_demand).alias("unique_skills"),
        F.coalesce(F.sum("remote_jobs"), F.lit(0)).alias("remote_jobs"),
    )


def build_top_lists(
    skill_demand: DataFrame,
    skill_gaps: DataFrame,
    co_occurrence: DataFrame,
    recommendations: DataFrame,
    length: int = 10,
) -> DataFrame:
    """Union the top ``length`` rows by ``job_count`` from four gold tables, ranked within each list."""
    sort_order = [F.desc("job_count"), "skill", "paired_skill"]

    def select_top_rows(df: DataFrame, skill_column: str) -> DataFrame:
        def column_or_null(name: str, data_type: str) -> Column:
            return F.col(name) if name in df.columns else F.lit(None).cast(data_type)

        entries = df.select(
            F.col(skill_column).alias("skill"),
            column_or_null("skill_2", "string").alias("paired_skill"),
            "job_count",
            column_or_null("demand_percentage", "double").alias("demand_percentage"),
        )
        return entries.orderBy(*sort_order).limit(length)

    top_lists = {
        "skill_demand": select_top_rows(skill_demand, "technology"),
        "skill_gaps": select_top_rows(skill_gaps, "missing_skill"),
        "co_occurrence": select_top_rows(co_occurrence, "skill_1"),
        "recommendations": select_top_rows(recommendations, "skill"),
    }
    ranked = top_n_per_group(
        union_with_label("list_name", top_lists), ["list_name"], sort_order, length
    )
    return ranked.select(
        "list_name", "rank", "skill", "paired_skill", "job_count", "demand_percentage"
    )


def country_share(country_market: DataFrame) -> DataFrame:
    """Compute each country's share of all postings, and its remote and hybrid percentages."""
    return country_market.select(
        "country",
        "job_count",
        percentage("job_count", country_market.agg(F.sum("job_count")).scalar()).alias(
            "share_percentage"
        ),
        percentage("remote_jobs", "job_count").alias("remote_percentage"),
        percentage("hybrid_jobs", "job_count").alias("hybrid_percentage"),
    )


def coverage_distribution(job_matches: DataFrame, band_width: int = 10) -> DataFrame:
    """Count postings per ``job_skill_coverage`` band. Full coverage gets its own band."""
    band_start = (F.floor(F.col("job_skill_coverage") / band_width) * band_width).cast(
        "int"
    )
    return job_matches.groupBy(band_start.alias("band_start")).agg(
        F.count("*").alias("job_count")
    )


def build_dashboard_items(
    gold_tables: Mapping[str, DataFrame], length: int = 10
) -> DataFrame:
    """Build ``(item, label, paired_label, value, percentage)`` rows for all eleven dashboard items.

    ``gold_tables`` holds the six gold tables, keyed by name.
    """

    def to_item_rows(
        df: DataFrame,
        item: str,
        label: str,
        value: str,
        percent: str = "NULL",
        paired_label: str = "NULL",
    ) -> DataFrame:
        label_exprs = (
            f"{item} AS item",
            f"string({label}) AS label",
            f"string({paired_label}) AS paired_label",
        )
        return df.selectExpr(
            *label_exprs, f"{value} AS value", f"double({percent}) AS percentage"
        )

    market = gold_tables["country_market"]
    kpis = market_kpis(market, gold_tables["skill_demand"]).unpivot(
        [], None, "name", "figure"
    )
    skill_tables = (
        gold_tables[name]
        for name in ("skill_demand", "skill_gaps", "co_occurrence", "recommendations")
    )
    top_lists = build_top_lists(*skill_tables, length)
    coverage_bands = coverage_distribution(gold_tables["job_matches"])
    arrangement_totals = market.agg(
        *(
            F.coalesce(F.sum(f"{kind}_jobs"), F.lit(0)).alias(kind)
            for kind in ("remote", "hybrid")
        )
    )
    return (
        to_item_rows(kpis, "name", "NULL", "figure")
        .union(
            to_item_rows(
                top_lists,
                "list_name",
                "skill",
                "job_count",
                "demand_percentage",
                "paired_skill",
            )
        )
        .union(
            to_item_rows(
                country_share(market),
                "'country_share'",
                "country",
                "job_count",
                "share_percentage",
            )
        )
        .union(
            to_item_rows(
                coverage_bands, "'coverage_distribution'", "band_start", "job_count"
            )
        )
        .union(
            to_item_rows(
                arrangement_totals.unpivot([], None, "kind", "jobs"),
                "'work_arrangement'",
                "kind",
                "jobs",
            )
        )
    )


def arrangement_mix(silver: DataFrame) -> DataFrame:
    """Compute the count and percentage of postings per work arrangement."""
    counts = silver.groupBy("work_arrangement").agg(F.count("*").alias("job_count"))
    return counts.withColumn(
        "share_percentage", percentage("job_count", row_count(silver))
    )
