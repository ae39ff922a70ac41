"""The six gold reporting tables. Each is a lazy transformation of silver rows.

Shared options:

- ``technologies`` may be silver's comma-separated string or an array of slugs.
- By default tokens are counted as stored, including duplicate and empty ones. ``clean=True`` counts only
  distinct, non-empty tokens.
- Rows are sorted by ``job_count`` descending, then by key. ``ordered=False`` skips the sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hirescope import defaults
from hirescope.functions.numbers import percentage
from hirescope.functions.skills import (
    listed_skills,
    tokens_from_slugs,
    skills,
    literal_string_array,
    title_contains,
    tokens,
)
from hirescope.scale.pairs import count_pairs_in_baskets, count_pairs_in_rows
from hirescope.scale.totals import row_count


def sort_by_demand(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Sort by ``job_count`` descending, breaking ties by the key columns that precede it."""
    keys = df.columns[: df.columns.index("job_count")]
    return df.orderBy(F.desc("job_count"), *keys) if ordered else df


def skill_demand(
    silver: DataFrame, *, clean: bool = False, ordered: bool = True
) -> DataFrame:
    """Count the mentions of each technology. With ``clean``, count at most one mention per row."""
    mentions = silver.select(
        F.explode(_skill_tokens(silver, clean)).alias("technology")
    ).where("technology <> ''")
    return sort_by_demand(
        mentions.groupBy("technology").agg(F.count("*").alias("job_count")), ordered
    )


def country_market(silver: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Count total, remote and hybrid postings per country. A posting may be both remote and hybrid."""
    market = silver.groupBy("country").agg(
        F.count("*").alias("job_count"),
        F.count_if("remote").alias("remote_jobs"),
        F.count_if("hybrid").alias("hybrid_jobs"),
    )
    return sort_by_demand(market, ordered)


def job_matches(
    silver: DataFrame, profile: Sequence[str] = defaults.PROFILE, *, clean: bool = False
) -> DataFrame:
    """Compare each posting's skills with ``profile``, without a shuffle.

    Returns the matched and missing skills, and the overlap as a percentage of the posting's and the profile's skills.
    """
    profile_skills = literal_string_array(profile)
    job_skills = F.col("asked")
    compared = silver.withColumn("asked", _skill_tokens(silver, clean)).withColumn(
        "matched", F.array_intersect(job_skills, profile_skills)
    )
    match_count = F.size("matched")
    return compared.select(
        "job_id",
        "job_title",
        "company",
        "country",
        F.col("matched").alias("matched_skills"),
        F.array_except(job_skills, profile_skills).alias("missing_skills"),
        match_count.alias("match_count"),
        F.coalesce(percentage(match_count, F.size(job_skills)), F.lit(0.0)).alias(
            "job_skill_coverage"
        ),
        percentage(match_count, F.size(profile_skills)).alias("profile_skill_match"),
        "url",
    )


def skill_gaps(
    silver: DataFrame,
    profile: Sequence[str] = defaults.PROFILE,
    *,
    ordered: bool = True,
) -> DataFrame:
    """Count the distinct job ids that require each technology missing from ``profile``."""
    mentions = silver.select(
        "job_id", F.explode(_skill_tokens(silver, clean=False)).alias("missing_skill")
    )
    missing_skills = mentions.where(~F.col("missing_skill").isin("", *profile))
    return sort_by_demand(
        missing_skills.groupBy("missing_skill").agg(
            F.count_distinct("job_id").alias("job_count")
        ),
        ordered,
    )


def co_occurrence(
    silver: DataFrame,
    role: str = defaults.ROLE,
    *,
    clean: bool = False,
    unique_ids: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Count how often two technologies occur under the same job id, among postings whose title contains ``role``.

    If an id appears in several rows, tokens are also paired across those rows. When ids are known to be unique,
    ``unique_ids`` gives the same result with a single shuffle.
    """
    postings = silver.where(title_contains(role) & F.col("job_id").isNotNull())
    job_skills = F.array_distinct(_skill_tokens(silver, clean))
    pairs = (
        count_pairs_in_rows(postings, job_skills)
        if unique_ids
        else count_pairs_in_baskets(postings, "job_id", job_skills)
    )
    return sort_by_demand(pairs.toDF("skill_1", "skill_2", "job_count"), ordered)


def recommendations(
    silver: DataFrame,
    profile: Sequence[str] = defaults.PROFILE,
    role: str = defaults.ROLE,
    *,
    same_population: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Return every skill gap, with its count as a percentage of the postings for ``role``.

    Gaps are counted over all titles, so the percentage can exceed 100. ``same_population`` counts them within the role.
    """
    population = silver.where(title_contains(role)) if same_population else silver
    return sort_by_demand(
        recommend_from_gaps(
            skill_gaps(population, profile, ordered=False), silver, role
        ),
        ordered,
    )


def recommend_from_gaps(
    gaps: DataFrame, silver: DataFrame, role: str = defaults.ROLE
) -> DataFrame:
    """Build ``recommendations`` from a precomputed ``skill_gaps`` table."""
    role_job_count = row_count(
        silver.where(title_contains(role)).select("job_id").distinct()
    )
    gaps_with_demand = gaps.withColumn(
        "demand_percentage", percentage("job_count", role_job_count)
    )
    return gaps_with_demand.withColumnRenamed("missing_skill", "skill")


def _skill_tokens(silver: DataFrame, clean: bool) -> Column:
    if isinstance(silver.schema["technologies"].dataType, ArrayType):
        return (
            listed_skills("technologies")
            if clean
            else tokens_from_slugs("technologies")
        )
    return skills() if clean else tokens()
