"""Skill co-occurrence graph, where an edge connects two skills required by the same posting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import skills
from hirescope.scale import graphs
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.pairs import count_pairs_in_rows, pairs_in_row
from hirescope.scale.totals import row_count
from hirescope.session import checkpoint


def count_jobs_by_skill(silver: DataFrame) -> DataFrame:
    """Count the rows that require each skill, returning ``(skill, job_count)``."""
    return (
        silver.select(F.explode(skills()).alias("skill"))
        .groupBy("skill")
        .agg(F.count("*").alias("job_count"))
    )


def build_skill_edges(
    silver: DataFrame, skill_counts: Lookup, min_cooccurrences: int
) -> DataFrame:
    """Build symmetric ``(source, target, together, source_jobs, target_jobs)`` edges, given ``count_jobs_by_skill``."""
    pairs = pairs_in_row(silver, skills()).toDF("source", "target")
    if min_cooccurrences > 1 and skill_counts.fits_broadcast:
        # A skill in fewer than ``min_cooccurrences`` rows has no edges, so prune its pairs before the shuffle.
        for endpoint in ("source", "target"):
            frequent_skills = skill_counts.where(
                f"job_count >= {min_cooccurrences}"
            ).renamed(skill=endpoint)
            pairs = lookup_join(
                pairs, frequent_skills, [endpoint], "left_semi", null_safe=False
            )
    pair_counts = pairs.groupBy("source", "target").agg(F.count("*").alias("together"))
    edges = graphs.symmetrize_edges(
        checkpoint(pair_counts.where(F.col("together") >= min_cooccurrences))
    )
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            skill_counts.renamed(skill=endpoint, job_count=f"{endpoint}_jobs"),
            [endpoint],
        )
    return edges


def related_skills(silver: DataFrame, min_cooccurrences: int = 5) -> DataFrame:
    """Compute association rule confidence and lift for skill pairs found in at least ``min_cooccurrences`` rows."""
    confidence = F.col("together") / F.col("source_jobs")
    return build_skill_edges(
        silver, Lookup.of(count_jobs_by_skill(silver)), min_cooccurrences
    ).select(
        F.col("source").alias("skill"),
        F.col("target").alias("related_skill"),
        "together",
        confidence.alias("confidence"),
        (confidence / (F.col("target_jobs") / row_count(silver))).alias("lift"),
    )


def compute_skill_centrality(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and weighted PageRank of every skill that co-occurs with another."""
    edges = count_pairs_in_rows(silver, skills()).toDF("source", "target", "weight")
    return graphs.page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "skill"
    )


def skill_stacks(
    silver: DataFrame, min_cooccurrences: int = 5, min_jaccard: float = 0.1
) -> DataFrame:
    """Assign each skill to a stack: its connected component over strong edges, named after its first skill in sort order.

    A strong edge has at least ``min_cooccurrences`` shared rows and a Jaccard similarity of at least ``min_jaccard``.
    """
    skill_counts = Lookup.of(count_jobs_by_skill(silver))
    union_size = F.col("source_jobs") + F.col("target_jobs") - F.col("together")
    strong_edges = build_skill_edges(silver, skill_counts, min_cooccurrences).where(
        F.col("together") / union_size >= min_jaccard
    )
    components = graphs.connected_components(strong_edges).withColumnRenamed(
        "node", "skill"
    )
    return skill_counts.frame.join(components, "skill", "left").select(
        "skill",
        F.coalesce("component", "skill").alias("stack"),
        F.coalesce("size", F.lit(1)).alias("stack_size"),
    )
