"""Clustering of postings into market segments by their required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import skills
from hirescope.models.features import fit_term_vectorizer
from hirescope.scale.lookup import Lookup
from hirescope.scale.ranking import top_n_per_group


def cluster_postings(
    silver: DataFrame, segments: int = 12, iterations: int = 15, seed: int = 7
) -> DataFrame:
    """Return ``(job_id, skills, segment)`` for every row with skills, using k-means on binary skill vectors.

    Each skill is one dimension, and the initial centroids are randomly sampled skill sets.
    Identical skill sets are deduplicated for training, weighted by row count, and always share a segment.
    """
    postings = silver.select("job_id", F.sort_array(skills()).alias("skills")).where(
        F.size("skills") > 0
    )
    skill_sets = Lookup.of(postings.groupBy("skills").count())
    num_clusters = min(skill_sets.row_count, segments)
    if num_clusters < 2:
        return postings.withColumn("segment", F.lit(0))

    vectorizer = fit_term_vectorizer(skill_sets.frame, "skills")
    k_means = KMeans(
        k=num_clusters,
        initMode="random",
        maxIter=iterations,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
    )
    return (
        k_means.fit(vectorizer.transform(skill_sets.frame))
        .transform(vectorizer.transform(postings))
        .drop("features")
    )


def segment_report(segmented: DataFrame, length: int = 5) -> DataFrame:
    """Return each segment's row count and its ``length`` most frequent skills."""
    skill_counts = (
        segmented.select("segment", F.explode("skills").alias("skill"))
        .groupBy("segment", "skill")
        .count()
    )
    top_skills = top_n_per_group(
        skill_counts, ["segment"], [F.desc("count"), "skill"], length
    )
    skills_by_rank = F.sort_array(F.collect_list(F.struct("rank", "skill")))["skill"]
    segment_sizes = segmented.groupBy("segment").agg(F.count("*").alias("job_count"))
    return segment_sizes.join(
        top_skills.groupBy("segment").agg(skills_by_rank.alias("top_skills")), "segment"
    )
