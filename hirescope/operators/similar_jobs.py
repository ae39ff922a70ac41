"""Similarity search over postings by required skills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import skills
from hirescope.scale.similarity import nearest_neighbours


def find_similar_jobs(
    silver: DataFrame, top_n: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return each job's ``top_n`` most similar other jobs, ranked by Jaccard similarity of their skills.

    A job's skill set is the union over all its rows. The result is exact, except that ties are broken arbitrarily.
    """
    job_skills = silver.select(
        F.col("job_id").alias("id"), F.explode(skills()).alias("item")
    ).where("id IS NOT NULL")
    return nearest_neighbours(job_skills, top_n, min_similarity).toDF(
        "job_id", "rank", "similar_job_id", "similarity"
    )
