"""Frequent itemset mining over the skills that postings require."""

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import skills
from hirescope.operators.skill_network import count_jobs_by_skill
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.pairs import pairs_in_row
from hirescope.session import checkpoint

# A basket contains many small itemsets, which are cheaper to recompute than to materialize, and few large ones.
_MIN_MATERIALIZED_SET_SIZE = 4

# A frequent-items sketch that tracks m items has an error of at most 3.5 / m of its total count.
_SKETCH_ERROR_FACTOR = 3.5
# Maximum sketch size. Pairs are hash-partitioned across as many sketches as the error bound requires.
_ITEMS_PER_SKETCH = 50_000
# To allow for skew, each sketch is sized for this multiple of the average number of pairs per shard.
_SHARD_HEADROOM = 2
# Per-task sketches are first merged into this many groups, so the final merge does not grow with the input.
_SKETCH_GROUPS = 64


def find_frequent_skill_sets(
    silver: DataFrame, min_jobs: int = 10, min_support: float = 0.005
) -> DataFrame:
    """Find all sets of two or more skills that occur in at least ``min_jobs`` rows and ``min_support`` of all rows.

    Uses Apriori: itemsets are extended one skill at a time, and only frequent ones are extended further. Each size
    takes one counting pass with map-side aggregation, so no single task holds all postings of a popular skill, as
    it would with the per-item trees of FP-growth.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    total_rows = silver.count()
    min_count = max(min_jobs, _min_support_count(min_support, total_rows))
    # Safe to collect: at most (mean skills per row) / min_support skills are frequent, regardless of row count.
    frequent_skills = [
        row.skill
        for row in count_jobs_by_skill(silver)
        .where(F.col("job_count") >= min_count)
        .collect()
    ]
    basket = F.sort_array(F.filter(skills(), lambda skill: skill.isin(frequent_skills)))
    baskets = checkpoint(
        silver.groupBy(basket.alias("later")).agg(F.count("*").alias("jobs"))
    )

    prefixes = _extend_skill_sets(
        baskets.withColumn("skill_set", F.lit(None).cast("string"))
    )
    levels = []
    for size in count(2):
        candidates = _extend_skill_sets(prefixes)
        counts = candidates.groupBy("skill_set").agg(F.sum("jobs").alias("job_count"))
        frequent_sets = Lookup.of(counts.where(F.col("job_count") >= min_count))
        levels.append(
            frequent_sets.frame.select(
                "skill_set", F.lit(size).alias("set_size"), "job_count"
            )
        )
        # A frequent itemset of size n + 1 has n + 1 frequent subsets of size n, so stop if there are fewer.
        if frequent_sets.row_count <= size:
            break
        prefixes = lookup_join(
            candidates, frequent_sets, ["skill_set"], "left_semi", null_safe=False
        )
        if size >= _MIN_MATERIALIZED_SET_SIZE:
            prefixes = checkpoint(prefixes)
    return reduce(DataFrame.unionByName, levels).withColumn(
        "support", F.try_divide("job_count", F.lit(total_rows))
    )


def _extend_skill_sets(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each ``skill_set`` with each of its basket's remaining skills in ``later``."""
    return prefixes.select("*", F.posexplode("later").alias("at", "skill")).select(
        F.concat_ws(",", "skill_set", "skill").alias("skill_set"),
        F.slice("later", F.col("at") + 2, F.size("later")).alias("later"),
        "jobs",
    )


def _min_support_count(support: float, total_rows: int) -> int:
    """Convert ``support`` to a row count using exact arithmetic, since 0.07 * 100 exceeds 7 in floating point."""
    return math.ceil(Fraction(str(support)) * total_rows)


def approx_frequent_pairs(
    silver: DataFrame,
    min_support: float = 0.005,
    max_error: float = 0.001,
    items_per_sketch: int = _ITEMS_PER_SKETCH,
) -> DataFrame:
    """Find skill pairs in at least ``min_support`` of all rows, using sketches that do not grow with the input.

    Counts are overestimated by at most ``max_error`` of all rows, so there are no false negatives, but pairs within
    that margin of the threshold may be false positives. The sketches are sized from the mean number of pairs per row.
    """
    if not 0 < max_error <= min_support / 2:
        raise ValueError("max_error must be positive and at most half of min_support")
    num_skills = F.size(skills()).cast("long")
    total_rows, total_pairs = silver.agg(
        F.count("*"), F.sum(num_skills * (num_skills - 1) / 2)
    ).first()
    total_capacity = (
        _SHARD_HEADROOM
        * _SKETCH_ERROR_FACTOR
        * (total_pairs or 0)
        / (max_error * max(total_rows, 1))
        + 1
    )
    num_shards = math.ceil(total_capacity / items_per_sketch)
    shard_capacity = math.ceil(total_capacity / num_shards)

    pairs = pairs_in_row(silver, skills()).select(
        F.concat_ws(",", "first", "second").alias("pair"),
        F.pmod(F.xxhash64("first", "second"), F.lit(num_shards)).alias("shard"),
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"),
    )
    sketches = pairs.groupBy("shard", "group").agg(
        F.expr(f"approx_top_k_accumulate(pair, {shard_capacity}) AS sketch")
    )
    merged = sketches.groupBy("shard").agg(
        F.expr(f"approx_top_k_combine(sketch, {shard_capacity}) AS sketch")
    )
    counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {shard_capacity}))"
    ).select(
        F.substring_index("item", ",", 1), F.substring_index("item", ",", -1), "count"
    )
    min_count = _min_support_count(min_support, total_rows)
    return counts.toDF("skill_1", "skill_2", "approx_count").where(
        F.col("approx_count") >= min_count
    )
