"""Detection of substitute skills, and profile matching that gives partial credit for them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.models.associations import SkillRules
from hirescope.operators.skill_fit import explode_skills_with_row_id
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.ranking import top_n_per_group

# A pair's co-occurrence count must be this many standard errors below the expected count, to rule out noise.
_CONFIDENCE_Z_SCORE = 3.0


def find_substitutes(
    postings: DataFrame,
    top_n: int = 5,
    min_similarity: float = 0.6,
    max_cooccurrence_ratio: float = 0.5,
) -> DataFrame:
    """Return up to ``top_n`` substitutes per skill: skills that appear in similar contexts but rarely with it.

    ``context_similarity`` is the cosine similarity of the two skills' gain vectors over all other skills. Two skills
    associated with a third should co-occur in its postings at least by chance; ``expected_together`` is the maximum
    of that expected count over all such third skills. Skills in the same stack meet or exceed it, whereas for
    substitutes ``together`` is at most ``max_cooccurrence_ratio`` of it. ``score`` is the similarity times
    ``1 - together / expected_together``. The result is empty if there are no substitutes.
    """
    model = SkillRules.fit(postings)
    gains = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("candidate", "gain")))
    )
    context_vectors = model.rules.frame.groupBy("skill").agg(gains.alias("gains"))
    context_vectors = Lookup.of(
        context_vectors.withColumn(
            "square", _dot_product(F.col("gains"), F.col("gains"))
        )
    )

    # Each skill has a bounded number of rules, so the self-join that pairs its candidates stays small.
    sources, targets = (
        model.rules.select("skill", "candidate", "together", "jobs").renamed(
            candidate=side, together=f"with_{side}"
        )
        for side in ("source", "target")
    )
    rule_pairs = lookup_join(sources.frame.drop("jobs"), targets, ["skill"]).where(
        "source <> target"
    )
    max_expected = F.max(
        F.col("with_source") / F.col("jobs") * F.col("with_target")
    ).alias("expected_together")
    pairs = rule_pairs.groupBy("source", "target").agg(max_expected)
    pairs = pairs.join(
        model.links.select("source", "target", "together"), ["source", "target"], "left"
    ).fillna(0)
    observed = F.col("together")
    expected = F.col("expected_together")
    is_significant = expected - observed >= _CONFIDENCE_Z_SCORE * F.sqrt(expected)
    pairs = pairs.where(
        (observed <= max_cooccurrence_ratio * expected) & is_significant
    )
    for side in ("source", "target"):
        pairs = lookup_join(
            pairs,
            context_vectors.renamed(
                skill=side, gains=f"{side}_gains", square=f"{side}_square"
            ),
            [side],
        )

    def norm_excluding(side: str, other_side: str) -> Column:
        excluded_gain = F.coalesce(
            F.col(f"{side}_gains")[F.col(other_side)], F.lit(0.0)
        )
        return F.sqrt(F.col(f"{side}_square") - excluded_gain * excluded_gain)

    norm_product = norm_excluding("source", "target") * norm_excluding(
        "target", "source"
    )
    similarity = F.try_divide(
        _dot_product(F.col("source_gains"), F.col("target_gains")), norm_product
    )
    scored = pairs.withColumn("context_similarity", similarity).where(
        F.col("context_similarity") >= min_similarity
    )
    scored = scored.withColumn(
        "score", F.col("context_similarity") * (1 - observed / expected)
    )
    top_substitutes = top_n_per_group(
        scored, ["source"], [F.desc("score"), "target"], top_n
    )
    metric_columns = "score", "context_similarity", "together", "expected_together"
    return top_substitutes.select(
        F.col("source").alias("skill"),
        "rank",
        F.col("target").alias("substitute"),
        *metric_columns,
    )


def _dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two sparse vectors, each a map from skill to value."""
    products = F.transform_values(
        left, lambda skill, value: value * F.coalesce(right[skill], F.lit(0.0))
    )
    return F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)


def compute_coverage_with_substitutes(
    silver: DataFrame, substitutes: DataFrame, profile: Sequence[str] = defaults.PROFILE
) -> DataFrame:
    """Return each row's skill coverage by ``profile``, with and without credit for substitutes.

    A missing skill is credited with the score of its best substitute in the profile.
    """
    known_substitutes = substitutes.where(
        F.col("substitute").isin(list(profile)) & ~F.col("skill").isin(list(profile))
    )
    credits = known_substitutes.groupBy("skill").agg(F.max("score").alias("credit"))

    job_skills = lookup_join(
        explode_skills_with_row_id(silver), credits, ["skill"], "left"
    )
    in_profile = F.coalesce(
        F.col("skill").isin(list(profile)).cast("double"), F.lit(0.0)
    )
    coverage = job_skills.groupBy("row", "job_id").agg(
        F.count("credit").cast("int").alias("substituted_skills"),
        F.avg(in_profile).alias("coverage"),
        F.avg(F.coalesce("credit", in_profile)).alias("credited_coverage"),
    )
    return coverage.drop("row")
