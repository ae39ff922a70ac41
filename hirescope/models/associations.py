"""Association rules between skills, used to predict missing skills and recommend skills for profiles."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.skills import listed_skills, skills
from hirescope.models.features import posted_before
from hirescope.operators.skill_network import count_jobs_by_skill, build_skill_edges
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.totals import row_count
from hirescope.session import checkpoint, choose_partition_count

# Pair counts are discounted by this many standard errors, so a few chance co-occurrences do not produce a rule.
_CAUTION = 1.5
# Target number of gains to aggregate per task, since a task holds all its rows' candidate scores in memory.
_GAINS_PER_TASK = 500_000


@dataclass(frozen=True)
class SkillRules:
    """Skill frequencies, and association rules giving how much one skill raises the probability of another.

    ``shares`` has ``(skill, job_count, share)``, ``links`` has every ``build_skill_edges`` pair, and ``rules`` has
    ``(skill, candidate, share, gain, together, jobs)``, where ``share`` is the candidate's and ``jobs`` the skill's.
    A skill's gains sum to at most the mean skill count of its postings, so the minimum gain bounds its rule count.
    """

    shares: DataFrame
    links: DataFrame
    rules: Lookup

    @classmethod
    def fit(cls, silver: DataFrame, min_gain: float = 0.02) -> "SkillRules":
        skill_counts = Lookup.of(count_jobs_by_skill(silver))
        total_jobs = row_count(silver)
        edges = build_skill_edges(silver, skill_counts, 1)
        share = F.col("target_jobs") / total_jobs
        gain = (F.col("together") - _CAUTION * F.sqrt("together")) / F.col(
            "source_jobs"
        ) - share
        rules = edges.select(
            F.col("source").alias("skill"),
            F.col("target").alias("candidate"),
            share.alias("share"),
            gain.alias("gain"),
            "together",
            F.col("source_jobs").alias("jobs"),
        )
        shares = skill_counts.frame.withColumn("share", F.col("job_count") / total_jobs)
        return cls(shares, edges, Lookup.of(rules.where(F.col("gain") >= min_gain)))

    def suggest(self, df: DataFrame, key: str, length: int) -> DataFrame:
        """Add the top ``length`` new skills to each row of ``df``, which needs a unique ``key`` and ``known`` skills.

        A skill's score is its share plus the gains from all known skills. ``suggested`` lists the top skills as
        ``(negated_score, skill)``; ``popular`` is a baseline of the most frequent unknown skills in the same format.
        """
        scores = (
            self._gains(df, key)
            .groupBy(key, "candidate")
            .agg((F.max("share") + F.sum("gain")).alias("score"))
        )
        entry = F.when(
            F.col("candidate").isNotNull(), _ranking_key("score", "candidate")
        )
        rule_suggestions = scores.groupBy(key).agg(
            F.slice(F.sort_array(F.collect_list(entry)), 1, length).alias("by_rule")
        )

        # Without a matching rule a skill's score is its share, so only the most frequent unknown ones can rank.
        max_known_skills = df.agg(F.max(F.size("known"))).first()[0] or 0
        top_skills = self.shares.orderBy(F.desc("job_count"), "skill").limit(
            length + max_known_skills
        )
        top_skills_array = top_skills.agg(
            F.sort_array(F.collect_list(_ranking_key("share", "skill")))
        ).scalar()
        popular = F.slice(
            F.filter("head", lambda item: ~F.array_contains("known", item["skill"])),
            1,
            length,
        )
        fallback_suggestions = F.filter(
            "popular", lambda item: ~F.array_contains("by_rule.skill", item["skill"])
        )
        return (
            df.join(rule_suggestions, key)
            .withColumn("head", top_skills_array)
            .withColumn("popular", popular)
            .withColumn(
                "suggested",
                F.slice(
                    F.sort_array(F.concat("by_rule", fallback_suggestions)), 1, length
                ),
            )
            .drop("head", "by_rule")
        )

    def _gains(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``(key, candidate, share, gain)`` for each rule of each known skill, partitioned by ``key``.

        The candidate is null if it is already known or no rule applies.
        """
        skill = F.explode_outer("known").alias("skill")
        candidate = F.when(
            ~F.array_contains("known", F.col("candidate")), F.col("candidate")
        ).alias("candidate")

        def apply_rules(input_df: DataFrame) -> DataFrame:
            matched = lookup_join(
                input_df.select(key, "known", skill), self.rules, ["skill"], "left"
            )
            return matched.select(key, candidate, "share", "gain")

        # Count the join's output rows first, because Spark would size partitions by the much smaller input.
        rule_match_counts = lookup_join(
            df.select(skill).groupBy("skill").count(), self.rules, ["skill"], "left"
        )
        num_gains = rule_match_counts.agg(F.sum("count")).first()[0] or 0
        num_partitions = max(
            choose_partition_count(df), math.ceil(num_gains / _GAINS_PER_TASK)
        )
        if self.rules.fits_broadcast:
            # A broadcast join preserves partitioning, so repartition first to avoid shuffling each row's candidates.
            return apply_rules(df.repartition(num_partitions, key))
        return apply_rules(df).repartition(num_partitions, key)


def _ranking_key(score: str, skill: str) -> Column:
    """Return a struct that sorts by score descending, then by skill."""
    return F.struct((-F.col(score)).alias("negated_score"), F.col(skill).alias("skill"))


def recommend_skills(
    profiles: DataFrame, silver: DataFrame, length: int = 10
) -> DataFrame:
    """Recommend ``length`` new skills per profile, falling back to the most frequent skills if no rule applies."""
    known_skills = profiles.select("profile_id", listed_skills("skills").alias("known"))
    suggestions = (
        SkillRules.fit(silver)
        .suggest(known_skills, "profile_id", length)
        .select("profile_id", F.posexplode("suggested"))
    )
    return suggestions.select(
        "profile_id",
        (F.col("pos") + 1).alias("rank"),
        "col.skill",
        (-F.col("col.negated_score")).alias("score"),
    )


def predict_held_out_skills(
    silver: DataFrame, cutoff: date = defaults.TRAINING_CUTOFF, length: int = 10
) -> DataFrame:
    """Train on rows posted before ``cutoff``, then predict the last skill of each other row with at least three."""
    required_skills = F.col("asked")
    held_out = (
        silver.where(~posted_before(cutoff))
        .select("job_id", skills().alias("asked"))
        .where(F.size(required_skills) >= 3)
    )
    # Job ids may not be unique, so assign a surrogate row id and checkpoint to keep it stable.
    test_df = checkpoint(
        held_out.select(
            F.monotonically_increasing_id().alias("row"),
            "job_id",
            F.element_at(required_skills, -1).alias("hidden_skill"),
            F.slice(required_skills, 1, F.size(required_skills) - 1).alias("known"),
        )
    )
    predictions = SkillRules.fit(silver.where(posted_before(cutoff))).suggest(
        test_df, "row", length
    )
    return predictions.select(
        "job_id",
        "hidden_skill",
        F.col("suggested.skill").alias("suggestions"),
        F.array_contains("suggested.skill", F.col("hidden_skill")).alias("hit"),
        F.array_contains("popular.skill", F.col("hidden_skill")).alias("baseline_hit"),
    )


def hit_report(completions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline hit rates on the held-out skills."""
    return completions.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.col("hit").cast("int")).alias("model_hit_rate"),
        F.avg(F.col("baseline_hit").cast("int")).alias("baseline_hit_rate"),
    )
