"""Match skill profiles to postings at scale.

An inverted index from skill to profile ensures a posting is joined only to profiles that share a skill with it.
Prefix filtering prunes further: a profile missing at most m of a posting's skills must have one of any m + 1 of
them, so only that many are looked up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import listed_skills, skills, literal_string_array
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.ranking import newest_per_key, top_n_per_group
from hirescope.session import checkpoint

# Any skill ranked beyond this limit makes up less than 0.01% of the index and is treated as rare.
# The limit affects only which skills are looked up, never the result.
_MOST_RANKED_SKILLS = 10_000


def build_profile_index(profiles: DataFrame) -> Lookup:
    """Build an inverted index of ``(profile_id, known, skill)`` rows; ``known`` is the profile's full skill list."""
    profile_skills = profiles.select(
        "profile_id", listed_skills("skills").alias("known")
    )
    return Lookup.of(profile_skills.withColumn("skill", F.explode("known")))


def overlaps(postings: DataFrame, index: Lookup, probe_skills: Column) -> DataFrame:
    """Join each posting once to every profile that has any of its ``probe_skills``, adding ``profile_id`` and ``known``."""
    exploded = postings.withColumn("_probes", probe_skills).withColumn(
        "skill", F.explode_outer("_probes")
    )
    # A pair matches once per shared probe skill. Keeping only the first match deduplicates without a shuffle or state.
    matches = lookup_join(exploded, index, ["skill"])
    return matches.where(
        F.get(F.array_intersect("_probes", "known"), 0) == F.col("skill")
    ).drop("_probes", "skill")


def find_matching_profiles(
    postings: DataFrame, index: Lookup, min_skills: int = 3, min_percent: float = 60
) -> DataFrame:
    """Find the profiles that have at least ``min_skills`` and ``min_percent`` of each posting's ``skills``.

    ``postings`` may be a streaming DataFrame.
    """
    if min_skills < 1:
        raise ValueError("min_skills must be at least 1")
    skill_count = F.size("skills")
    min_matches = F.greatest(
        F.ceil(skill_count * min_percent / 100).cast("int"), F.lit(min_skills)
    )
    candidates = overlaps(
        postings,
        index,
        F.slice("skills", 1, F.greatest(skill_count - min_matches + 1, F.lit(0))),
    )
    scored = candidates.withColumn(
        "match_count", F.size(F.array_intersect("skills", "known"))
    ).drop("known")
    return scored.where(F.col("match_count") >= min_matches)


def rank_top_jobs(
    profiles: DataFrame, silver: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top ``length`` jobs per profile, ranked by skill coverage, then match count, then job id.

    Fully covered jobs rank first and need only one lookup each, so they are matched first. Only profiles with fewer
    than ``length`` full matches are then compared with every job they share a skill with.
    """
    jobs = (
        silver.where(F.col("job_id").isNotNull())
        .select("job_id", F.sort_array(skills()).alias("skills"))
        .distinct()
    )
    # Jobs with identical skills tie for every profile, so only their smallest ids can appear in the result.
    candidate_jobs = _assign_lanes(
        checkpoint(top_n_per_group(jobs, ["skills"], ["job_id"], length))
    )
    job_ids = F.sort_array(F.collect_list("job_id")).alias("job_ids")
    skill_sets = checkpoint(candidate_jobs.groupBy("skills", "lane").agg(job_ids))
    index = build_profile_index(profiles)

    full_matches = checkpoint(
        _rank_matched_jobs(_match_skill_sets(0, skill_sets, index), length)
    )
    completed_profiles = full_matches.where(F.col("rank") == length).select(
        "profile_id"
    )
    remaining_index = Lookup.of(
        index.frame.join(completed_profiles, "profile_id", "left_anti")
    )
    fallback_matches = _rank_matched_jobs(
        overlaps(skill_sets, remaining_index, F.col("skills")), length
    )
    return full_matches.join(completed_profiles, "profile_id", "left_semi").unionByName(
        fallback_matches
    )


def rank_next_skills(
    profiles: DataFrame, silver: DataFrame, length: int = 5
) -> DataFrame:
    """Return each profile's top ``length`` skills to learn, ranked by postings where that is the only missing skill."""
    skill_sets = checkpoint(
        silver.groupBy(F.sort_array(skills()).alias("skills")).agg(
            F.count("*").alias("jobs")
        )
    )
    index = build_profile_index(profiles)
    single_skill_jobs = F.when(F.size("skills") == 1, F.col("jobs")).otherwise(0)
    by_skill = skill_sets.withColumn("skill", F.explode("skills")).groupBy("skill")
    demand = Lookup.of(
        by_skill.agg(
            F.sum("jobs").alias("job_count"), F.sum(single_skill_jobs).alias("alone")
        )
    )

    near_matches = _match_skill_sets(1, skill_sets, index).select(
        "profile_id", F.explode("lacking").alias("skill"), "jobs"
    )
    candidates = near_matches.unionByName(
        _rank_single_skill_gaps(profiles, demand.frame, length).withColumn(
            "jobs", F.lit(0)
        )
    )
    gap_counts = candidates.groupBy("profile_id", "skill").agg(
        F.sum("jobs").alias("jobs")
    )
    scored = lookup_join(gap_counts, demand, ["skill"]).withColumn(
        "unlocked_jobs", F.col("jobs") + F.col("alone")
    )
    ranked = top_n_per_group(
        scored, ["profile_id"], [F.desc("unlocked_jobs"), "skill"], length
    )
    return ranked.select("profile_id", "rank", "skill", "unlocked_jobs", "job_count")


def _rank_single_skill_gaps(
    profiles: DataFrame, demand: DataFrame, length: int
) -> DataFrame:
    """Return, for each profile, the ``length`` missing skills that are most often a posting's only skill.

    A single-skill posting counts for every profile missing that skill, so all profiles share one global ranking.
    """
    profile_skills = profiles.select(
        "profile_id", listed_skills("skills").alias("known")
    )
    max_profile_size = profile_skills.agg(F.max(F.size("known"))).first()[0] or 0
    top_demand = (
        demand.where("alone > 0")
        .orderBy(F.desc("alone"), "skill")
        .limit(length + max_profile_size)
    )
    top_skills = top_demand.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("alone"), "skill")))["skill"]
    ).scalar()
    gaps = profile_skills.withColumn(
        "leading", F.slice(F.array_except(top_skills, "known"), 1, length)
    )
    return gaps.select("profile_id", F.explode("leading").alias("skill"))


def _match_skill_sets(
    max_missing: int, skill_sets: DataFrame, index: Lookup
) -> DataFrame:
    """Join each distinct skill set to the overlapping profiles that are ``lacking`` at most ``max_missing`` skills."""
    # Probing with the skills that the fewest profiles have finds the same pairs from far fewer candidates.
    rarest_skills = F.slice(_sort_skills_by_rarity(index), 1, max_missing + 1)
    candidates = overlaps(skill_sets, index, rarest_skills).withColumn(
        "lacking", F.array_except("skills", "known")
    )
    return candidates.where(F.size("lacking") <= max_missing)


def _sort_skills_by_rarity(index: Lookup) -> Column:
    """Sort a row's ``skills`` rarest first, by profile count bucketed into powers of two.

    The sort happens within the row. Joining skills to their counts would make each task regroup all its rows' skills.
    """
    profile_counts = index.frame.groupBy("skill").agg(F.count("*").alias("holders"))
    common_skills = profile_counts.orderBy(F.desc("holders"), "skill").limit(
        _MOST_RANKED_SKILLS
    )
    tiers = (
        common_skills.groupBy(F.floor(F.log2("holders")))
        .agg(F.collect_list("skill"))
        .collect()
    )

    def with_tier(skill: Column) -> Column:
        tier_cases = (
            F.when(skill.isin(tier_skills), tier)
            for tier, tier_skills in sorted(tiers, reverse=True)
        )
        return F.struct(
            F.coalesce(*tier_cases, F.lit(-1)).alias("tier"), skill.alias("skill")
        )

    # Make the result non-nullable; otherwise Spark evaluates it twice, once just for the null check.
    return F.coalesce(
        F.sort_array(F.transform("skills", with_tier))["skill"],
        literal_string_array([]),
    )


def _assign_lanes(jobs: DataFrame) -> DataFrame:
    """Add a ``lane`` bucket to distinct ``(job_id, skills)`` rows so job ids are unique per lane. Most get lane 0."""
    skill_bounds = jobs.groupBy("job_id").agg(
        F.min("skills").alias("least"), F.max("skills").alias("greatest")
    )
    jobs_with_bounds = lookup_join(
        jobs,
        skill_bounds.where("least <> greatest"),
        ["job_id"],
        "left",
        null_safe=False,
    )
    lane = F.expr(
        "CASE WHEN skills = greatest THEN 1 WHEN skills <> least THEN xxhash64(skills) ELSE 0 END"
    )
    return jobs_with_bounds.select("job_id", "skills", lane.alias("lane"))


def _rank_matched_jobs(pairs: DataFrame, length: int) -> DataFrame:
    """Rank each profile's jobs from (profile, skill set) pairs. A job with several skill sets uses its best score.

    Skill sets within a lane have disjoint job ids, so only a profile's top ``length`` sets per lane can contribute
    to the result. The rest are pruned within each task, before any shuffle.
    """
    match_count = F.size(F.array_intersect("skills", "known")).alias("match_count")
    scored = pairs.select(
        "profile_id", "lane", "job_ids", match_count, F.size("skills").alias("asked")
    )
    scored = scored.withColumn("coverage", F.col("match_count") / F.col("asked"))
    score_order = [F.desc("coverage"), F.desc("match_count")]
    top_skill_sets = top_n_per_group(
        scored, ["profile_id", "lane"], [*score_order, "job_ids"], length
    )
    jobs = top_skill_sets.select(
        "profile_id", F.explode("job_ids").alias("job_id"), "match_count", "coverage"
    )
    best_per_job = newest_per_key(
        jobs, ["profile_id", "job_id"], ["coverage", "match_count"]
    )
    ranked = top_n_per_group(
        best_per_job, ["profile_id"], [*score_order, "job_id"], length
    )
    return ranked.select("profile_id", "rank", "job_id", "match_count", "coverage")
