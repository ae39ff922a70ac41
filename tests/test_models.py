"""Tests for the models and searches on synthetic job markets with known structure."""

import random
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.models import associations, forecast, salary, segments, seniority
from hirescope.models.substitutes import (
    compute_coverage_with_substitutes,
    find_substitutes,
)
from hirescope.operators import profiles, skill_fit, skill_sets
from hirescope.plans.scoring import publish_predictions
from tests import brute_force
from tests.comparing import (
    assert_same_rows,
    to_dicts,
    count_shuffled_rows,
    to_sorted_tuples,
)
from tests.conftest import LARGE_DATA_SETTINGS, create_session
from tests.rows import at, frame, silver

EARLY = at("2026-02-28T23:59:59")
LATE = at("2026-03-01")

# aws and gcp co-occur with the same tools, but never with each other.
MARKET_TECHNOLOGIES = (
    ["docker,terraform,aws"] * 40
    + ["docker,terraform,gcp"] * 30
    + ["excel,vba,access"] * 100
    + [""] * 130
)


def make_salaried_job(job_id: str, date_posted, amount: float | None, **fields) -> dict:
    return {
        "job_id": job_id,
        "date_posted": date_posted,
        "min_salary_usd": amount,
        "max_salary_usd": amount,
        **fields,
    }


def test_salary_model_trains_before_cutoff_and_is_robust_to_hourly_rates(spark, lake):
    train_rows = [make_salaried_job("t", EARLY, 150e3, country="High")] * 200 + [
        make_salaried_job("t", EARLY, 50e3, country="Low")
    ] * 200
    hourly_rows = [make_salaried_job("t", EARLY, 70.0, country="High")] * 20
    test_rows = [make_salaried_job("later", LATE, 300e3, country="Low")] * 100
    unlabeled_rows = [
        make_salaried_job("silent", None, None, country="HIGH "),
        make_salaried_job("unseen", None, None),
    ]
    postings_df = silver(spark, train_rows + hourly_rows + test_rows + unlabeled_rows)

    published_df = publish_predictions(
        lake, "pay", salary.estimate_salaries(postings_df), salary.error_report
    )
    estimates = {
        row["job_id"]: row["estimated_salary"] for row in to_dicts(published_df)
    }
    assert estimates["silent"] == pytest.approx(150e3, rel=0.1) and estimates[
        "later"
    ] == pytest.approx(50e3, rel=0.1)
    assert 50e3 < estimates["unseen"] < 150e3
    assert lake.report("pay").read().first()["test_rows"] == 100


@pytest.mark.parametrize("copies, estimate", [(0, 1234.0), (1, 80e3), (50, 80e3)])
def test_salary_model_handles_little_or_no_training_data(spark, copies, estimate):
    postings_df = silver(
        spark,
        [make_salaried_job("t", EARLY, 80e3)] * copies
        + [make_salaried_job("later", LATE, 5e3)],
    )
    estimates_df = salary.estimate_salaries(postings_df, fallback=1234)
    assert_same_rows(
        estimates_df.select("estimated_salary"), [(estimate,)] * (copies + 1)
    )


def test_salary_model_uses_every_informative_feature(spark):
    rows = [
        make_salaried_job(
            "t", EARLY, (40e3, 160e3)[n % 2] + n, technologies=f"s{n % 1200}"
        )
        for n in range(12_000)
    ]
    estimates_df = salary.estimate_salaries(silver(spark, rows).coalesce(2))
    assert estimates_df.where("(salary > 100e3) <> (estimated_salary > 80e3)").isEmpty()


def test_seniority_model_learns_every_label(spark):
    rows = [
        {"date_posted": EARLY, "seniority": f"level{n}", "job_title": f"word{n}"}
        for n in range(120)
    ] * 2
    assert (
        seniority.predict_seniority(silver(spark, rows))
        .where("label <> predicted_label")
        .isEmpty()
    )


def test_seniority_model_does_not_truncate_long_descriptions(spark):
    descriptions = {"senior": "you mentor others", " JUNIOR": "you learn from others"}
    train_rows = [
        {"date_posted": EARLY, "seniority": label, "description": text}
        for label, text in descriptions.items()
    ] * 5
    mislabeled_rows = [
        {
            "job_id": "later",
            "date_posted": LATE,
            "seniority": "intern",
            "description": "mentor",
        }
    ] * 50
    long_row = {
        "job_id": "long",
        "seniority": " ",
        "description": "you " * 20_000 + "mentor",
    }
    predictions_df = seniority.predict_seniority(
        silver(spark, [*train_rows, *mislabeled_rows, long_row])
    ).where("job_id IS NOT NULL")
    expected = [
        ("later", "test", "intern", "senior"),
        ("long", "unlabeled", None, "senior"),
    ]
    assert_same_rows(predictions_df.drop("baseline_label").distinct(), expected)


@pytest.mark.parametrize("posted, label", [(LATE, None), (EARLY, "lead")])
def test_seniority_model_handles_zero_or_one_training_label(spark, posted, label):
    predictions_df = seniority.predict_seniority(
        silver(spark, [{"date_posted": posted, "seniority": "lead"}])
    )
    assert_same_rows(predictions_df.select("predicted_label"), [(label,)])


def test_segments_match_technology_stacks(spark):
    report_df = segments.segment_report(
        segments.cluster_postings(silver(spark, MARKET_TECHNOLOGIES), segments=2),
        length=2,
    )
    assert_same_rows(
        report_df.drop("segment"),
        [(70, ["docker", "terraform"]), (100, ["access", "excel"])],
    )
    assert (
        segments.cluster_postings(silver(spark, MARKET_TECHNOLOGIES))
        .select("segment")
        .distinct()
        .count()
        == 3
    )


def test_clustering_keeps_one_dimension_per_skill_for_long_skill_lists(spark):
    skill_lists = [",".join(f"{prefix}{n}" for n in range(20_000)) for prefix in "ab"]
    assert (
        segments.cluster_postings(silver(spark, skill_lists))
        .select("segment")
        .distinct()
        .count()
        == 2
    )


def test_forecast_extrapolates_linear_trend_and_ignores_data_after_cutoff(spark):
    months = [
        at(f"{2025 + month // 12}-{month % 12 + 1:02}-15") for month in range(2, 15)
    ]
    posting_dates = [
        month
        for month, job_count in zip(months, [*range(1, 13), 99])
        for _ in range(job_count)
    ]
    rows = [{"technologies": "rust", "date_posted": month} for month in posting_dates]
    expected = [
        ("rust", date(2026, 3 + n, 1), 6.5, actual, 13.0 + n)
        for n, actual in enumerate([99, 0, 0])
    ]
    assert_same_rows(forecast.forecast_demand(silver(spark, rows)), expected)


def test_recommendations_match_profile_and_fall_back_to_popularity(spark):
    profiles_df = frame(
        spark,
        schemas.SKILL_PROFILE,
        [(1, [" gcp ", "docker", None]), (2, None), (3, ["abacus"])],
    )
    recommendations_df = associations.recommend_skills(
        profiles_df, silver(spark, MARKET_TECHNOLOGIES), length=1
    )
    assert_same_rows(
        recommendations_df.select("profile_id", "skill"),
        [(1, "terraform"), (2, "access"), (3, "access")],
    )


def test_skill_completion_suggests_only_skills_seen_in_training(spark):
    train_rows = [
        {"technologies": technologies, "date_posted": EARLY}
        for technologies in ("a,b,c", "c,d")
    ]
    predictions_df = associations.predict_held_out_skills(
        silver(spark, [*train_rows, "a,b,new", "x,y,c", "too,few"])
    )
    expected = [("new", ["c", "d"], False), ("c", ["c", "a", "b", "d"], True)]
    assert_same_rows(
        predictions_df.select("hidden_skill", "suggestions", "hit"), expected
    )
    assert_same_rows(
        associations.predict_held_out_skills(silver(spark, ["a,b,c"])).select(
            "suggestions", "hit"
        ),
        [([], False)],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "-1"], ids=["broadcast rules", "shuffled rules"]
)
def test_rows_matching_many_rules_are_spread_across_more_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(associations, "_GAINS_PER_TASK", 9000, raising=False)
    session = create_session(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.hirescope.broadcastBytes": broadcast_bytes},
    )
    *known_skills, missing_skill = all_skills = [f"s{n}" for n in range(16)]
    rules = associations.SkillRules.fit(
        silver(session, [",".join(all_skills)] * 30 + ["other"] * 70)
    )
    total_rows = 200 * spark.sparkContext.defaultParallelism
    suggestions_df = rules.suggest(
        session.range(total_rows, numPartitions=1).withColumn(
            "known", F.lit(known_skills)
        ),
        "id",
        1,
    )
    partition_counts = (
        suggestions_df.groupBy(F.spark_partition_id(), "suggested.skill")
        .count()
        .collect()
    )
    assert (
        sum(
            row_count
            for _, suggested, row_count in partition_counts
            if suggested == [missing_skill]
        )
        == total_rows
    )
    # Each row produces 15 x 15 rule gains, so each task should get about 40 rows.
    assert max(row_count for *_, row_count in partition_counts) < 80


def test_substitutes_include_competing_skills_and_exclude_complementary_skills(spark):
    substitutes_df = find_substitutes(silver(spark, MARKET_TECHNOLOGIES))
    assert_same_rows(
        substitutes_df.select("skill", "substitute", "score"),
        [("aws", "gcp", 1.0), ("gcp", "aws", 1.0)],
    )

    coverage_df = compute_coverage_with_substitutes(
        silver(spark, ["gcp,docker", "aws,excel", ""]), substitutes_df, ["aws"]
    )
    assert_same_rows(
        coverage_df,
        [("j000", 1, 0.0, 0.5), ("j001", 0, 0.5, 0.5), ("j002", 0, 0.0, 0.0)],
    )


def test_substitutes_are_distinguished_from_complements_in_noisy_stacks(spark):
    rng, rows = random.Random(6), []
    for stack in "abcd" * 700:
        complements = [f"{stack}-mate{n}" for n in range(5) if rng.random() < 0.4]
        competitor = [f"{stack}-rival{rng.randrange(3)}"] * (rng.random() < 0.7)
        rows.append(
            ",".join(complements + competitor + ["everywhere"] * (rng.random() < 0.5))
        )
    substitutes_df = find_substitutes(silver(spark, rows).coalesce(2))
    expected_pairs = [
        pair
        for stack in "abcd"
        for pair in permutations([f"{stack}-rival{n}" for n in range(3)], 2)
    ]
    assert_same_rows(substitutes_df.select("skill", "substitute"), expected_pairs)

    postings_df = silver(spark, ["a-rival1", "a-mate1", "b-rival1"])
    coverage_df = compute_coverage_with_substitutes(
        postings_df, substitutes_df, ["a-rival0", "a-mate0"]
    )
    assert_same_rows(
        coverage_df.select("job_id", "substituted_skills"),
        [("j000", 1), ("j001", 0), ("j002", 0)],
    )


def test_learning_path_continues_past_steps_that_unlock_no_jobs(spark):
    path_df = skill_fit.build_learning_path(
        silver(spark, ["known", "known,z", "b,a,c", "a,b,c", ""]), ["known"]
    )
    assert_same_rows(
        path_df, [(1, "z", 1, 2), (2, "a", 0, 2), (3, "b", 0, 2), (4, "c", 2, 4)]
    )


def test_duplicate_job_is_ranked_by_its_best_matching_row(spark):
    jobs = [("x", "a,z"), ("x", "a"), ("y", "a,b"), ("w", "b,z")]
    rows = [
        {"job_id": job_id, "technologies": technologies}
        for job_id, technologies in jobs
    ]
    profiles_df = frame(
        spark, schemas.SKILL_PROFILE, [(1, ["a", "b"]), (2, ["z"]), (3, [])]
    )
    expected = [
        (1, 1, "y", 2, 1.0),
        (1, 2, "x", 1, 1.0),
        (2, 1, "w", 1, 0.5),
        (2, 2, "x", 1, 0.5),
    ]
    assert_same_rows(
        profiles.rank_top_jobs(profiles_df, silver(spark, rows), length=2), expected
    )


@pytest.mark.parametrize("ranked_skills", [1, 100])
def test_profile_matching_handles_edge_cases_regardless_of_ranked_skill_limit(
    spark, monkeypatch, ranked_skills
):
    monkeypatch.setattr(profiles, "_MOST_RANKED_SKILLS", ranked_skills, raising=False)
    jobs = [
        ("x", "a, b,a"),
        ("x", "a, b,a"),
        ("x", "c"),
        (None, "a"),
        ("", "b,z"),
        ("y", ""),
        ("w", None),
        ("v", "A"),
    ]
    postings_df = silver(
        spark,
        [
            {"job_id": job_id, "technologies": technologies}
            for job_id, technologies in jobs
        ],
    )
    profiles_df = frame(
        spark,
        schemas.SKILL_PROFILE,
        [(1, ["a", " b ", "c", None]), (2, ["b", "b", ""]), (3, None)],
    )
    expected = [
        (1, 1, "x", 2, 1.0),
        (1, 2, "", 1, 0.5),
        (2, 1, "", 1, 0.5),
        (2, 2, "x", 1, 0.5),
    ]
    assert_same_rows(
        profiles.rank_top_jobs(profiles_df, postings_df, length=2), expected
    )
    assert_same_rows(
        profiles.rank_top_jobs(profiles_df, postings_df, length=1), expected[::2]
    )
    assert_same_rows(
        profiles.rank_next_skills(
            profiles_df.where("profile_id = 2"), postings_df, length=1
        ),
        [(2, 1, "a", 3, 3)],
    )


def test_skills_are_sorted_by_ascending_profile_frequency(spark):
    profiles_df = frame(
        spark,
        schemas.SKILL_PROFILE,
        enumerate([["a", "b", "c"], ["a", "b"], ["a"], ["a"]]),
    )
    skills_df = frame(spark, "skills array<string>", [(["a", "b", "c", "unknown"],)])
    sorted_df = skills_df.select(
        profiles._sort_skills_by_rarity(profiles.build_profile_index(profiles_df))
    )
    assert_same_rows(sorted_df, [(["unknown", "c", "b", "a"],)])


def test_shuffle_size_for_many_profiles_does_not_grow_with_job_count(spark):
    profiles_df = spark.range(10_000).selectExpr(
        "id AS profile_id", "array('common') AS skills"
    )
    top_jobs_df = profiles.rank_top_jobs(
        profiles_df, silver(spark, [f"common,own{n}" for n in range(200)]), length=2
    )
    counts_by_job = (
        top_jobs_df.toArrow().group_by("job_id").aggregate([([], "count_all")])
    )
    assert_same_rows(counts_by_job, [("j000", 10_000), ("j001", 10_000)])
    assert 20_000 <= count_shuffled_rows(top_jobs_df) <= 200_000


@pytest.mark.parametrize("items_per_sketch", [50_000, 200])
def test_frequent_pairs_stay_within_error_bounds_when_sketches_overflow(
    spark, items_per_sketch
):
    rng = random.Random(3)
    baskets = [
        {f"s{int(rng.paretovariate(0.25))}" for _ in range(5)} for _ in range(2850)
    ]
    baskets += [{"arrives", "late"}] * 150
    exact_counts = brute_force.count_pairs(baskets)
    pairs_df = skill_sets.approx_frequent_pairs(
        silver(spark, map(",".join, baskets)), 0.05, 0.025, items_per_sketch
    )
    estimates = {
        (first, second): count for first, second, count in to_sorted_tuples(pairs_df)
    }

    assert estimates.keys() >= {
        pair for pair, count in exact_counts.items() if count >= 150
    }
    errors = [estimate - exact_counts[pair] for pair, estimate in estimates.items()]
    assert 0 <= min(errors) and 0 < max(errors) <= 75
