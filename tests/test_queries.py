"""End-to-end tests of every query on the supplied, edge-case (with large-data settings) and empty datasets."""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirescope import defaults
from hirescope.queries.index import QUERIES, get_reference_sql
from hirescope.sources.inputs import input_path
from tests import brute_force
from tests.awkward_data import build_edge_case_tables, write_tables
from tests.brute_force import salary_midpoint, parse_skills
from tests.comparing import assert_same_rows, to_dicts, run_sql, to_sorted_tuples
from tests.conftest import LARGE_DATA_SETTINGS, create_session


@dataclass
class Dataset:
    name: str
    folder: str
    results: dict[str, Future]

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(input_path(self.folder, table)).to_pylist()

    @cached_property
    def silver(self) -> list[dict]:
        return [
            {**row, "skills": parse_skills(row["technologies"])}
            for row in self.rows("silver_jobs")
        ]

    @cached_property
    def baskets(self) -> list[set[str]]:
        return [set(row["skills"]) for row in self.silver]

    @property
    def is_large_enough_to_learn_from(self) -> bool:
        return self.name == "supplied"


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def data(request, spark, data_root, tiny_data, tmp_path_factory) -> Iterator[Dataset]:
    """Yield a dataset with its selected queries running concurrently, since a single query leaves most cores idle."""
    dataset_name = request.param
    if dataset_name == "supplied":
        data_dir = f"{data_root}/sf0.01"
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp(dataset_name),
            build_edge_case_tables(tiny_data) if dataset_name == "awkward" else {},
        )

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](
            create_session(
                spark, LARGE_DATA_SETTINGS if dataset_name == "awkward" else {}
            ),
            data_dir,
        ).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {
            case["name"]: pool.submit(run_query, case["name"])
            for case in cases
            if case["data"] == dataset_name
        }
        yield Dataset(dataset_name, data_dir, futures)
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(data: Dataset, name: str):
    """Validate a query against its reference SQL and its ``check_<name>`` function below. At least one must exist."""
    result, reference_sql, check = (
        data.results[name].result(),
        get_reference_sql(name),
        globals().get(f"check_{name}"),
    )
    assert reference_sql or check
    if reference_sql:
        expected = run_sql(reference_sql, data.folder)
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
    if check:
        check(result, data)


def is_training_row(row: dict) -> bool:
    return (
        row["date_posted"] is not None
        and row["date_posted"].date() < defaults.TRAINING_CUTOFF
    )


def expected_split(row: dict, target: object) -> str:
    return (
        "unlabeled" if target is None else "train" if is_training_row(row) else "test"
    )


def get_skills_by_profile(data: Dataset) -> dict[int, set[str]]:
    profiles = data.rows("skill_profiles")
    return {
        row["profile_id"]: {skill.strip(" ") for skill in row["skills"] or [] if skill}
        for row in profiles
    }


def check_skill_learning_path(result, data):
    assert_same_rows(
        result, brute_force.build_learning_path(data.baskets, set(defaults.PROFILE), 10)
    )


def check_skill_centrality(result, data):
    assert_same_rows(result, brute_force.page_rank(data.baskets))


def check_frequent_skill_sets(result, data):
    total = len(data.baskets)
    itemset_counts = brute_force.find_frequent_sets(
        data.baskets, max(10, math.ceil(total / 200))
    )
    assert_same_rows(
        result,
        [
            (",".join(s), len(s), count, count / total)
            for s, count in itemset_counts.items()
            if len(s) > 1
        ],
    )


def check_similar_jobs(result, data):
    skills_by_job = defaultdict(set)
    for row in data.silver:
        skills_by_job[row["job_id"]].update(row["skills"])
    skills_by_job.pop(None, None)
    brute_force.assert_nearest_neighbours(
        to_sorted_tuples(result), skills_by_job, 5, 0.5
    )


def check_approx_frequent_pairs(result, data):
    total = len(data.baskets)
    exact_counts = brute_force.count_pairs(data.baskets)
    estimates = {
        (first, second): count for first, second, count in to_sorted_tuples(result)
    }
    assert len(estimates) == result.num_rows
    assert estimates.keys() >= {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    }
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= 0.004 * total
            and abs(estimate - exact_counts[pair]) <= 0.001 * total
        )


def check_approx_salary_quantiles(result, data):
    salaries_by_skill = defaultdict(list)
    for row in data.silver:
        for skill in row["skills"] if salary_midpoint(row) else []:
            salaries_by_skill[skill].append(salary_midpoint(row))
    assert_same_rows(
        result.select(["skill", "job_count"]),
        [(skill, len(salaries)) for skill, salaries in salaries_by_skill.items()],
    )
    for skill, count, *estimates in to_sorted_tuples(result):
        sorted_salaries = sorted(salaries_by_skill[skill])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_salaries[min_rank - 1]
                <= estimate
                <= sorted_salaries[max_rank - 1]
            )


def check_approx_market_counts(result, data):
    rows_by_period = defaultdict(list, {("all", None): []})
    for row in data.rows("posting_feed"):
        day = row["fetched_at"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            rows_by_period[period].append(row)
    assert_same_rows(result.select(["grain", "period_start"]), list(rows_by_period))
    for grain, period_start, *estimates in to_sorted_tuples(result):
        for column, estimate in zip(("id", "company"), estimates):
            exact_count = len(
                {row[column] for row in rows_by_period[grain, period_start]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def check_stream_new_postings(result, data):
    feed_rows = [row for row in data.rows("posting_feed") if row["id"] is not None]
    assert sorted(result["id"].to_pylist()) == sorted({row["id"] for row in feed_rows})
    assert set(to_sorted_tuples(result)) <= {
        tuple(row[name] for name in result.column_names) for row in feed_rows
    }


def check_stream_profile_alerts(result, data):
    skills_by_profile = get_skills_by_profile(data)
    matches = set()
    for row in data.rows("posting_feed"):
        required_skills = set(
            parse_skills(
                ",".join(slug for slug in row["technology_slugs"] or [] if slug)
            )
        )
        for profile_id, known_skills in skills_by_profile.items():
            overlap = len(required_skills & known_skills)
            if (
                row["id"] is not None
                and overlap >= 3
                and 10 * overlap >= 6 * len(required_skills)
            ):
                matches.add((profile_id, row["id"], row["delivery_id"], overlap))
    assert_same_rows(
        result.select(["profile_id", "id"]), {match[:2] for match in matches}
    )
    assert set(to_sorted_tuples(result)) <= matches


def check_salary_estimates(result, data):
    expected = [
        (row["job_id"], expected_split(row, salary_midpoint(row)), salary_midpoint(row))
        for row in data.silver
    ]
    assert_same_rows(result.drop_columns("estimated_salary"), expected)
    rows = to_dicts(result)
    assert all(0 < row["estimated_salary"] < math.inf for row in rows)
    if data.is_large_enough_to_learn_from:
        train_median = statistics.median(
            row["salary"] for row in rows if row["split"] == "train"
        )
        test_rows = [row for row in rows if row["split"] == "test"]
        model_error = sum(
            abs(math.log(row["estimated_salary"] / row["salary"])) for row in test_rows
        )
        assert model_error <= 0.75 * sum(
            abs(math.log(train_median / row["salary"])) for row in test_rows
        )


def check_seniority_predictions(result, data):
    labels = [
        (row["seniority"] or "").strip(" ").lower() or None for row in data.silver
    ]
    expected = [
        (row["job_id"], expected_split(row, label), label)
        for row, label in zip(data.silver, labels)
    ]
    assert_same_rows(result.drop_columns("predicted_label"), expected)
    train_label_counts = Counter(
        label for _, split, label in expected if split == "train"
    )
    assert set(result["predicted_label"].to_pylist()) <= train_label_counts.keys()
    if data.is_large_enough_to_learn_from:
        test_rows = [row for row in to_dicts(result) if row["split"] == "test"]
        baseline_accuracy = statistics.mean(
            row["label"] == train_label_counts.most_common(1)[0][0] for row in test_rows
        )
        assert (
            statistics.mean(row["label"] == row["predicted_label"] for row in test_rows)
            >= baseline_accuracy + 0.2
        )


def check_skill_completion(result, data):
    train_skill_counts = Counter(
        skill for row in data.silver if is_training_row(row) for skill in row["skills"]
    )
    test_rows = [
        row
        for row in data.silver
        if not is_training_row(row) and len(row["skills"]) >= 3
    ]
    expected = [(row["job_id"], row["skills"][-1]) for row in test_rows]
    assert_same_rows(result.select(["job_id", "hidden_skill"]), expected)

    input_skill_sets = defaultdict(list)
    for row in test_rows:
        input_skill_sets[row["job_id"], row["skills"][-1]].append(
            set(row["skills"][:-1])
        )
    for job_id, hidden_skill, suggestions, hit in to_sorted_tuples(result):
        assert (
            len(set(suggestions)) == len(suggestions) == 10
            and set(suggestions) <= train_skill_counts.keys()
        )
        assert any(
            known_skills.isdisjoint(suggestions)
            for known_skills in input_skill_sets[job_id, hidden_skill]
        )
        assert hit == (hidden_skill in suggestions)

    if data.is_large_enough_to_learn_from:
        popular_skills = sorted(
            train_skill_counts, key=lambda skill: (-train_skill_counts[skill], skill)
        )
        skill_lists = (row["skills"] for row in test_rows)
        baseline_hits = sum(
            hidden_skill
            in [skill for skill in popular_skills if skill not in known_skills][:10]
            for *known_skills, hidden_skill in skill_lists
        )
        assert sum(result["hit"].to_pylist()) >= 1.2 * baseline_hits


def check_posting_segments(result, data):
    def compute_inertia(rows: list[dict]) -> float:
        counts = Counter(skill for row in rows for skill in row["skills"])
        return sum(count - count**2 / len(rows) for count in counts.values())

    rows = to_dicts(result)
    expected = [
        (row["job_id"], sorted(row["skills"])) for row in data.silver if row["skills"]
    ]
    assert_same_rows(result.drop_columns("segment"), expected)
    assert {row["segment"] for row in rows} <= set(range(12))
    assert len({(*row["skills"], row["segment"]) for row in rows}) == len(
        {tuple(row["skills"]) for row in rows}
    )
    if data.is_large_enough_to_learn_from:
        assert sum(
            compute_inertia([row for row in rows if row["segment"] == n])
            for n in range(12)
        ) <= 0.92 * compute_inertia(rows)


def check_skill_demand_forecast(result, data):
    dated_rows = [row for row in data.silver if row["date_posted"]]
    monthly_counts = Counter(
        (skill, row["date_posted"].date().replace(day=1))
        for row in dated_rows
        for skill in row["skills"]
    )
    history_counts = Counter(
        skill
        for skill, month in monthly_counts.elements()
        if date(2025, 3, 1) <= month < date(2026, 3, 1)
    )
    forecast_months = [date(2026, month, 1) for month in (3, 4, 5)]
    eligible_skills = [
        skill for skill, job_count in history_counts.items() if job_count >= 24
    ]
    expected = [
        (skill, month, history_counts[skill] / 12, monthly_counts[skill, month])
        for skill in eligible_skills
        for month in forecast_months
    ]
    assert_same_rows(result.drop_columns("forecast_jobs"), expected)
    rows = to_dicts(result)
    assert all(0 <= row["forecast_jobs"] < math.inf for row in rows)
    if data.is_large_enough_to_learn_from:
        model_error = sum(
            abs(row["forecast_jobs"] - row["actual_jobs"]) for row in rows
        )
        baseline_error = sum(
            abs(row["baseline_jobs"] - row["actual_jobs"]) for row in rows
        )
        assert model_error <= 0.9 * baseline_error


def check_profile_skill_recommender(result, data):
    skills_by_profile = get_skills_by_profile(data)
    market_skills = set().union(*data.baskets)
    expected_ranks = [
        (profile_id, rank) for profile_id in skills_by_profile for rank in range(1, 11)
    ]
    assert_same_rows(result.select(["profile_id", "rank"]), expected_ranks)
    recommendations = {
        (profile_id, skill) for profile_id, _, skill, _ in to_sorted_tuples(result)
    }
    assert len(recommendations) == result.num_rows
    assert all(
        skill in market_skills - skills_by_profile[profile_id]
        for profile_id, skill in recommendations
    )


def assert_low_co_occurrence(result: pa.Table, baskets: list[set[str]]) -> None:
    """Assert that each pair co-occurs at most half as often as expected by chance given some third skill."""
    pair_counts = brute_force.count_pairs(baskets)
    pair_counts.update(
        {(second, first): count for (first, second), count in pair_counts.items()}
    )
    skill_counts = Counter(skill for basket in baskets for skill in basket)
    for row in to_dicts(result):
        skill, substitute = row["skill"], row["substitute"]
        expected_count = max(
            pair_counts[skill, context]
            * pair_counts[substitute, context]
            / skill_counts[context]
            for context in skill_counts
        )
        assert (
            row["together"] == pair_counts[skill, substitute] <= expected_count / 2
            and 0 < row["score"] <= 1 + 1e-9
        )


def check_skill_substitutes(result, data):
    assert_low_co_occurrence(result, data.baskets)


def check_board_skill_substitutes(result, data):
    assert_low_co_occurrence(
        result,
        [set(parse_skills(row["technologies"])) for row in data.rows("board_postings")],
    )
    assert result.num_rows >= 20 or not data.is_large_enough_to_learn_from


def check_substitute_coverage(result, data):
    profile = set(defaults.PROFILE)
    expected_coverage = [
        (row["job_id"], len(profile & set(row["skills"])) / max(len(row["skills"]), 1))
        for row in data.silver
    ]
    assert_same_rows(result.select(["job_id", "coverage"]), expected_coverage)
    for _, substituted_count, coverage, adjusted_coverage in to_sorted_tuples(result):
        assert (
            coverage < adjusted_coverage <= 1
            if substituted_count
            else adjusted_coverage == coverage
        )
