"""Brute-force reference implementations for results that have no reference SQL query."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations, permutations


def parse_skills(technologies: str) -> list[str]:
    return list(
        dict.fromkeys(
            skill for token in technologies.split(",") if (skill := token.strip(" "))
        )
    )


def salary_midpoint(row: dict) -> float | None:
    low = row["min_salary_usd"]
    high = row["max_salary_usd"]
    return (
        (low + high) / 2
        if None not in (low, high) and 0 < low <= high < float("inf")
        else None
    )


def count_pairs(baskets: Iterable[Iterable[str]]) -> Counter:
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def build_learning_path(
    baskets: list[set[str]], known_skills: set[str], max_steps: int
) -> list[tuple]:
    skill_gaps = [basket - known_skills for basket in baskets if basket]
    path = []
    while len(path) < max_steps and any(skill_gaps):
        gains = Counter(min(gap) for gap in skill_gaps if len(gap) == 1)
        best_skill = min(
            set().union(*skill_gaps), key=lambda skill: (-gains[skill], skill)
        )
        skill_gaps = [gap - {best_skill} for gap in skill_gaps]
        path.append(
            (len(path) + 1, best_skill, gains[best_skill], skill_gaps.count(set()))
        )
    return path


def page_rank(baskets: list[set[str]]) -> list[tuple]:
    weights = Counter(edge for basket in baskets for edge in permutations(basket, 2))
    degree = Counter(source for source, _ in weights)
    weighted_degree = Counter()
    for (source, _), weight in weights.items():
        weighted_degree[source] += weight
    scores = {skill: 1 / len(degree) for skill in degree}
    for _ in range(20):
        contributions = Counter()
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / weighted_degree[source]
        scores = {
            skill: 0.15 / len(degree) + 0.85 * contributions[skill] for skill in degree
        }
    return [(skill, degree[skill], scores[skill]) for skill in degree]


def find_frequent_sets(
    baskets: list[set[str]], min_count: int, prefix: tuple[str, ...] = ()
) -> dict[tuple[str, ...], int]:
    itemsets = {}
    for skill, count in Counter(
        skill for basket in baskets for skill in basket
    ).items():
        if count >= min_count and (not prefix or skill > prefix[-1]):
            itemsets[(*prefix, skill)] = count
            itemsets |= find_frequent_sets(
                [basket for basket in baskets if skill in basket],
                min_count,
                (*prefix, skill),
            )
    return itemsets


def assert_nearest_neighbours(
    actual_rows: Iterable[tuple],
    sets_by_id: dict[str, set[str]],
    k: int,
    threshold: float,
) -> None:
    """Assert that sorted ``(id, rank, neighbour id, similarity)`` rows match an all-pairs Jaccard comparison."""

    def jaccard(left_id: str, right_id: str) -> float:
        overlap = len(sets_by_id[left_id] & sets_by_id[right_id])
        return overlap and overlap / (
            len(sets_by_id[left_id]) + len(sets_by_id[right_id]) - overlap
        )

    neighbours = {set_id: {} for set_id in sets_by_id}
    for set_id, rank, other_id, similarity in actual_rows:
        assert other_id != set_id and similarity == jaccard(set_id, other_id)
        neighbours[set_id][other_id] = similarity
        assert rank == len(neighbours[set_id])
    for set_id in sets_by_id:
        qualifying_scores = [
            score
            for other_id in sets_by_id
            if other_id != set_id and (score := jaccard(set_id, other_id)) >= threshold
        ]
        assert (
            list(neighbours[set_id].values())
            == sorted(qualifying_scores, reverse=True)[:k]
        ), set_id
