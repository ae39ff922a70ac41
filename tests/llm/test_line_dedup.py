"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections.abc import Sequence

import pytest
from pyspark.sql import functions as F

from hirescope.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)


def is_within_edit_distance(
    left: Sequence[str], right: Sequence[str], max_edits: int
) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return len(left) + len(right) <= max_edits
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    )


def are_near_duplicates(left: str, right: str, max_edits: int, min_chars: int) -> bool:
    if min(len(left), len(right)) >= min_chars and is_within_edit_distance(
        left, right, max_edits
    ):
        return True
    word_lists = split_words(left), split_words(right)
    return (
        max_edits > 0
        and min(map(len, word_lists)) >= 10
        and is_within_edit_distance(*word_lists, 1)
    )


def deduplicate_brute_force(
    texts: list[str | None], max_edits: int, min_chars: int
) -> list[tuple]:
    seen_lines, rows = set(), []
    for doc_id, text in enumerate(texts):
        kept_lines = []
        line_count = 0
        exact_count = 0
        near_count = 0
        for line in (text or "").split("\n"):
            line_count += bool(split_words(line))
            if not split_words(line):
                kept_lines.append(line)
                continue
            if line in seen_lines:
                exact_count += 1
            elif any(
                are_near_duplicates(line, seen_line, max_edits, min_chars)
                for seen_line in seen_lines
            ):
                near_count += 1
            else:
                kept_lines.append(line)
            seen_lines.add(line)
        rows.append(
            (
                doc_id,
                None if text is None else "\n".join(kept_lines),
                line_count,
                exact_count,
                near_count,
            )
        )
    return rows


def make_edited_texts(lengths: list[int]) -> list[str | None]:
    rng = random.Random(7)
    lines = ["".join(rng.choices("ab é\U0001f680", k=length)) for length in lengths]
    for _ in range(350):
        line = rng.choice(lines)
        position = rng.choice(
            [0, len(line), len(line) // 2, 31, 32, rng.randint(0, len(line))]
        )
        lines.append(
            line[:position]
            + rng.choice(["", "a", "é"])
            + line[position + rng.randint(0, 1) :]
        )
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]


def results(df, **options):
    return deduplicate_lines(df, **options).select(
        "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
    )


@pytest.mark.parametrize(
    "max_edits, min_chars, lengths",
    [
        (1, 20, [19, 20, 23, 31, 32, 33, 63, 64, 65, 200, 1088]),
        (1, 1, [1, 2, 3, 7, 8, 9]),
        (2, 5, [5, 12]),
        (0, 1, [30]),
    ],
)
def test_deduplication_matches_brute_force(spark, max_edits, min_chars, lengths):
    texts = make_edited_texts(lengths)
    expected = deduplicate_brute_force(texts, max_edits, min_chars)
    assert_same_rows(
        results(
            make_documents_df(spark, texts), max_edits=max_edits, min_chars=min_chars
        ),
        expected,
    )
    assert any(near_count for *_, near_count in expected) == bool(max_edits)


def test_removes_long_lines_with_one_word_edit_at_any_position(spark):
    # The lines and their edits are synthetic.
    cases = []
    for length in (11, 15, 16, 17, 57, 81):
        for position in range(length + 1):
            for inserted_words, removed_count in (
                (["changed"], 1),
                (["changed"], 0),
                ([], 1),
            ):
                words = generate_text(len(cases), length).split()
                if position + removed_count <= length:
                    cases.append(
                        (
                            words,
                            words[:position]
                            + inserted_words
                            + words[position + removed_count :],
                            True,
                        )
                    )
    nine_words, ten_words, two_edit_words, whitespace_words = (
        generate_text("bounds " * length, length).split() for length in (9, 10, 30, 12)
    )
    cases += [
        (nine_words, ["changed", *nine_words[1:]], False),
        (ten_words, ["changed", *ten_words[1:]], True),
    ]
    cases += [
        (two_edit_words, ["both", "changed", *two_edit_words[2:]], False),
        (whitespace_words, [f"{word}\t" for word in whitespace_words], True),
    ]
    texts = [" ".join(words) for *pair, _ in cases for words in pair]
    removed_flags = [
        is_removed
        for *_, is_near_duplicate in cases
        for is_removed in (False, is_near_duplicate)
    ]
    expected = [
        (doc_id, "" if is_removed else texts[doc_id], 1, 0, int(is_removed))
        for doc_id, is_removed in enumerate(removed_flags)
    ]
    assert_same_rows(results(make_documents_df(spark, texts)), expected)


def test_skewed_lines_and_variants_match_brute_force_without_broadcast_joins(strained):
    texts = [
        f"one line that all documents have\nthis is page number {chr(256 + n)} of many"
        for n in range(90)
    ]
    assert_same_rows(
        results(make_documents_df(strained, texts)),
        deduplicate_brute_force(texts, 1, 20),
    )


def test_heavily_duplicated_row_is_spread_across_partitions(strained):
    line = generate_text(1, 20)
    deduplicated_df = results(
        make_documents_df(
            strained, [(1, line), *[(2, f"{line}!\nown")] * 600]
        ).repartition(12)
    )
    rows = (
        deduplicated_df.where("doc_id = 2")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [tuple(row)[:-1] for row in rows] == [(2, "own", 2, 0, 1)] * 600
    assert len({row.task for row in rows}) > 1


def test_compares_long_lines_and_documents_without_truncation(spark):
    line = generate_text(1, 30_000)
    texts = [line, line[:-1] + "#", "#" + line[1:-1] + "%", "again\n" * 50_000 + "last"]
    counts_df = results(make_documents_df(spark, texts)).drop("text")
    assert_same_rows(
        counts_df, [(0, 1, 0, 0), (1, 1, 0, 1), (2, 1, 0, 0), (3, 50_001, 49_999, 0)]
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    df = make_documents_df(
        spark,
        [
            (None, "shared\nown"),
            (5, "shared"),
            (5, "shared"),
            (5, "other"),
            (6, "other"),
        ],
    )
    deduplicated_df = drop_repeated_lines(
        with_extra_columns(df, "row", "document", "n_lines")
    )
    expected = [(None, "own"), (5, "shared"), (5, "shared"), (5, "other"), (6, "")]
    assert_same_rows(
        deduplicated_df.drop("lang", "source", "n_chars"),
        [(*row, "row", "document", "n_lines") for row in expected],
    )
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
