"""Tests for threshold-based quality rules, with counts checked against a brute-force reference."""

import random
from collections import Counter

import pytest

from hirescope.llm.quality_rules import COUNT_COLUMNS, Rule, apply_quality_rules
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)

CLEAN_TEXT = " ".join(
    f"{word} of the" if i % 4 == 0 else word
    for i, word in enumerate(generate_text(1, 80).split())
)


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é>\t"], [6, 3, 2, 1], k=size))
        for size in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        "1 2 3 4 5 " + generate_text(2, 100_000) + " 1 2 3 4 5",
        "same line\n" * 30_000,
    ]
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        apply_quality_rules(make_documents_df(spark, texts)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        expected,
    )


def test_low_quality_texts_fail_their_rules_and_clean_text_passes(spark):
    words = CLEAN_TEXT.split()
    # Synthetic low-quality texts, mostly made by corrupting the clean text.
    failing_text_by_metric = {
        "n_words": "too short to judge",
        "repeat_word_ratio": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "doubled_word_ratio": " ".join(f"{word} {word}" for word in words),
        "mean_word_length": " ".join(word * 4 for word in words),
        "symbol_ratio": " ".join(f"{word}#" for word in words),
        "exclamation_ratio": "! ".join(words),
        "letterless_word_ratio": " 12.5 ".join(words),
        "shouted_word_ratio": CLEAN_TEXT.upper(),
        "stop_word_ratio": generate_text(3, 80, "ja"),
        "duplicate_line_ratio": CLEAN_TEXT + "\nagain" * 4,
        "bullet_line_ratio": "\n".join(
            f"- {' '.join(words[start : start + 10])}" for start in range(0, 100, 10)
        ),
        "ellipsis_line_ratio": CLEAN_TEXT + "... \r",
    }
    result_df = apply_quality_rules(
        make_documents_df(spark, [CLEAN_TEXT, *failing_text_by_metric.values()])
    ).orderBy("doc_id")
    clean_row, *failing_rows = to_dicts(result_df.select("broken_rules", "kept"))
    assert clean_row == {"broken_rules": [], "kept": True}
    assert all(
        metric in row["broken_rules"] and not row["kept"]
        for metric, row in zip(failing_text_by_metric, failing_rows)
    )


def test_thresholds_are_inclusive_and_min_words_exempts_short_texts(spark):
    rules = [Rule("symbol_ratio", high=0.25, min_words=3)]
    result_df = apply_quality_rules(
        make_documents_df(spark, ["a b c #", "a b #", "# #"]), rules
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(0, True), (1, False), (2, True)]
    )
    assert apply_quality_rules(make_documents_df(spark, [None]), []).first()["kept"]
    with pytest.raises(ValueError, match="unknown"):
        apply_quality_rules(make_documents_df(spark, []), [Rule("charm")])


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        make_documents_df(spark, [(None, CLEAN_TEXT)] * 2), "KEPT", "words", "a.b"
    )
    result_df = apply_quality_rules(df).where("kept")
    assert_same_rows(
        result_df.select("doc_id", "words", "`a.b`", "kept"),
        [(None, "words", "a.b", True)] * 2,
    )
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
