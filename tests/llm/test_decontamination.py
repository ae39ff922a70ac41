"""Tests for Block-Max WAND against exhaustive scoring, and for detecting benchmark leaks in synthetic documents."""

import numpy as np
import pytest

from hirescope.llm.block_max_wand import BlockMaxIndex
from hirescope.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import frame

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(("question", item_id), 30),
        generate_text(("answer", item_id), 15),
    )
    for item_id in range(30)
]
BENCHMARK_ITEMS += [
    (30, generate_text("long", 500), None),
    (31, "zebra quartz?", "Jinx"),
    (32, None, None),
    (None, "...", ""),
    BENCHMARK_ITEMS[0],
]


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.5), (4, 0.25), (4, 1.0), (64, 0.75), (8, 50)]
)
def test_block_max_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probabilities = 1 / np.arange(1, 81)[:, None] ** 0.8
    impacts = (
        (rng.random((80, 300)) < term_probabilities)
        * rng.integers(1, 17, (80, 300))
        / 64
    )
    impacts[:, 0] = 1 / 64
    query_terms = rng.random((200, 80)) < rng.random((200, 1)) / 2
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)

    scores = query_terms @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert sorted(zip(*index.search(*np.nonzero(query_terms), threshold))) == expected


def planted(passage: str, before: int = 100) -> str:
    return f"{generate_text(passage, before)} {passage} {generate_text(before, 50)}"


def test_flags_only_contaminated_documents_with_single_or_sharded_index(spark):
    item_texts = {
        item_id: f"{question} {answer}" for item_id, question, answer in BENCHMARK_ITEMS
    }
    contaminated_cases = [
        *((planted(item_texts[0], before), [0]) for before in range(34)),
        (planted(item_texts[1].upper().replace(" ", ",\n“")), [1]),
        (
            planted(
                " ".join(
                    "other" if i % 11 == 5 else word
                    for i, word in enumerate(item_texts[2].split())
                )
            ),
            [2],
        ),
        (planted(BENCHMARK_ITEMS[3][1]), [3]),
        (planted(item_texts[5], 60_000) + " " + item_texts[4], [4, 5]),
        (planted(BENCHMARK_ITEMS[30][1]), [30]),
        ("Zebra quartz: jinx", [31]),
    ]
    reversed_item = " ".join(reversed(item_texts[6].split()))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3_000),
        planted(reversed_item),
        planted(item_texts[7][:40]),
        "zebra",
    ]
    cases = [*contaminated_cases, *((text, []) for text in clean_texts)]
    docs_df = make_documents_df(spark, [text for text, _ in cases])
    items_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)

    result_df = find_contamination(docs_df, items_df)
    expected = [
        (doc_id, item_ids, bool(item_ids)) for doc_id, (_, item_ids) in enumerate(cases)
    ]
    assert_same_rows(
        result_df.select("doc_id", "matches.item_id", "contaminated"), expected
    )
    (question_only_match,) = to_dicts(result_df.where("doc_id = 36"))[0]["matches"]
    assert (
        question_only_match["question_overlap"],
        question_only_match["answer_overlap"],
    ) == (1.0, 0.0)

    sharded_df = find_contamination(docs_df, items_df, words_per_index=700)
    assert_same_rows(
        *(df.selectExpr("doc_id", "inline(matches)") for df in (sharded_df, result_df))
    )


@pytest.mark.parametrize("quote_words, passage_words", [(13, 32), (30, 16)])
def test_detects_short_quote_at_any_offset_in_item_and_document(
    spark, quote_words, passage_words
):
    words = [f"{word}{i}" for i, word in enumerate(generate_text("quoted", 95).split())]
    offsets = range(len(words) - quote_words + 1)
    texts = [
        planted(" ".join(words[i : i + quote_words - num_omitted]), 3 * i)
        for num_omitted in (0, 1)
        for i in offsets
    ]
    items_df = frame(
        spark, BENCHMARK_SCHEMA, [(1, " ".join(words[:50]), " ".join(words[50:]))]
    )
    result_df = find_contamination(
        make_documents_df(spark, texts),
        items_df,
        quote_words=quote_words,
        passage_words=passage_words,
    )
    assert_same_rows(
        result_df.where("contaminated").select("doc_id"), [(i,) for i in offsets]
    )


def test_detects_quote_when_highest_scoring_words_are_changed(spark):
    # The synthetic items differ only in the middle word of the question and of the answer.
    def make_item_text(prefix: str, middle_word: str) -> str:
        return " ".join(middle_word if i == 6 else f"{prefix}{i}" for i in range(13))

    items_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [
            (n, make_item_text("ask", f"topic{n}"), make_item_text("say", f"fact{n}"))
            for n in range(20)
        ],
    )
    partial_quotes = [
        planted(" ".join(f"{prefix}{i}" for i in range(7, 12)))
        for prefix in ("ask", "say")
    ]
    leaks = [
        make_item_text("ask", "other"),
        make_item_text("say", "other"),
        " ".join([*partial_quotes, "say0 say1 say2 say3"]),
    ]
    result_df = find_contamination(
        make_documents_df(spark, [*map(planted, leaks), " ".join(partial_quotes)]),
        items_df,
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(matches)"),
        [(0, 20), (1, 20), (2, 20), (3, 0)],
    )


def test_handles_empty_shards_when_item_exceeds_shard_size(spark):
    items_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[30:31])
    result_df = find_contamination(
        make_documents_df(spark, [BENCHMARK_ITEMS[30][1]]),
        items_df,
        words_per_index=200,
    )
    assert result_df.first()["contaminated"]


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    leak = " ".join(BENCHMARK_ITEMS[0][1:])
    items_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    docs_df = make_documents_df(
        spark,
        [(1, leak), (1, leak), (1, "clean"), (1, "clean"), (None, leak), (None, None)],
    )
    clean_df = drop_contaminated(
        with_extra_columns(docs_df, "matches", "contaminated"), items_df
    ).drop("lang", "source", "n_chars")
    assert_same_rows(
        clean_df,
        [
            (*row, "matches", "contaminated")
            for row in [(1, "clean"), (1, "clean"), (None, None)]
        ],
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 6
    assert find_contamination(make_documents_df(spark, []), items_df).isEmpty()
