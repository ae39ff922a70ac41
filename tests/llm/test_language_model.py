"""Tests for the HMM forward-backward algorithm and corpus scoring against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from hirescope.llm.hidden_markov import HiddenMarkovModel
from hirescope.llm.language_model import fit_language_model, score_texts
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
    with_extra_columns,
    split_words,
)


def test_likelihoods_and_expected_counts_match_path_enumeration():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(1).random((3, 1 + 3 + 4))
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
    likelihoods, counts = [], np.zeros((3, 8))
    for symbols in sequences:
        sequence_counts = np.zeros_like(counts)
        for path in product(range(3), repeat=len(symbols)):
            transition_prob = math.prod(
                model.transitions[transition] for transition in pairwise(path)
            )
            path_prob = (
                model.start[path[0]]
                * transition_prob
                * model.emissions[path, symbols].prod()
            )
            events = [
                (path[0], 0),
                *((a, 1 + b) for a, b in pairwise(path)),
                *zip(path, 4 + np.array(symbols)),
            ]
            for event in events:
                sequence_counts[event] += path_prob
        likelihoods.append(sequence_counts[:, 0].sum())
        counts += sequence_counts / likelihoods[-1]

    symbols_and_lengths = np.concatenate(sequences), np.array(
        [len(symbols) for symbols in sequences]
    )
    assert model.log10_likelihoods(*symbols_and_lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(*symbols_and_lengths) == pytest.approx(counts)


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def test_scores_match_per_token_reference_implementation(strained):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100 + " The THE",
        *(generate_text(seed, 30) for seed in range(20)),
    ] * 2
    options = {"states": 3, "iterations": 1, "frequent_words": 15, "training_span": 9}
    model = fit_language_model(make_documents_df(strained, train_texts), **options)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    symbol_ids = {
        word: symbol_id
        for symbol_id, word in enumerate(model.vocabulary.words.to_pylist(), 2)
    } | {"": 0}
    rare_mass = (
        sum(count + 1 for word, count in counts.items() if word not in symbol_ids) + 1
    )
    assert (
        0 < len(model.vocabulary.words) <= 15 and model.train_tokens == counts.total()
    )

    def compute_expected_scores(text: str | None) -> tuple:
        tokens = tokenize(text)
        state_probs = model.chain.start
        score = 0.0
        for token in tokens:
            word_given_symbol = (
                1 if token in symbol_ids else (counts[token] + 1) / rare_mass
            )
            joint_probs = (
                state_probs
                * model.chain.emissions[:, symbol_ids.get(token, 1)]
                * word_given_symbol
            )
            score = score + math.log10(joint_probs.sum())
            state_probs = joint_probs / joint_probs.sum() @ model.chain.transitions
        total_mass = counts.total() + len(counts) + 1
        base_score = sum(
            math.log10((counts[token] + 1) / total_mass) for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), base_score, score

    texts = [*train_texts[:12], "never seen", "one " * 200, generate_text(99, 20_000)]
    scored_df = score_texts(make_documents_df(strained, texts), model).drop(
        "perplexity"
    )
    assert_same_rows(
        scored_df,
        [(doc_id, *compute_expected_scores(text)) for doc_id, text in enumerate(texts)],
    )


def test_trained_model_outperforms_unigram_baseline(spark):
    def generate_topic_text(seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(
                [f"{'abc'[seed % 3]}{i}" for i in range(30)], k=80
            )
        )

    train_df = make_documents_df(spark, map(generate_topic_text, range(300)))
    held_out_df = make_documents_df(spark, map(generate_topic_text, range(300, 330)))
    agg_exprs = "sum(score)", "sum(base_score)"
    totals = [
        score_texts(
            held_out_df, fit_language_model(train_df, iterations=num_iterations)
        )
        .selectExpr(*agg_exprs)
        .first()
        for num_iterations in (1, 5)
    ]
    assert totals[1][0] > totals[0][0] and totals[1][0] > 0.9 * totals[1][1]


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    docs_df = with_extra_columns(
        make_documents_df(spark, [(None, "a b")] * 2), "score", "row", "id"
    )
    first, second = to_dicts(score_texts(docs_df, untrained_model))
    assert first == second and (
        first["n_tokens"],
        first["n_known"],
        first["base_score"],
    ) == (3, 0, 0.0)
    assert -math.inf < first["score"] < 0
    assert score_texts(make_documents_df(spark, []), untrained_model).isEmpty()
