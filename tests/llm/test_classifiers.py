"""Tests for the language and quality classifiers on held-out texts, and for their shared SVM solver."""

import numpy as np
import pytest

from hirescope.llm.language_id import fit_language_identifier, identify_languages
from hirescope.llm.linear_svm import fit_linear_svm, fit_platt_scaling, sigmoid
from hirescope.llm.quality_classifier import classify_quality, fit_quality_classifier
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import frame


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 3))
    labels = np.sign(features @ [2, -1, 0] + 0.5 + rng.normal(size=80))

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ weights[:3] + weights[3])).sum()
        )

    weights = fit_linear_svm([np.arange(3)] * 80, list(features), labels, 3, cost=0.5)
    assert all(
        objective(weights) <= objective(weights + step) + 0.02
        for step in rng.normal(0, 0.1, (500, 4))
    )


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(1.5 * margins - 1)
    assert fit_platt_scaling(margins, is_positive, prior_slope=3) == pytest.approx(
        (1.5, -1), abs=0.1
    )
    assert fit_platt_scaling(np.zeros(0), np.zeros(0, bool), prior_slope=3) == (3, 0)


def make_multilingual_rows(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, language), language)
        for language in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, generate_text(1), None)]
    return fit_language_identifier(
        make_documents_df(spark, make_multilingual_rows(range(40), 40) + invalid_rows),
        texts_per_language=25,
    )


def test_trains_pairwise_svms_only_for_related_languages(identifier):
    language_pairs = {
        (identifier.languages[first], identifier.languages[second])
        for first, second in identifier.machines
    }
    assert language_pairs == {("de", "en"), ("de", "nl"), ("en", "nl"), ("es", "fr")}


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = make_multilingual_rows(range(100, 130), 8)
    rows += [
        (0, f"{generate_text(0, 500, 'fr')} {generate_text(0, 50_000, 'de')}", "de"),
        (1, generate_text(1, 30, "es").upper(), "es"),
    ]
    predictions = to_dicts(
        identify_languages(make_documents_df(spark, rows), identifier).drop("text")
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark, identifier):
    rows = make_multilingual_rows(range(40), 40)
    shuffled_df = make_documents_df(spark, rows[::-1] + [rows[0]] * 200).repartition(4)
    retrained = fit_language_identifier(shuffled_df, texts_per_language=25)
    assert all(
        np.allclose(retrained.machines[pair], weights)
        for pair, weights in identifier.machines.items()
    )


def test_language_is_undetermined_for_non_alphabetic_text_or_empty_model(
    spark, identifier
):
    non_alphabetic_df = make_documents_df(
        spark, [(None, None), (1, ""), (1, ""), (2, "12 ½ _ \U0001f680")]
    )
    docs_df = with_extra_columns(non_alphabetic_df, "score", "Lang_Pred")
    assert_same_rows(
        identify_languages(docs_df, identifier).select("lang_pred", "score"),
        [("und", 0.0)] * 4,
    )
    assert identify_languages(make_documents_df(spark, []), identifier).isEmpty()
    assert fit_language_identifier(make_documents_df(spark, [])).predict("words") == (
        "und",
        0.0,
    )
    assert fit_language_identifier(
        make_documents_df(spark, [(1, "word", "en")])
    ).predict("anything") == ("en", 1.0)
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(
            make_documents_df(spark, make_multilingual_rows(range(1), 5)),
            max_languages=2,
        )


def make_labeled_documents(spark, seeds: range):
    """Build labeled synthetic texts. Every third text is deliberately corrupted and labeled 0."""
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:5] + words[5:6] * 40),
        lambda words: "\n".join([" ".join(words[:9])] * 9),
    ]
    rows = [
        (
            (generate_text(n), 1)
            if n % 3
            else (corruptions[n % 4](generate_text(n).split()), 0)
        )
        for n in seeds
    ]
    return frame(spark, "text string, quality int", rows).coalesce(3)


def test_quality_classifier_trained_on_capped_sample_predicts_held_out_texts(spark):
    invalid_df = frame(
        spark,
        "text string, quality int",
        [(generate_text(1), None), (generate_text(2), 7), (None, 1)],
    )
    model = fit_quality_classifier(
        make_labeled_documents(spark, range(600)).union(invalid_df), texts_per_class=250
    )
    predictions = to_dicts(
        classify_quality(make_labeled_documents(spark, range(1_000, 1_200)), model)
    )
    assert np.mean([row["predicted"] == row["quality"] for row in predictions]) >= 0.98

    edge_cases_df = with_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(1, 50_000)] * 2),
        "SCORE",
        "predicted",
    )
    scores_by_text = {}
    for row in to_dicts(classify_quality(edge_cases_df, model, threshold=0.3)):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert (
            scores_by_text.setdefault(row["text"] or "", row["score"]) == row["score"]
        )
    assert classify_quality(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([("a", 1), ("b", 1), ("b", 1)], 0.75)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, rows, score):
    model = fit_quality_classifier(frame(spark, "text string, quality int", rows))
    assert model.score(b"anything") == pytest.approx(score)


def test_trains_with_one_example_per_class(spark):
    model = fit_quality_classifier(
        frame(spark, "text string, quality int", [("fine words", 1), ("### $$$", 0)])
    )
    assert model.score(b"### $$$") < 0.5 < model.score(b"fine words")
