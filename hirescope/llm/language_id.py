"""Two-stage language identification: predict the family, then run a one-vs-one vote among its languages.

Both stages use hashed character n-grams of the full text. Families are distinct enough for naive Bayes to separate
them. Related languages share most n-grams, so a separate linear SVM is trained for each pair.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.batches import slice_batches, release_memory
from hirescope.llm.columns import append_struct_fields, quoted_col, text_or_empty
from hirescope.llm.linear_svm import fit_linear_svm, sigmoid
from hirescope.llm.ngrams import to_code_points, count_buckets, hash_ngrams
from hirescope.llm.sampling import sampling_key
from hirescope.scale.ranking import top_n_per_group
from hirescope.session import materialize_to_parquet

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes by language family. Any other label is treated as a single-language family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "finnic": "et fi",
    "germanic": "af da de en is nl no sv",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
}
LANGUAGE_TO_FAMILY = {
    language: family
    for family, languages in LANGUAGE_FAMILIES.items()
    for language in languages.split()
}

_HASH_BITS = 15
_NUM_BUCKETS = 2**_HASH_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
_MARGIN_SLOPE = 4.0
# Train on excerpts of these word counts as well as on each full text, so that short texts are recognised too.
_EXCERPT_WORDS = (2, 8)
# Maximum sampling partitions per language, and the text count up to which a language is never pre-filtered.
_SAMPLE_PARTS, _FEW_TEXTS = 16, 200
_SPACE = ord(" ")
_IS_ASCII_NON_LETTER = np.array(
    [not chr(code).isalpha() for code in range(128)] + [False]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model. Its size depends only on the number of languages."""

    languages: list[str]
    families: np.ndarray
    log_chances: np.ndarray
    machines: dict[tuple[int, int], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language of ``text`` and a score: its family's probability times its lowest pairwise probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        buckets, values = _extract_features(text)
        log_likelihoods = (values @ self.log_chances.take(buckets, axis=0)).astype(
            np.float64
        ) / _MAX_NGRAM_LENGTH
        family_scores = np.bincount(
            self.families, np.exp(log_likelihoods - log_likelihoods.max())
        )
        candidates = np.flatnonzero(self.families == family_scores.argmax()).tolist()

        normalized = values / np.linalg.norm(values)
        margins: dict[int, list[float]] = {candidate: [] for candidate in candidates}
        for first, second in combinations(candidates, 2):
            weights = self.machines[first, second]
            margin = float(weights.take(buckets) @ normalized + weights[-1])
            margins[first].append(margin)
            margins[second].append(-margin)
        winner = max(
            candidates,
            key=lambda lang: (
                sum(margin > 0 for margin in margins[lang]),
                sum(margins[lang]),
            ),
        )
        min_pairwise_prob = sigmoid(
            _MARGIN_SLOPE * min(margins[winner], default=np.inf)
        )
        return self.languages[winner], float(
            family_scores.max() / family_scores.sum() * min_pairwise_prob
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    *,
    language_to_family: Mapping[str, str] = LANGUAGE_TO_FAMILY,
    texts_per_language: int = 1_000,
    max_languages: int = 300,
    cost: float = 1.0,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageIdentifier:
    """Fit a model on a sample of at most ``texts_per_language`` distinct full texts per language.

    Sampling is based on a hash of the text, so it is unaffected by partitioning and duplicate rows. Spark aggregates
    the n-gram profiles, and each pairwise SVM is fitted in its own task. Rows with a null label or no letters are
    ignored; if no rows remain, the model always predicts ``und``. More than ``max_languages`` labels raises ValueError.
    """
    rows = labelled_df.select(
        quoted_col(label_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    rows = rows.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", sampling_key("text"))
    text_counts = dict(
        rows.groupBy("language")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"{label_column} holds over {max_languages} languages")
    languages = sorted(text_counts)
    if not languages:
        return LanguageIdentifier(
            [], np.zeros(0, int), np.zeros((_NUM_BUCKETS, 0), np.float32), {}
        )
    family_names = [
        language_to_family.get(language, f"only {language}") for language in languages
    ]
    families = np.unique(family_names, return_inverse=True)[1]

    indexed = rows.withColumn(
        "language",
        F.array_position(F.lit(languages), F.col("language")).cast("int") - 1,
    )
    sample = _sample_per_language(
        indexed, [text_counts[language] for language in languages], texts_per_language
    )
    schema = "language int, draw double, slots array<int>, strengths array<float>"
    examples = materialize_to_parquet(sample.mapInArrow(_generate_examples, schema))
    log_probs = _fit_profiles(examples, len(languages))
    pairs = [
        pair
        for pair in combinations(range(len(languages)), 2)
        if families[pair[0]] == families[pair[1]]
    ]
    return LanguageIdentifier(
        languages,
        families,
        log_probs,
        _fit_pairwise_svms(examples, pairs, cost) if pairs else {},
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using the full text as the only input.

    A null text, or one with no letters, gets ``und`` with score 0. Ties are broken by the larger summed margin, then
    by language name. No shuffle is needed. Duplicate rows get the same result, and empty input gives empty output.
    Other columns are preserved unless they have the same name as an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        release_memory()
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts], result_type
        )

    return append_struct_fields(
        docs, identify(text_or_empty(text_column)), ["lang_pred", "score"]
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets of the lowercased words and their counts, square-rooted to dampen repeated words."""
    codes = to_code_points(f" {text.lower()} ")
    is_separator = _IS_ASCII_NON_LETTER.take(codes, mode="clip")
    codes = np.where(is_separator, np.uint32(_SPACE), codes)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]
    buckets, counts = count_buckets(hash_ngrams(codes, _MAX_NGRAM_LENGTH, _HASH_BITS))
    return buckets, np.sqrt(counts, dtype=np.float32)


def _sample_per_language(
    df: DataFrame, text_counts: list[int], max_texts: int
) -> DataFrame:
    """Sample at most ``max_texts`` distinct texts per language, given each language's approximate text count."""
    fractions = F.lit(
        [max(1.25 * max_texts, _FEW_TEXTS) / max(count, 1) for count in text_counts]
    )
    num_parts = min(_SAMPLE_PARTS, max(max_texts // _SAMPLE_PARTS, 1))
    prefiltered = df.where(F.col("draw") < F.get(fractions, "language")).distinct()
    salted = prefiltered.withColumn("part", F.pmod(F.hash("draw"), F.lit(num_parts)))
    return top_n_per_group(
        salted, ["language", "part"], ["draw"], max_texts // num_parts
    )


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts = []
        for text in batch["text"].to_pylist():
            words = text.split()
            texts += [
                text,
                *(
                    " ".join(words[len(words) // 2 :][:length])
                    for length in _EXCERPT_WORDS
                ),
            ]
        buckets, values = zip(*map(_extract_features, texts))
        metadata = batch.select(["language", "draw"]).take(
            np.arange(len(texts)) // (1 + len(_EXCERPT_WORDS))
        )
        yield metadata.append_column("slots", pa.array(buckets)).append_column(
            "strengths", pa.array(values)
        )


def _fit_profiles(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Return the smoothed log probability of each bucket (row) for each language (column)."""
    partial_sums = examples.mapInArrow(
        _sum_feature_weights, "language long, slot long, strength double"
    )
    summed = partial_sums.groupBy("slot", "language").sum("strength").toArrow()
    buckets, languages, values = (column.to_numpy() for column in summed.columns)
    totals = np.full((_NUM_BUCKETS, num_languages), _SMOOTHING)
    totals[buckets, languages] += values
    return np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _sum_feature_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_BUCKETS))
    for batch in batches:
        for language, buckets, values in zip(
            batch["language"].to_pylist(), batch["slots"], batch["strengths"]
        ):
            totals[language][buckets.values.to_numpy()] += values.values.to_numpy()
    for language, sums in totals.items():
        buckets = np.flatnonzero(sums)
        yield pa.record_batch(
            [np.full(len(buckets), language), buckets, sums[buckets]],
            ["language", "slot", "strength"],
        )


def _fit_pairwise_svms(
    examples: DataFrame, pairs: list[tuple[int, int]], cost: float
) -> dict[tuple[int, int], np.ndarray]:
    all_pairs = F.array(
        *(
            F.struct(F.lit(first).alias("first"), F.lit(second).alias("second"))
            for first, second in pairs
        )
    )
    matching_pairs = F.filter(
        all_pairs, lambda pair: F.col("language").isin(pair["first"], pair["second"])
    )
    grouped = examples.select(
        "*", F.inline(matching_pairs), F.lit(cost).alias("cost")
    ).groupBy("first", "second")
    fitted = grouped.applyInPandas(
        _fit_pair_svm, "first int, second int, weights array<float>"
    )
    return {
        (first, second): weights
        for first, second, weights in fitted.toArrow()
        .to_pandas()
        .itertuples(index=False)
    }


def _fit_pair_svm(examples: pd.DataFrame) -> pd.DataFrame:
    examples = examples.iloc[
        np.lexsort([examples["slots"].map(len), examples["language"], examples["draw"]])
    ]
    normalized = [values / np.linalg.norm(values) for values in examples["strengths"]]
    labels = np.where(examples["language"] == examples["first"], 1.0, -1.0)
    weights = fit_linear_svm(
        examples["slots"].tolist(),
        normalized,
        labels,
        _NUM_BUCKETS,
        examples["cost"].iloc[0],
    )
    return (
        examples[["first", "second"]]
        .iloc[:1]
        .assign(weights=[weights.astype(np.float32)])
    )
