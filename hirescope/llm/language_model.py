"""Score texts with a hidden Markov language model trained on the corpus using distributed Baum-Welch.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end-of-sequence (EOS) token. The
states emit a bounded vocabulary of frequent words, EOS, and a single rare-word symbol for everything else. That
symbol's probability is divided among the rare words by their exact add-one counts, which stay in a DataFrame, so the
model assigns a probability to every word regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope.llm.batches import (
    build_binary_array,
    get_buffers,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from hirescope.llm.columns import quoted_col, text_or_empty
from hirescope.llm.hidden_markov import HiddenMarkovModel
from hirescope.scale.lookup import salted_join
from hirescope.session import materialize_to_parquet

# Words are never empty, so the empty string is safe to use as the EOS token.
_EOS_TOKEN = ""
_END, _RARE, _FIRST_WORD = 0, 1, 2
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_SYMBOL_BYTES = 64
_MAX_BUFFERED_WORDS = 1_500_000
_TRAINING_SLICE_BYTES = 512 * 1024
# Each state's emissions are smoothed with this many pseudo-counts, spread by the corpus unigram distribution.
_PRIOR_TOKENS = 1_000
_INITIAL_SELF_TRANSITION_PROB = 0.95


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words`` and per-symbol training ``counts``, ordered as EOS, the rare-word symbol, then ``words``."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated symbols of ``texts``, the symbol count per text, and the out-of-vocabulary words."""
        words, lengths = split_words(pc.ascii_lower(texts))
        word_indices = pc.index_in(words, self.words)
        symbols = (
            word_indices.fill_null(_RARE - _FIRST_WORD).to_numpy() + _FIRST_WORD
        ).astype(_SYMBOL_DTYPE)
        return (
            np.insert(symbols, np.cumsum(lengths), _END),
            lengths + 1,
            words.filter(word_indices.is_null()),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``word_counts`` is a materialized ``(word, count)`` table; the other fields are bounded in size."""

    chain: HiddenMarkovModel
    vocabulary: Vocabulary
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    *,
    states: int = 8,
    iterations: int = 6,
    frequent_words: int = 50_000,
    min_count: int = 3,
    training_span: int = 512,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Count the tokens in ``docs`` and run ``iterations`` passes of Baum-Welch over the full corpus.

    The vocabulary holds at most ``frequent_words`` words, each seen at least ``min_count`` times. Each task
    pre-aggregates its expected counts and Spark sums them, so only a states-by-symbols matrix reaches the driver.
    For training, long texts are split into sequences of ``training_span`` tokens to bound backward-pass memory.

    A null text is treated as empty and contributes only an EOS token. Duplicate rows are each counted. Empty input
    gives a model for which every token is unknown.
    """
    if (
        min(states, training_span) < 1
        or not 0 <= frequent_words <= np.iinfo(_SYMBOL_DTYPE).max - _FIRST_WORD
    ):
        raise ValueError(
            "states and training_span must be positive, and frequent_words fit in 16 bits"
        )
    sc = docs.sparkSession.sparkContext
    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_eos = F.sum(F.when(F.col("word") == _EOS_TOKEN, F.col("count")))
    num_tokens, num_distinct, num_eos = (
        value or 0
        for value in word_counts.agg(F.sum("count"), F.count("*"), num_eos).first()
    )

    frequent = _select_frequent_words(word_counts, frequent_words, min_count)
    counts = frequent["count"].to_numpy()
    vocabulary = Vocabulary(
        frequent["word"].combine_chunks(),
        np.r_[num_eos, num_tokens - num_eos - counts.sum(), counts],
    )
    unigram_probs = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
    chain = _initialize_hmm(unigram_probs, states, seed)
    if num_tokens and iterations:
        sequences = materialize_to_parquet(
            texts.mapInArrow(
                partial(_encode, sc.broadcast(vocabulary)), "symbols binary"
            )
        )
        prior = np.concatenate([np.ones(1 + states), _PRIOR_TOKENS * unigram_probs])
        for _ in range(iterations):
            chain = HiddenMarkovModel.from_counts(
                _compute_expected_counts(sequences, chain, training_span) + prior
            )
    return LanguageModel(chain, vocabulary, word_counts, num_tokens, num_distinct)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, n_tokens, n_known, base_score, score, perplexity)`` for every row.

    ``score`` is the exact log10 probability of the full text under the model, regardless of length. ``base_score`` is
    the add-one unigram baseline, log10((c + 1) / (N + V + 1)) per token, and ``n_known`` counts the tokens with c > 0.

    A null text is treated as empty and has only the EOS token. Duplicate rows and null ids each produce a row, empty
    input gives empty output, and other columns are ignored. Only rare words are shuffled, to join with their counts.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.chain)
    )
    metrics_schema = StructType.fromDDL(
        "n_tokens long, known long, log_counts double, chain double, rare array<string>"
    )
    scored = texts.mapInArrow(
        partial(_score_batches, broadcast_model),
        StructType([texts.schema["id"], *metrics_schema]),
    )
    scored = materialize_to_parquet(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )

    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_stats = salted_join(
        rare_words, model.word_counts, ["word"], null_safe=False
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    joined = (
        scored.drop("rare")
        .join(rare_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_log_counts"])
    )

    symbol_counts = np.delete(model.vocabulary.counts, _RARE)
    total_mass = model.train_tokens + model.distinct_tokens + 1
    rare_mass = total_mass - int(symbol_counts.sum()) - np.count_nonzero(symbol_counts)
    base_score = (
        F.col("log_counts")
        + F.col("rare_log_counts")
        - F.col("n_tokens") * log10(total_mass)
    )
    score = (
        F.col("chain") + F.col("rare_log_counts") - F.col("n_rare") * log10(rare_mass)
    )
    return joined.select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        summed = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            summed.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches(50_000)
        )

    buffered: list[pa.Table] = []
    for batch in slice_batches(batches, "text"):
        batch_counts = pc.value_counts(split_words(pc.ascii_lower(batch["text"]))[0])
        buffered.append(pa.table(batch_counts.flatten(), ["word", "count"]))
        buffered.append(
            pa.table([[_EOS_TOKEN], [len(batch)]], schema=buffered[-1].schema)
        )
        if sum(map(len, buffered)) > _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffered)
            buffered = []
    if buffered:
        yield from merge_counts(buffered)


def _select_frequent_words(
    word_counts: DataFrame, max_words: int, min_count: int
) -> pa.Table:
    """Select frequent words, using a count histogram to find the lowest threshold that keeps at most ``max_words``."""
    has_valid_length = F.octet_length("word").between(1, _MAX_SYMBOL_BYTES)
    eligible = word_counts.where(has_valid_length & (F.col("count") >= min_count))
    by_count = eligible.groupBy("count").agg(F.count("*").alias("words"))
    histogram = by_count.orderBy(F.desc("count")).limit(max_words).toArrow()
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    is_frequent = (
        F.col("count") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    )
    return (
        eligible.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _initialize_hmm(
    unigram_probs: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize with sticky transitions and randomly perturbed emissions, so the states separate in few iterations."""
    emission_noise = np.exp(
        np.random.default_rng(seed).normal(size=(states, len(unigram_probs)))
    )
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return HiddenMarkovModel.from_counts(
        np.column_stack([np.ones(states), transitions, unigram_probs * emission_noise])
    )


def _encode(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        symbols, lengths, _ = vocabulary.value.encode(batch["text"])
        yield pa.record_batch(
            [build_binary_array(symbols, lengths_to_offsets(lengths))], ["symbols"]
        )


def _compute_expected_counts(
    sequences: DataFrame, chain: HiddenMarkovModel, span: int
) -> np.ndarray:
    num_states, num_symbols = chain.emissions.shape
    names = [f"state_{state}" for state in range(num_states)]
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(chain)
    schema = ", ".join(["event long", *(f"{name} double" for name in names)])
    summed = (
        sequences.mapInArrow(partial(_run_e_step, broadcast_hmm, span, names), schema)
        .groupBy("event")
        .sum(*names)
        .toArrow()
    )
    broadcast_hmm.unpersist()
    counts = np.zeros((num_states, 1 + num_states + num_symbols))
    counts[:, summed["event"].to_numpy()] = [
        column.to_numpy() for column in summed.columns[1:]
    ]
    return counts


def _run_e_step(
    chain: Broadcast, span: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = 0
    for batch in slice_batches(
        map(partial(_split_sequences, span), batches), "symbols", _TRAINING_SLICE_BYTES
    ):
        data, offsets = get_buffers(batch["symbols"])
        counts += chain.value.expected_counts(
            data.view(_SYMBOL_DTYPE), np.diff(offsets) // _SYMBOL_DTYPE.itemsize
        )
    if np.any(counts):
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [events, *(state_counts[events] for state_counts in counts)],
            ["event", *names],
        )


def _split_sequences(span: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_buffers(batch["symbols"])
    span_bytes = span * _SYMBOL_DTYPE.itemsize
    num_spans = -(-np.diff(offsets) // span_bytes)
    starts = np.repeat(offsets[:-1], num_spans) + span_bytes * concat_ranges(
        np.zeros_like(num_spans), num_spans
    )
    return pa.record_batch(
        [build_binary_array(data, np.append(starts, len(data)))], ["symbols"]
    )


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, chain = model.value
    in_vocab_counts = np.where(
        np.arange(len(vocabulary.counts)) == _RARE, 0, vocabulary.counts
    )
    for batch in slice_batches(batches, "text"):
        symbols, lengths, rare_words = vocabulary.encode(batch["text"])
        starts = lengths_to_offsets(lengths)[:-1]
        rare_offsets = lengths_to_offsets(
            np.add.reduceat(symbols == _RARE, starts, dtype=np.int64)
        )
        columns = {
            "id": batch["id"],
            "n_tokens": lengths,
            "known": np.add.reduceat(
                (in_vocab_counts > 0)[symbols], starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(in_vocab_counts + 1)[symbols], starts
            ),
            "chain": chain.log10_likelihoods(symbols, lengths),
            "rare": pa.ListArray.from_arrays(rare_offsets.astype(np.int32), rare_words),
        }
        yield pa.record_batch(columns)
