"""Tests for sequence packing: token IDs against the tokenizer library, and scheduling against a round-robin simulation."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirescope.llm.batches import lengths_to_starts
from hirescope.llm.inputs import resolve_tokenizer_path
from hirescope.llm.packing import assemble_sequences, pack_documents
from hirescope.llm.round_robin import CREDITS_PER_TOKEN, DeficitRoundRobin
from hirescope.llm.tokenization import Encoder
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)


def packed(df, **options):
    return pack_documents(df, resolve_tokenizer_path(), end_id=1, **options)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    fragments = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "ll",
        "é",
        "日",
    ]
    fragments += ["\U0001f680", "the", "1", "!", ",", ".", "Z", "<|endoftext|>", "\x00"]
    rng = random.Random(5)
    path = resolve_tokenizer_path(name=name)
    encoder = Encoder(Path(path).read_text(), 1)
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (400, 400, 1):
        texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts]).slice(1))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, max_examples=150, database=None)
@given(
    queues=st.lists(
        st.tuples(st.lists(st.integers(1, 60), max_size=5), st.integers(1, 30)),
        min_size=1,
        max_size=5,
    ),
    window=st.integers(1, 40),
    packet=st.integers(1, 9),
)
def test_closed_form_schedule_matches_round_robin_simulation(queues, window, packet):
    weights = np.array([weight for _, weight in queues])
    scheduler = DeficitRoundRobin(
        [sum(lengths) for lengths, _ in queues], weights / weights.sum(), window, packet
    )
    pending_tokens = [
        [
            (queue, document, token)
            for document, length in enumerate(lengths)
            for token in range(length)
        ]
        for queue, (lengths, _) in enumerate(queues)
    ]
    served_tokens, deficits = [], [0] * len(queues)
    while any(pending_tokens):
        for queue, tokens in enumerate(pending_tokens):
            deficits[queue] += scheduler.quanta[queue]
            while tokens and deficits[queue] >= packet * CREDITS_PER_TOKEN:
                deficits[queue] -= packet * CREDITS_PER_TOKEN
                served_tokens += tokens[:packet]
                del tokens[:packet]

    tokens_by_position = {}
    for queue, (lengths, _) in enumerate(queues):
        lengths = np.array(lengths, np.int64)
        for document, start, length, position in zip(
            *scheduler.place(
                np.full(len(lengths), queue), lengths_to_starts(lengths), lengths
            )
        ):
            assert position // window == (position + length - 1) // window
            tokens_by_position.update(
                {
                    position + offset: (queue, document, start + offset)
                    for offset in range(length)
                }
            )
    assert tokens_by_position == dict(enumerate(served_tokens))


def test_chunks_reconstruct_documents_and_fill_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    df = make_documents_df(
        spark,
        [(n, text, None, [None, "a", "b", "c"][n % 4]) for n, text in enumerate(texts)],
    )
    chunks_df = packed(df, window=100, max_queues=2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(
        to_dicts(chunks_df), key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        token_ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        assert (chunk["start"], chunk["length"]) == (
            len(tokens_by_doc[chunk["doc_id"]]),
            len(token_ids),
        )
        assert chunk["offset"] == len(sequences[chunk["sequence_id"]])
        tokens_by_doc[chunk["doc_id"]] += token_ids
        sequences[chunk["sequence_id"]] += token_ids
    assert tokens_by_doc == {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for n, text in enumerate(texts)
    }
    assert {
        len(sequences[sequence_id]) for sequence_id in range(len(sequences) - 1)
    } == {100}

    for row in to_dicts(assemble_sequences(chunks_df, window=100, pad_id=7)):
        padding = [7] * (100 - row["length"])
        assert (
            np.frombuffer(row["ids"], "<u4").tolist()
            == sequences[row["sequence_id"]] + padding
        )


def test_windows_match_target_mixture_regardless_of_partitioning(spark, strained):
    rows = [
        (doc_id, generate_text(doc_id, 50), None, "abc"[doc_id % 3])
        for doc_id in range(150)
    ]
    options = {"window": 200, "packet": 4, "shares": {"a": 0.61, "b": 0.3}}
    chunks_df = packed(make_documents_df(spark, rows), **options)
    assert_same_rows(
        packed(make_documents_df(strained, rows).repartition(5), **options), chunks_df
    )

    token_counts = Counter()
    for chunk in to_dicts(chunks_df.where("sequence_id < 30")):
        token_counts[chunk["sequence_id"], chunk["source"]] += chunk["length"]
    for source, target in {"a": 122, "b": 60, "c": 18}.items():
        assert all(
            abs(token_counts[sequence_id, source] - target) <= 8
            for sequence_id in range(30)
        )
        assert (
            abs(
                sum(token_counts[sequence_id, source] for sequence_id in range(30))
                - 30 * target
            )
            <= 8
        )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        make_documents_df(spark, [(7, "the"), (7, "the"), (None, None)]),
        "ids",
        "row",
        "offset",
    )
    assert_same_rows(
        packed(df).select("doc_id", "doc_tokens", "sequence_id"),
        [(7, 2, 0), (7, 2, 0), (None, 1, 0)],
    )
    assert packed(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="shares"):
        packed(df, shares={"a": 0.7, "b": 0.7})
