"""Pack documents into training sequences that each follow a target source mixture."""

from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from hirescope.llm.batches import (
    build_binary_array,
    get_buffers,
    slice_batches,
    lengths_to_offsets,
)
from hirescope.llm.columns import quoted_col, text_or_empty
from hirescope.llm.round_robin import DeficitRoundRobin
from hirescope.llm.tokenization import token_id_dtype, worker_encoder
from hirescope.scale.sequences import with_group_positions, assign_range_slices
from hirescope.session import materialize_to_parquet

_CHUNK_NUMERIC_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    packet: int = 16,
    max_queues: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Split documents into chunks that fill sequences of ``window`` tokens. Only the last sequence may be shorter.

    Returns ``(id, source, start, length, doc_tokens, sequence_id, offset, ids)`` per chunk, with ``ids`` as
    little-endian unsigned 32-bit integers. Each document is encoded with the tokenizer at ``tokenizer_path`` and
    terminated with ``end_id``.

    Documents are queued by source and shuffled by ``seed``, and deficit round-robin serves the queues in packets of
    ``packet`` tokens. ``shares`` sets the fraction of each window for the listed sources; the rest is divided among the
    others in proportion to their token counts, so by default every window matches the corpus mixture. The share of an
    exhausted source is redistributed. Sources that are neither listed nor among the ``max_queues`` largest use a single
    shared queue.

    A null or empty text encodes to just ``end_id``, and a null source uses the shared queue. Every row is packed,
    including duplicates and rows with a null id. Long texts span multiple sequences, empty input gives no chunks, and
    other columns are ignored. The result does not depend on how the input is partitioned.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or packet < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window, packet and shares must be positive, and the shares add up to at most 1"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    stored_type = token_id_dtype(Tokenizer.from_str(definition), end_id)

    doc_id = quoted_col(id_column)
    source = quoted_col(source_column).cast("string")
    text = text_or_empty(text_column)
    shuffle_key = F.xxhash64(F.lit(seed), doc_id, source, text)
    texts = docs.select(
        doc_id.alias("id"),
        source.alias("source"),
        shuffle_key.alias("draw"),
        text.alias("text"),
    )
    encode = partial(
        _encode, docs.sparkSession.sparkContext.broadcast(definition), end_id
    )
    encoded = texts.mapInArrow(
        encode,
        StructType(texts.schema.fields[:3]).add("tokens", "long").add("ids", "binary"),
    )
    encoded = materialize_to_parquet(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )

    sources, queue_sizes = _plan_queues(encoded, list(shares), max_queues)
    mixer = DeficitRoundRobin(
        queue_sizes,
        _compute_queue_shares([None, *sources], queue_sizes, shares),
        window,
        packet,
    )
    queue = F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(0),
    )
    queued = assign_range_slices(
        encoded.select("row", "draw", "tokens", queue.alias("queue")),
        ["queue"],
        ["draw", "row"],
    )
    positions = with_group_positions(
        queued, ["queue"], ["draw", "row"], weight="tokens"
    ).select("row", "queue", "preceding")

    schema = StructType(
        [
            *texts.schema.fields[:2],
            *(StructField(name, LongType()) for name in _CHUNK_NUMERIC_FIELDS),
        ]
    )
    chunks = encoded.join(positions, "row").mapInArrow(
        partial(_split_into_chunks, mixer, stored_type), schema.add("ids", "binary")
    )
    return chunks.toDF(id_column, source_column, *_CHUNK_NUMERIC_FIELDS, "ids")


def assemble_sequences(
    chunks: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks in order and pad to ``window`` ids, returning ``(sequence_id, length, piece_offsets, ids)``."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def _plan_queues(
    encoded: DataFrame, named_sources: list[str], max_queues: int
) -> tuple[list[str], list[int]]:
    """Return the sources that get a dedicated queue, and the token count of each queue with the shared queue first."""
    totals = (
        encoded.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    ranked = totals.orderBy(
        F.col("source").isin(named_sources).desc(), F.desc("tokens"), "source"
    )
    dedicated_sizes = dict(
        sorted(ranked.limit(len(named_sources) + max_queues).collect())
    )
    total_tokens = encoded.agg(F.sum("tokens")).first()[0] or 0
    return list(dedicated_sizes), [
        total_tokens - sum(dedicated_sizes.values()),
        *dedicated_sizes.values(),
    ]


def _compute_queue_shares(
    sources: list[str | None], sizes: list[int], shares: Mapping[str, float]
) -> np.ndarray:
    remaining_share = max(1 - sum(shares.values()), 0)
    unlisted_tokens = (
        sum(size for source, size in zip(sources, sizes) if source not in shares) or 1
    )
    weights = np.array(
        [
            shares.get(source, remaining_share * size / unlisted_tokens)
            for source, size in zip(sources, sizes)
        ]
    )
    return weights / (weights.sum() or 1)


def _encode(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        ids, offsets = worker_encoder(definition, end_id).encode(batch["text"])
        with_counts = batch.drop_columns("text").append_column(
            "tokens", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("ids", build_binary_array(ids, offsets))


def _split_into_chunks(
    mixer: DeficitRoundRobin, stored_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        queues, queue_offsets, token_counts = (
            batch[name].to_numpy() for name in ("queue", "preceding", "tokens")
        )
        runs = mixer.place(queues, queue_offsets, token_counts)
        ids = get_buffers(batch["ids"])[0].view(stored_type).astype("<u4")
        numeric_columns = (
            runs.start,
            runs.length,
            token_counts[runs.document],
            *np.divmod(runs.position, mixer.window),
        )
        metadata = batch.select(["id", "source"]).take(runs.document)
        columns = [
            *metadata.columns,
            *numeric_columns,
            build_binary_array(ids, lengths_to_offsets(runs.length)),
        ]
        yield pa.record_batch(columns, ["id", "source", *_CHUNK_NUMERIC_FIELDS, "ids"])
