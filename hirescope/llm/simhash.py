"""Near-duplicate detection with SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance k share at least 8 - k of their 8 (position, byte) terms. A single-term bucket
would hold 1/256 of the corpus, so index keys combine several terms, chosen so that any 8 - k shared terms contain a
complete key. Within each bucket, pairs sharing at least 8 - k terms are verified by exact Hamming distance, and the
task emits only the edges needed to connect them.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from hirescope.llm.batches import release_memory
from hirescope.llm.columns import document_key, pack_row, text_or_empty, unpack_row
from hirescope.scale.graphs import connected_components
from hirescope.scale.lookup import Lookup, lookup_join, bloom_filter_join
from hirescope.session import materialize_to_parquet

_SEED = 42
_FINGERPRINT_BYTES = 8
_KEY_BYTES = 4
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    longest_list: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, fingerprint, component_id)`` per row, labelling each connected component with its smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Index buckets larger than
    ``longest_list`` are split on additional bits, which affects performance but not the result.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. Duplicate input rows produce
    duplicate output rows, a null id is never the label of a group with a non-null id, and empty input returns no
    rows. Long texts are not truncated. Other columns are ignored.
    """
    groups = _assign_groups(
        docs, shingle_words, max_distance, longest_list, id_column, text_column
    )
    return groups.select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    longest_list: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_groups`` group: the one with the smallest id.

    Ties on id are broken by a hash of the text. If both match, an arbitrary row is kept.
    Rows are selected by key only, so the text of a document without duplicates is rarely shuffled.
    """
    groups = _assign_groups(
        docs, shingle_words, max_distance, longest_list, id_column, text_column
    )
    is_later = F.bool_or(F.col("document") != F.col("first")).alias("is_later")
    key_stats = groups.groupBy("document").agg(is_later, F.count("*").alias("rows"))
    duplicate_keys = Lookup.of(key_stats.where("is_later OR rows > 1"))
    repeated_first_keys = Lookup.of(
        duplicate_keys.frame.where("NOT is_later").select("document")
    )

    keyed = pack_row(docs, document=document_key(id_column, text_column))
    deduplicated = bloom_filter_join(
        keyed,
        duplicate_keys.select("document"),
        ["document"],
        "left_anti",
        null_safe=False,
    )
    if repeated_first_keys.row_count:
        exact_duplicates = bloom_filter_join(
            keyed, repeated_first_keys, ["document"], "left_semi", null_safe=False
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["document"])
        )
    return unpack_row(deduplicated)


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting repeats. ASCII letters
    are lowercased first. A text shorter than a shingle forms one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, longest_list: int = 512
) -> DataFrame:
    """Return ``(source, target)`` edges spanning each near-duplicate component of distinct ``fingerprint`` values."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES or longest_list < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {_FINGERPRINT_BYTES - 1}, and longest_list at least 2 to that power"
        )
    masks = build_index_masks(max_distance)
    entries = _build_index_entries(fingerprints, _mask_array(masks))
    buckets = None
    while masks:
        bucket_sizes = entries.groupBy("mask", "key").count()
        oversized_buckets = Lookup.of(
            bucket_sizes.where(F.col("count") > longest_list).drop("count")
        )
        small_bucket_entries, masks = entries, []
        if oversized_buckets.row_count:
            small_bucket_entries = lookup_join(
                entries,
                oversized_buckets,
                ["mask", "key"],
                "left_anti",
                null_safe=False,
            )
            masks = [
                row.mask
                for row in oversized_buckets.frame.select("mask").distinct().collect()
            ]
            oversized_entries = lookup_join(
                entries,
                oversized_buckets,
                ["mask", "key"],
                "left_semi",
                null_safe=False,
            )
            refined_masks = _mask_map(
                {mask: _refine_mask(mask, max_distance) for mask in masks}
            )
            entries = materialize_to_parquet(
                _build_index_entries(
                    oversized_entries, refined_masks[F.col("mask")]
                ).distinct()
            )
        new_buckets = small_bucket_entries.groupBy("mask", "key").agg(
            F.collect_list("fingerprint").alias("members")
        )
        buckets = new_buckets if buckets is None else buckets.unionByName(new_buckets)
    candidate_buckets = buckets.where(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_generate_bucket_edges, max_distance), "source long, target long"
    )


def build_index_masks(max_distance: int) -> list[int]:
    """Return bit masks of byte positions such that any ``8 - max_distance`` positions contain at least one mask.

    For a distance of three, this gives 14 masks of four positions each.
    """
    key_bytes = max(1, min(_KEY_BYTES, _FINGERPRINT_BYTES - 1 - max_distance))
    candidates = [
        set(candidate)
        for candidate in combinations(range(_FINGERPRINT_BYTES), key_bytes)
    ]
    uncovered = [
        set(positions)
        for positions in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        masks.append(_to_signed_int64(sum(0xFF << 8 * position for position in best)))
    return masks


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    longest_list: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(document, fingerprint, first)`` per row. Fingerprints are deduplicated before the search."""
    fingerprint_col = simhash_fingerprint(
        text_or_empty(text_column), shingle_words
    ).alias("fingerprint")
    fingerprints = materialize_to_parquet(
        docs.select(
            document_key(id_column, text_column).alias("document"), fingerprint_col
        )
    )
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, longest_list)
    )

    with_components = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_components.where("copies > 1 OR component IS NOT NULL")
    duplicates = materialize_to_parquet(
        duplicates.select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    labels = lookup_join(
        duplicates.drop("first"), representatives, ["component"], null_safe=False
    ).drop("component")
    labelled = lookup_join(
        fingerprints, labels, ["fingerprint"], "left", null_safe=False
    )
    return labelled.withColumn("first", F.coalesce("first", "document"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingle_count = len(words) - shingle_size + 1
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(shingle_size)
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, len(bit_counts))
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "big", signed=True
    )


def _build_index_entries(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into ``max_distance + 1`` parts and return ``mask`` extended with each part.

    By the pigeonhole principle, fingerprints within ``max_distance`` match on at least one whole part.
    """
    unmasked_bits = [
        1 << bit for bit in range(8 * _FINGERPRINT_BYTES) if not mask >> bit & 1
    ]
    return [
        _to_signed_int64(mask | sum(unmasked_bits[part :: max_distance + 1]))
        for part in range(max_distance + 1)
    ]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _mask_array(masks: Sequence[int]) -> Column:
    return F.array(*(F.lit(mask).cast("long") for mask in masks))


def _mask_map(refined_masks: Mapping[int, Sequence[int]]) -> Column:
    entries = (
        f"{mask}L, array({', '.join(f'{child}L' for child in children)})"
        for mask, children in refined_masks.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def _generate_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_spanning_edges(members.values.to_numpy(), max_distance)
            for members in batch["members"]
        ]
        if edges:
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["source", "target"]
            )


def _find_spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Link each bucket member to the smallest member of its component, giving fewer edges than members."""
    members = np.sort(members)
    shared_bytes = np.zeros((len(members), len(members)), np.uint8)
    for byte_column in members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T:
        shared_bytes += byte_column[:, None] == byte_column
    left, right = np.nonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
    within_distance = (
        np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
        <= max_distance
    )
    left = left[within_distance]
    right = right[within_distance]

    roots = np.arange(len(members))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    return np.stack([members, members[roots]])[:, roots != np.arange(len(members))]
