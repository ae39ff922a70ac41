"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirescope.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    build_fingerprint_edges,
    build_index_masks,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, count_shuffled_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.rows import frame


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(seed, 400)} {generate_text((seed, variant), variant)}"
        for seed in range(6)
        for variant in range(8)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper(), texts[9].replace(" ", "\n\t")]
    fingerprints = [reference_simhash(text) for text in texts]
    near_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 3
    ]
    group_ids = reference_components(range(len(texts)), near_pairs)
    expected = [
        (doc_id, fingerprint, group_ids[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)), expected
    )
    assert any(fingerprints[left] != fingerprints[right] for left, right in near_pairs)


def test_fingerprints_long_text_without_truncation(spark):
    text = generate_text(1, 70_000)
    assert make_documents_df(spark, [text]).select(
        simhash_fingerprint(F.col("text"))
    ).first()[0] == reference_simhash(text)


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_index_mask_excludes_all_differing_bytes(max_distance):
    masks = build_index_masks(max_distance)
    for positions in combinations(range(8), max_distance):
        assert any(
            not mask & sum(0xFF << 8 * position for position in positions)
            for mask in masks
        )
    assert max_distance != 3 or len(masks) == 14


@pytest.mark.parametrize("max_distance, longest_list", [(3, 512), (3, 40), (1, 4)])
def test_dense_cluster_components_are_exact_even_when_buckets_are_split(
    spark, max_distance, longest_list
):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64) | 1 << 63
    bit_flips = [rng.sample(range(64), rng.randint(0, 6)) for _ in range(300)]
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    df = frame(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = to_sorted_tuples(build_fingerprint_edges(df, max_distance, longest_list))
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(strained):
    skewed_text = generate_text(1)
    duplicate_id_text = generate_text(2)
    null_id_text = generate_text(3)
    rows = [(doc_id, skewed_text) for doc_id in range(70, 10, -1)] + [
        (None, skewed_text),
        (5, duplicate_id_text),
        (5, duplicate_id_text),
        (None, null_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_documents_df(strained, rows), "document", "first")
    )
    expected = [(11, skewed_text), (5, duplicate_id_text), (None, null_id_text)]
    assert_same_rows(
        deduplicated_df.drop("lang", "source", "n_chars"),
        [(*row, "document", "first") for row in expected],
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(
        with_extra_columns(
            make_documents_df(spark, [(3, ""), (3, ""), (None, None)]), "fingerprint"
        )
    )
    assert_same_rows(groups_df, [(3, 0, 3), (3, 0, 3), (None, 0, 3)])
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_deduplication_does_not_shuffle_texts(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [generate_text(i % 40) for i in range(50)])
    )
    assert (
        sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(40))
        and count_shuffled_rows(deduplicated_df) == 0
    )
