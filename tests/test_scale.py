"""Tests that compare the skew-resistant operators with naive reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirescope.scale import graphs, pairs, sequences, similarity
from hirescope.scale.lookup import Lookup, lookup_join, bloom_filter_join
from hirescope.scale.ranking import newest_per_key
from hirescope.scale.similarity import nearest_neighbours
from tests import brute_force
from tests.comparing import assert_same_rows, count_shuffled_rows, to_sorted_tuples
from tests.conftest import LARGE_DATA_SETTINGS, create_session
from tests.rows import frame


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("equals", ["=", "<=>"])
def test_salted_join_matches_plain_join(strained, how, equals):
    df = frame(
        strained,
        "key string, n int",
        [(key, n) for n, key in enumerate(["hot", None] * 70 + ["a", "b"])],
    )
    lookup_df = frame(
        strained,
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)],
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.expr(f"key {equals} other"), how
    ).drop("other")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, null_safe=equals == "<=>"), expected_df
    )


def test_salted_join_spreads_identical_rows_across_partitions(strained):
    df = strained.range(0, 3200, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = lookup_join(df, strained.range(3).toDF("key"), ["key"])
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1600
    )


def test_salted_join_spreads_hot_key_from_single_input_partition(strained):
    df = strained.range(0, 3200, numPartitions=1).select(
        (F.col("id") * 0).alias("key"), "id"
    )
    joined_df = lookup_join(df, strained.range(3).toDF("key"), ["key"])
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1600
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "equals, filter_bytes", [("=", "3200"), ("<=>", "3200"), ("<=>", "0")]
)
def test_bloom_filter_join_matches_plain_join_regardless_of_saturation(
    spark, how, equals, filter_bytes
):
    session = create_session(
        spark, {**LARGE_DATA_SETTINGS, "spark.hirescope.broadcastBytes": filter_bytes}
    )
    keys = [*range(-500, 500), *[7, 8, None] * 30]
    df = frame(session, "key int, n int", [(key, n) for n, key in enumerate(keys)])
    lookup_df = frame(
        session,
        "key long, value int",
        [(key, n) for n, key in enumerate([*range(-700, 700, 7), 7, None])],
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.expr(f"key {equals} other"), how
    ).drop("other")
    assert_same_rows(
        bloom_filter_join(df, lookup_df, ["key"], how, null_safe=equals == "<=>"),
        expected_df,
    )


def test_bloom_filter_join_shuffles_few_unmatched_rows(spark):
    session = create_session(
        spark, {**LARGE_DATA_SETTINGS, "spark.hirescope.broadcastBytes": "3200"}
    )
    lookup_df = session.range(0, 20_000, 100).selectExpr("id", "-id AS value")
    joined_df = bloom_filter_join(session.range(20_000), lookup_df, ["id"], "left")
    assert (
        len(joined_df.collect()) == 20_000
        and 400 <= count_shuffled_rows(joined_df) < 600
    )


def test_lookup_is_broadcast_only_if_measured_size_fits_threshold(spark):
    session = create_session(spark, {"spark.hirescope.broadcastBytes": "1000"})
    small, large = (
        Lookup.of(frame(session, "texts array<string>", [(["x" * size],)]))
        for size in (10, 2000)
    )
    assert (small.row_count, small.fits_broadcast, large.fits_broadcast) == (
        1,
        True,
        False,
    )


def test_newest_per_key_keeps_whole_row_and_breaks_ties_by_content(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", None, "zz"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    latest_df = newest_per_key(
        frame(spark, "key string, time int, value string", rows), ["key"], ["time"]
    )
    assert_same_rows(latest_df, [("a", 2, None), (None, 1, "y")])


def test_group_positions_across_range_slices_match_window_functions(strained):
    keys = [None] * 30 + ["hot"] * 200 + [*"abcxyz"]
    df = frame(strained, "key string, n int", [(key, n) for n, key in enumerate(keys)])
    positions_df = sequences.with_group_positions(
        sequences.assign_range_slices(df, ["key"], ["n"]), ["key"], ["n"], carry=["n"]
    )
    assert (
        positions_df.where("key = 'hot'")
        .select(sequences.SLICE_COLUMN)
        .distinct()
        .count()
        == 4
    )

    window = Window.partitionBy("key").orderBy("n")
    position_cols = F.row_number().over(window) - 1, F.count("*").over(
        Window.partitionBy("key")
    )
    expected_df = df.select(
        "*", *position_cols, F.lag("n").over(window), F.lead("n").over(window)
    )
    lag_lead_cols = F.col("previous.n").alias("before"), F.col("next.n").alias("after")
    assert_same_rows(
        positions_df.select("key", "n", "preceding", "group_total", *lag_lead_cols),
        expected_df,
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "a", "b", None]), st.integers(-9, 30).map(float)
        ),
        min_size=20,
    )
)
def test_quantiles_are_exact(strained, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    quantiles = {"least": 0.0, "lower": 0.25, "median": 0.5, "most": 1.0}
    values_df = frame(
        strained, "key string, value double", [*rows, ("a", None), ("none", None)]
    )
    expected = [
        (
            key,
            len(group),
            sum(group) / len(group),
            *np.quantile(group, [*quantiles.values()]).tolist(),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        sequences.exact_quantiles(values_df, ["key"], "value", quantiles), expected
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(150)]
    star = [("s0500", f"s{n:04}") for n in range(1000)]
    components_df = graphs.connected_components(
        frame(spark, "source string, target string", chain + star + [("x", "x")])
    )
    expected = [(f"c{n:04}", "c0000", 151) for n in range(151)] + [
        (leaf, "s0000", 1000) for _, leaf in star
    ]
    assert_same_rows(components_df, expected)


def test_basket_pair_counts_match_self_join_across_blocks(spark):
    rng = random.Random(1)
    keys = [rng.choice(["hot", f"b{n // 2}"]) for n in range(60)]
    rows = [(key, rng.sample("abcdefghijklmn", rng.randint(0, 5))) for key in keys]
    exploded = [(basket, item) for basket, items in rows for item in items]
    expected = Counter(
        (a, b)
        for basket_a, a in exploded
        for basket_b, b in exploded
        if basket_a == basket_b and a < b
    )
    baskets_df = frame(spark, "id string, items array<string>", rows)
    pair_counts_df = pairs.count_pairs_in_baskets(
        baskets_df, "id", F.col("items"), block=3
    )
    assert_same_rows(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


@pytest.mark.parametrize(
    "vocabulary, lengths, threshold",
    [
        (10, (1, 5), 0.5),
        (30, (20, 26), 0.7),
        (25, (1, 14), 0.3),
        (400, (260, 300), 0.55),
    ],
    ids=[
        "crowded buckets",
        "long sets that are all alike",
        "mixed lengths",
        "very long sets",
    ],
)
def test_nearest_neighbours_are_exact(spark, vocabulary, lengths, threshold):
    rng = random.Random(2)
    all_items = [f"i{n}" for n in range(vocabulary)]
    sets = {
        f"set{n}": set(rng.sample(all_items, rng.randint(*lengths))) for n in range(250)
    }
    sets |= {f"copy{n}": sets["set0"] for n in range(120)} | {"alone": {"unique"}}
    members_df = frame(
        spark,
        "id string, item string",
        [(name, item) for name, items in sets.items() for item in items] * 2,
    )
    neighbours_df = nearest_neighbours(members_df, 3, threshold, sets_per_task=24)
    brute_force.assert_nearest_neighbours(
        to_sorted_tuples(neighbours_df), sets, 3, threshold
    )


def test_finds_neighbours_that_share_only_frequent_items(spark):
    sets = {f"set{n}": {"a", "b", f"own{n}"} for n in range(40)} | {
        "core": {"a", "b"},
        "half": {"a"},
    }
    members_df = frame(
        spark,
        "id string, item string",
        [(name, item) for name, items in sets.items() for item in items],
    )
    brute_force.assert_nearest_neighbours(
        to_sorted_tuples(nearest_neighbours(members_df, 3, 0.5, sets_per_task=8)),
        sets,
        3,
        0.5,
    )


def test_long_sets_sharing_one_frequent_item_avoid_all_pairs_comparison(spark):
    item_expr = "explode(transform(sequence(0, 249), n -> string(if(n = 0, -1, pmod(hash(id % 1999, n), 2000000)))))"
    members_df = spark.range(2000).selectExpr(
        "string(id) AS id", f"{item_expr} AS item"
    )
    large_set_df = spark.range(100_000).selectExpr(
        "'giant' AS id", "string(id - 1) AS item"
    )
    assert_same_rows(
        nearest_neighbours(members_df.union(large_set_df), 5, 0.5),
        [("0", 1, "1999", 1.0), ("1999", 1, "0", 1.0)],
    )


def test_dense_sets_are_shuffled_once_per_prefix_item(spark):
    rng, num_sets = random.Random(3), 12_000
    rows = [(n, [str(n)], 8, sorted(rng.sample(range(22), 8))) for n in range(num_sets)]
    sets = Lookup.of(
        frame(spark, "set long, ids array<string>, size int, items array<long>", rows)
    )
    candidates_df = similarity._find_similar_sets(
        sets, 3, 0.5, similarity._SETS_PER_TASK
    )
    # Each set is sent to five buckets, and each bucket returns at most three neighbours for it.
    assert (
        3 * num_sets <= len(candidates_df.collect()) <= 15 * num_sets
        and count_shuffled_rows(candidates_df) == 5 * num_sets
    )


@pytest.mark.parametrize(
    "vocabulary, lengths, threshold",
    [(10, (1, 6), 0.5), (30, (20, 26), 0.7), (60, (1, 9), 0.3), (8, (1, 8), 1.0)],
    ids=["short sets", "long sets that are all alike", "rare items", "equal sets only"],
)
def test_buckets_split_within_task_return_exact_top_k_ids(
    spark, monkeypatch, vocabulary, lengths, threshold
):
    monkeypatch.setattr(similarity, "_FEW_SETS", 8)
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    )
    rng = random.Random(4)
    all_items = [f"i{n}" for n in range(vocabulary)]
    sets = {
        f"set{n}": set(rng.sample(all_items, rng.randint(*lengths))) for n in range(600)
    }
    members_df = frame(
        session,
        "id string, item string",
        [(name, item) for name, items in sets.items() for item in items],
    )
    expected = []
    for name, items in sets.items():
        ranked = sorted(
            (-len(items & sets[other]) / len(items | sets[other]), other)
            for other in sets
            if other != name
        )
        top_k = [
            (other, -neg_jaccard)
            for neg_jaccard, other in ranked[:3]
            if -neg_jaccard >= threshold
        ]
        expected += [
            (name, rank, *neighbour) for rank, neighbour in enumerate(top_k, 1)
        ]
    assert_same_rows(nearest_neighbours(members_df, 3, threshold), expected)


def test_buckets_with_many_long_sets_are_flagged_as_oversized(spark):
    bucket_specs = [
        ("short", 30_000, 4),
        ("long", 3000, 15),
        ("few long", 100, 40),
        ("few long", 30_000, 4),
    ]
    bucket_specs += [("many long", 10_000, 30), ("many long", 30_000, 2)]
    bucketed_df = frame(
        spark, "bucket string, sets int, items int", bucket_specs
    ).selectExpr(
        "'' AS parent",
        "0 AS crowd",
        "bucket",
        "sequence(1, items) AS rest",
        "explode(sequence(1, sets))",
    )
    assert_same_rows(
        similarity._find_oversized_buckets(bucketed_df, 100_000).select("bucket"),
        [("long",), ("many long",)],
    )
