"""Exact k-nearest-neighbour search over sets by Jaccard similarity, without an all-pairs comparison.

Similar sets have similar sizes, so each set first drops the items that no set of comparable size shares. Sets that are
then identical are deduplicated, and their items are sorted by ascending frequency. Two sets can reach the threshold
only if their prefixes share an item (prefix filtering; Bayardo, Ma and Srikant, 2007), so each set is assigned to one
*bucket* per prefix item, together with its suffix (the items after that one). A small bucket is scored with one matrix
multiplication. A larger one is split recursively on the next shared item. Its smallest sets also become candidates for
its members, since they are at least as similar as any neighbour that shares no further items. The cost per set is
therefore bounded for sets of bounded length.

Every split replicates sets, and more sets require more splits. Spark therefore splits only *oversized* buckets, whose
sets are too numerous or too long for one task. Other buckets are split within their task, without another shuffle, and
each task emits only the top-k neighbours of each set.

A bucket ignores the items that its members skipped, so it may underestimate a pair's similarity. The result is still
exact: the bucket of a pair's first shared items scores it correctly, and emits either that pair or enough neighbours
that are at least as similar.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.scale.ranking import top_n_per_group
from hirescope.session import checkpoint, choose_partition_count

# Maximum bucket size that a single task splits locally.
_SETS_PER_TASK = 2**20
_SETS_PER_PRODUCT = 2048
_COLUMNS_PER_PRODUCT = 4096
# For up to this many sets, a brute-force comparison with the whole bucket is cheaper than splitting it.
_FEW_SETS = 256
_SETS_PER_PARTITION = 50_000
# Floating-point tolerance, so that a bound such as 0.7 * 10 does not round to the wrong integer.
_SLACK = 1e-4

_TILE_COLUMNS = ("bucket", "tile", "set", "ids", "size", "rest")


def nearest_neighbours(
    df: DataFrame, k: int, threshold: float, *, sets_per_task: int = _SETS_PER_TASK
) -> DataFrame:
    """Return each ID's ``k`` most similar IDs at or above ``threshold``, as ``(source, rank, target, similarity)``.

    ``df`` has string columns ``(id, item)`` and may contain duplicates. Tie-breaking is unspecified.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets_df = checkpoint(
        df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.collect_set("item").alias("items"))
    )
    # Two similar sets always fall in the same or adjacent size classes.
    size_class = F.floor(F.log("size") / (_SLACK - math.log(threshold)))
    items_df = sets_df.select(
        "id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    items_df = items_df.withColumn("size_class", size_class)
    encoded_df = lookup_join(
        items_df,
        _encode_shared_items(items_df),
        ["item", "size_class"],
        null_safe=False,
    )
    arrays_df = checkpoint(
        encoded_df.groupBy("id", "size").agg(
            F.sort_array(F.collect_list("code")).alias("items")
        )
    )
    return _find_array_neighbours(arrays_df, k, threshold, sets_per_task)


def _unique_id_column(name: str) -> Column:
    return F.monotonically_increasing_id().alias(name)


def _explode_target_ids() -> Column:
    return F.explode("ids").alias("target")


def _encode_shared_items(items_df: DataFrame) -> DataFrame:
    """Return ``(item, size_class, code)`` for items shared by sets of similar size. Rarer items get lower codes."""
    class_counts_df = items_df.groupBy("item", "size_class").count()
    count_by_class = F.map_from_entries(
        F.collect_list(F.struct("size_class", "count"))
    ).alias("holders")
    shared_df = (
        class_counts_df.groupBy("item")
        .agg(F.sum("count").alias("total"), count_by_class)
        .where("total > 1")
    )
    encoded_df = shared_df.orderBy("total", "item").select(
        "item", "holders", _unique_id_column("code")
    )
    classes_df = encoded_df.withColumn("size_class", F.explode(F.map_keys("holders")))
    nearby_count = sum(
        F.coalesce(F.col("holders")[F.col("size_class") + offset], F.lit(0))
        for offset in (-1, 0, 1)
    )
    return classes_df.where(nearby_count > 1).select("item", "size_class", "code")


def _find_array_neighbours(
    df: DataFrame, k: int, threshold: float, sets_per_task: int
) -> DataFrame:
    """Find neighbours for the distinct sets in ``(id, size, items)`` rows, then join them back to every ID."""
    # Keep k + 1 representative IDs per set, since an ID is not its own neighbour.
    grouped = top_n_per_group(df, ["items", "size"], ["id"], k + 1).groupBy(
        "items", "size"
    )
    sets = Lookup.of(
        grouped.agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
            "*", _unique_id_column("set")
        )
    )

    dup_score = F.size("items") / (2 * F.col("size") - F.size("items"))
    dups_df = sets.frame.where(F.size("ids") > 1).select(
        "set", _explode_target_ids(), dup_score.alias("similarity")
    )
    candidates_df = (
        _find_similar_sets(sets, k, threshold, sets_per_task)
        .unionByName(dups_df)
        .where(F.col("similarity") >= threshold)
        .repartition(_choose_partition_count(sets), "set")
        .groupBy("set", "target")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_df = top_n_per_group(
        candidates_df, ["set"], [F.desc("similarity"), "target"], k + 1
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "target", "similarity")))
    knn_df = (
        top_df.groupBy("set")
        .agg(ranked.alias("best"))
        .join(sets.frame, "set")
        .select("items", "size", "best")
    )

    neighbours = F.slice(
        F.filter("best", lambda entry: entry["target"] != F.col("source")), 1, k
    )
    joined_df = lookup_join(
        df.withColumnRenamed("id", "source"), knn_df, ["items", "size"], null_safe=False
    )
    return joined_df.select(
        "source", F.posexplode(neighbours).alias("at", "entry")
    ).select(
        "source", (F.col("at") + 1).alias("rank"), "entry.target", "entry.similarity"
    )


def _find_similar_sets(
    sets: Lookup, k: int, threshold: float, sets_per_task: int
) -> DataFrame:
    """Return ``(set, target, similarity)`` candidates that include each set's ``k`` nearest IDs from other sets."""
    pending_df = sets.frame.select(
        "set",
        "ids",
        "size",
        F.array().cast("array<long>").alias("bucket"),
        F.lit(sets.row_count).alias("crowd"),
        F.col("items").alias("rest"),
        (F.size("items") - F.ceil(threshold * F.col("size") - _SLACK))
        .cast("int")
        .alias("may_skip"),
    ).where("may_skip >= 0")
    tile_dfs, candidate_dfs = [], []
    while True:
        split_df = _split_buckets(pending_df)
        oversized = Lookup.of(_find_oversized_buckets(split_df, sets_per_task))
        if not oversized.row_count:
            tile_dfs.append(_build_single_tiles(split_df))
            break

        unsplittable = Lookup.of(_find_unsplittable_buckets(oversized.frame))
        if unsplittable.row_count:
            unsplit_df = lookup_join(
                pending_df,
                unsplittable.renamed(parent="bucket"),
                ["bucket"],
                "left_semi",
            )
            tile_dfs.append(
                _build_block_tiles(unsplit_df, min(sets_per_task, _SETS_PER_PRODUCT))
            )
            split_df = lookup_join(split_df, unsplittable, ["parent"], "left_anti")

        sizes = oversized.select("bucket", "part").renamed(part="crowd")
        split_df = checkpoint(
            lookup_join(
                split_df.drop("parent", "crowd"),
                sizes,
                ["bucket"],
                "left",
                null_safe=False,
            )
        )
        pending_df = split_df.where(F.col("crowd").isNotNull())
        tile_dfs.append(_build_single_tiles(split_df.where(F.col("crowd").isNull())))
        candidate_dfs.append(_match_smallest_sets(pending_df, k, threshold))

    key = F.concat_ws(
        ",", F.array_append("bucket", F.col("tile")).cast("array<string>")
    )
    tiles_df = (
        reduce(DataFrame.unionByName, tile_dfs)
        .withColumns({"tile": key, "depth": F.size("bucket")})
        .drop("bucket")
    )
    # Sort members by their IDs so that tie-breaking is consistent across tasks.
    window = (
        Window.partitionBy("tile")
        .orderBy("ids")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scored_df = (
        tiles_df.repartition(_choose_partition_count(sets), "tile")
        .withColumn("members", F.count("*").over(window))
        .where("members > 1")
        .sortWithinPartitions("tile", "ids")
        .mapInArrow(
            _make_tile_scorer(k, threshold),
            "set long, target string, similarity double",
        )
    )
    return reduce(DataFrame.unionByName, candidate_dfs, scored_df)


def _choose_partition_count(sets: Lookup) -> int:
    """Scale partitions with the number of sets, since tiles and candidates are cheap to shuffle but CPU-intensive."""
    shuffle_partitions = int(
        sets.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        choose_partition_count(sets.frame),
        shuffle_partitions,
        math.ceil(sets.row_count / _SETS_PER_PARTITION),
    )


def _split_buckets(members_df: DataFrame) -> DataFrame:
    """Assign each member to one sub-bucket per item that could be the next one it shares with a neighbour."""
    prefix_items = F.posexplode(F.slice("rest", 1, F.col("may_skip") + 1)).alias(
        "skipped", "item"
    )
    updated_cols = {
        "parent": F.col("bucket"),
        "bucket": F.array_append("bucket", F.col("item")),
        "rest": F.slice("rest", F.col("skipped") + 2, F.col("size")),
        "may_skip": F.col("may_skip") - F.col("skipped"),
    }
    return (
        members_df.select("*", prefix_items)
        .withColumns(updated_cols)
        .drop("skipped", "item")
    )


def _find_oversized_buckets(split_df: DataFrame, sets_per_task: int) -> DataFrame:
    """Return buckets that exceed ``sets_per_task`` or contain enough long sets to cause a straggler task."""
    stats_df = split_df.groupBy("parent", "crowd", "bucket").agg(
        F.count("*").alias("part"),
        F.avg(F.size("rest")).alias("items_left"),
        F.count_if(F.size("rest") > math.log2(sets_per_task)).alias("long_sets"),
    )
    bucket_size = F.col("part")
    is_mostly_long = (bucket_size > _SETS_PER_PRODUCT) & (
        F.col("items_left") > F.log2(bucket_size)
    )
    has_many_long = F.pow("long_sets", 2) > bucket_size * _SETS_PER_PRODUCT
    return stats_df.where(
        (bucket_size > sets_per_task) | is_mostly_long | has_many_long
    )


def _find_unsplittable_buckets(oversized_df: DataFrame) -> DataFrame:
    """Return parent buckets of long, highly similar sets, which would keep splitting into barely smaller buckets."""
    saves_no_work = F.sum(F.pow(F.col("part") / F.col("crowd"), 2)) >= 1
    has_long_suffixes = F.max("items_left") > F.log2("crowd")
    flagged_df = oversized_df.groupBy("parent", "crowd").agg(
        (saves_no_work & has_long_suffixes).alias("futile")
    )
    return flagged_df.where("futile").select("parent")


def _build_single_tiles(members_df: DataFrame) -> DataFrame:
    return members_df.withColumn("tile", F.lit(0).cast("long")).select(*_TILE_COLUMNS)


def _build_block_tiles(members_df: DataFrame, sets_per_task: int) -> DataFrame:
    """Hash-partition each bucket into blocks and build one tile per block pair, to spread the work across tasks."""
    num_blocks = F.ceil(2 * F.col("crowd") / sets_per_task)
    block = F.pmod(F.xxhash64("ids"), num_blocks)
    df = members_df.withColumn(
        "other", F.explode(F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block))
    )
    return df.withColumn(
        "tile", F.least(block, "other") * num_blocks + F.greatest(block, "other")
    ).select(*_TILE_COLUMNS)


def _match_smallest_sets(members_df: DataFrame, k: int, threshold: float) -> DataFrame:
    """Pair each bucket's smallest sets with members short enough to reach the threshold on the bucket's items alone."""
    overlap = F.size("bucket")
    short_sets_df = members_df.where(overlap >= threshold * F.col("size") - _SLACK)
    smallest_df = top_n_per_group(short_sets_df, ["bucket"], ["size", "ids"], k + 1)
    candidates_df = smallest_df.select(
        "bucket", F.col("set").alias("other"), F.col("size").alias("other_size"), "ids"
    )
    pairs_df = lookup_join(
        short_sets_df.drop("ids"), candidates_df, ["bucket"], null_safe=False
    ).where("set <> other")
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    return pairs_df.select("set", _explode_target_ids(), similarity.alias("similarity"))


def _make_tile_scorer(
    k: int, threshold: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that finds each set's ``k`` nearest neighbours within its tile."""

    def expand_ranges(
        starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        range_idx = np.repeat(np.arange(len(starts)), lengths)
        return (
            range_idx,
            np.arange(len(range_idx))
            + (starts + lengths - lengths.cumsum())[range_idx],
        )

    def split_into_blocks(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + _SETS_PER_PRODUCT]
            for start in range(0, len(indices), _SETS_PER_PRODUCT)
        ]

    class Tile:
        """Top-k search state for one tile. Buckets are ``(set indices, suffix start offsets, depth)`` tuples."""

        def __init__(self, sizes: pa.Array, suffixes: pa.Array):
            lengths = pc.list_value_length(suffixes).to_numpy()
            self.sizes = sizes.to_numpy() * 1.0
            self.items = suffixes.flatten().to_numpy()
            self.ends = lengths.cumsum()
            self.partners = np.zeros((len(sizes), k), np.int32)
            self.similarity = np.zeros((len(sizes), k))
            self.starts = self.ends - lengths

        def search(self, depth: int) -> None:
            stack = [(np.arange(len(self.sizes)), self.starts, depth)]
            while stack:
                stack += reversed(self.split(stack.pop()))

        def bar(self, sets: np.ndarray) -> np.ndarray:
            """Return the minimum similarity that a new neighbour of each set must reach."""
            return np.maximum(self.similarity[sets, -1], threshold)

        def split(self, bucket: tuple) -> list[tuple]:
            """Score the inexpensive parts of the bucket and return the sub-buckets that still need processing."""
            sets, starts, depth = bucket
            sizes, ends = self.sizes[sets], self.ends[sets]
            suffix_lens = ends - starts
            min_overlap = self.bar(sets) * sizes - _SLACK
            # A set that has skipped too many items to improve its top k is only used as a candidate for other sets.
            queries = np.flatnonzero(depth + suffix_lens >= min_overlap)
            if len(queries) <= _FEW_SETS:
                self.compare(bucket, queries, np.arange(len(sets)))
                return []

            max_skips = (
                depth
                + suffix_lens
                - np.ceil(threshold * sizes - _SLACK).astype(np.int64)
            )
            set_idx, item_idx = expand_ranges(
                starts, np.minimum(max_skips + 1, suffix_lens)
            )
            item_order = np.argsort(self.items[item_idx], kind="stable")
            set_idx, item_idx = set_idx[item_order], item_idx[item_order]
            sub_starts = np.flatnonzero(np.diff(self.items[item_idx], prepend=-1))
            sub_sizes = np.diff(sub_starts, append=len(item_idx))
            if np.square(
                sub_sizes / len(sets)
            ).sum() >= 1 and suffix_lens.mean() > math.log2(len(sets)):
                self.compare(bucket, queries, np.arange(len(sets)))
                return []

            smallest = np.sort(np.argsort(sizes, kind="stable")[: k + 1])
            self.compare(bucket, np.flatnonzero(depth >= min_overlap), smallest)
            # Batch several small sub-buckets into one matrix multiplication.
            is_query = depth + ends[set_idx] - item_idx >= min_overlap[set_idx]
            is_large = sub_sizes > _FEW_SETS // 2
            small_idx = np.flatnonzero(~is_large & (sub_sizes > 1))
            for batch in np.split(
                small_idx,
                np.flatnonzero(np.diff(sub_sizes[small_idx].cumsum() // _FEW_SETS)) + 1,
            ):
                _, batch_idx = expand_ranges(sub_starts[batch], sub_sizes[batch])
                self.compare(
                    bucket,
                    np.unique(set_idx[batch_idx[is_query[batch_idx]]]),
                    np.unique(set_idx[batch_idx]),
                )
            large_slices = map(
                slice, sub_starts[is_large], (sub_starts + sub_sizes)[is_large]
            )
            return [
                (sets[set_idx[sub_slice]], item_idx[sub_slice] + 1, depth + 1)
                for sub_slice in large_slices
            ]

        def compare(
            self, bucket: tuple, queries: np.ndarray, candidates: np.ndarray
        ) -> None:
            """Score ``candidates`` against ``queries`` and update the top k. Both are sorted indices in the bucket."""
            sets, _, depth = bucket
            for rows, columns in product(
                split_into_blocks(queries), split_into_blocks(candidates)
            ):
                sources, targets = sets[rows], sets[columns]
                overlap = self.shared_items(bucket, rows, columns) + depth
                overlap[
                    np.intersect1d(
                        rows, columns, assume_unique=True, return_indices=True
                    )[1:]
                ] = 0
                union_size = np.add.outer(self.sizes[sources], self.sizes[targets])
                union_size -= overlap
                self.keep_best(
                    sources, targets, np.divide(overlap, union_size, out=union_size)
                )

        def shared_items(
            self, bucket: tuple, rows: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            sets, starts, _ = bucket
            members, inverse = np.unique(
                np.concatenate([rows, columns]), return_inverse=True
            )
            set_idx, item_idx = expand_ranges(
                starts[members], self.ends[sets[members]] - starts[members]
            )
            # Only items that occur more than once get a matrix column, and columns are processed in blocks.
            _, codes, counts = np.unique(
                self.items[item_idx], return_inverse=True, return_counts=True
            )
            is_repeated = counts > 1
            set_idx = set_idx[is_repeated[codes]]
            col_idx = (is_repeated.cumsum() - 1)[codes[is_repeated[codes]]]
            overlap = np.zeros((len(rows), len(columns)), np.float32)
            num_cols = int(is_repeated.sum())
            for start in range(0, num_cols, _COLUMNS_PER_PRODUCT):
                incidence = np.zeros(
                    (len(members), min(_COLUMNS_PER_PRODUCT, num_cols - start)),
                    np.float32,
                )
                in_block = (
                    col_idx // _COLUMNS_PER_PRODUCT == start // _COLUMNS_PER_PRODUCT
                )
                incidence[set_idx[in_block], col_idx[in_block] - start] = 1
                overlap += (
                    incidence[inverse[: len(rows)]] @ incidence[inverse[len(rows) :]].T
                )
            return overlap

        def keep_best(
            self, sources: np.ndarray, targets: np.ndarray, scores: np.ndarray
        ) -> None:
            can_improve = scores.max(axis=1) >= self.bar(sources)
            sources = sources[can_improve]
            scores = scores[can_improve]
            rows = np.arange(len(sources))[:, None]
            neighbours = [self.partners[sources]]
            similarity = [self.similarity[sources]]
            for _ in range(min(k, len(targets))):
                top_idx = scores.argmax(axis=1, keepdims=True)
                neighbours.append(targets[top_idx])
                similarity.append(scores[rows, top_idx])
                scores[rows, top_idx] = 0
            neighbours = np.hstack(neighbours)
            similarity = np.hstack(similarity)
            # Deduplicate neighbours, keeping the highest score for each.
            neighbour_order = np.lexsort((-similarity, neighbours))
            neighbours = neighbours[rows, neighbour_order]
            similarity = similarity[rows, neighbour_order]
            similarity[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = 0
            top_idx = np.argsort(-similarity, kind="stable")[:, :k]
            self.partners[sources], self.similarity[sources] = (
                neighbours[rows, top_idx],
                similarity[rows, top_idx],
            )

    def top_ids(
        members: pa.RecordBatch,
        sets: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        matches = np.nonzero(scores >= threshold)
        ids = members["ids"].take(targets[matches])
        pair_idx = pc.list_parent_indices(ids).to_numpy()
        source = sets[matches[0][pair_idx]]
        pairs = pa.record_batch(
            [source, ids.flatten(), scores[matches][pair_idx]],
            ["set", "target", "similarity"],
        )
        sorted_pairs = pairs.sort_by(
            [
                ("set", "ascending"),
                ("similarity", "descending"),
                ("target", "ascending"),
            ]
        )
        top_k = sorted_pairs.filter(
            np.arange(len(source)) - np.searchsorted(source, source) < k
        )
        return pa.record_batch(
            [members["set"].take(top_k["set"]), *top_k.columns[1:]], top_k.schema.names
        )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in filter(len, batches)
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["tile"]).run_ends.to_pylist()]
            )
        )
        for _, tile_chunks in groupby(chunks, lambda chunk: chunk["tile"][0].as_py()):
            (members,) = (
                pa.Table.from_batches(tile_chunks).combine_chunks().to_batches()
            )
            tile = Tile(members["size"], members["rest"])
            tile.search(members["depth"][0].as_py())
            for sets in split_into_blocks(np.arange(len(members))):
                yield top_ids(members, sets, tile.partners[sets], tile.similarity[sets])

    return score_tiles
