"""Item co-occurrence counts without a self-join on the basket key."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hirescope.scale.lookup import Lookup, lookup_join

# Maximum items per block. A tile is the cross product of two blocks.
_ITEMS_PER_BLOCK = 256
# Baskets with at most this many rows are collected and paired in a single task.
_ROWS_TO_GATHER = 16


def pairs_in_row(df: DataFrame, items: Column | str) -> DataFrame:
    """Generate ``(first, second)`` pairs with first < second from each row's distinct ``items``, without a shuffle."""
    sorted_df = df.select(F.sort_array(items).alias("items"))
    # posexplode_outer stops Spark from inferring a size filter, which would evaluate ``items`` two more times.
    exploded_df = sorted_df.select(
        "items", F.posexplode_outer("items").alias("at", "first")
    )
    return exploded_df.select(
        "first",
        F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("second"),
    )


def count_pairs_in_rows(df: DataFrame, items: Column | str) -> DataFrame:
    """Count the rows whose distinct ``items`` contain each pair, as ``(first, second, together)``."""
    return (
        pairs_in_row(df, items)
        .groupBy("first", "second")
        .agg(F.count("*").alias("together"))
    )


def count_pairs_in_baskets(
    df: DataFrame, basket_col: str, items: Column, block: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Count co-occurrences as ``(first, second, together)`` for baskets that may span multiple rows.

    Each basket contributes its number of rows with one item times its number of rows with the other, matching a
    self-join on ``basket_col``. Multi-row baskets are identified first; all other rows are paired without being
    shuffled. Small baskets are collected into one row and paired the same way. Only large baskets are tiled.
    """
    sizes_df = df.groupBy(basket_col).agg(F.count("*").alias("rows")).where("rows > 1")
    observation = Observation()
    multi_row_baskets = Lookup.of(
        sizes_df.observe(observation, F.max("rows").alias("rows"))
    )
    has_large_baskets = (observation.get["rows"] or 0) > _ROWS_TO_GATHER
    small_baskets = (
        multi_row_baskets.where(f"rows <= {_ROWS_TO_GATHER}")
        if has_large_baskets
        else multi_row_baskets
    )

    def select_items(baskets: Lookup, how: str) -> DataFrame:
        return lookup_join(df, baskets, [basket_col], how, null_safe=False).select(
            basket_col, items.alias("items")
        )

    collected_df = (
        select_items(small_baskets, "left_semi")
        .groupBy(basket_col)
        .agg(F.flatten(F.collect_list("items")))
    )
    pairs_df = pairs_in_row(
        select_items(multi_row_baskets, "left_anti").union(collected_df), "items"
    )
    pairs_df = pairs_df.where("first <> second").withColumn("together", F.lit(1))
    if has_large_baskets:
        large_baskets_df = select_items(
            multi_row_baskets.where(f"rows > {_ROWS_TO_GATHER}"), "left_semi"
        )
        pairs_df = pairs_df.union(
            _count_pairs_by_tile(large_baskets_df, basket_col, block)
        )
    return pairs_df.groupBy("first", "second").agg(F.sum("together").alias("together"))


def _count_pairs_by_tile(df: DataFrame, basket_col: str, block: int) -> DataFrame:
    """Compute ``(first, second, together)`` per basket, for baskets of any size.

    Each basket is first aggregated to one count per item, so duplicate rows add no pairing cost. Only these counts
    are sorted, and their number is roughly the square root of the number of output pairs. The counts are split into
    blocks, and the block pairs (tiles) of a multi-block basket are distributed across the cluster.
    """
    item_counts_df = (
        df.select(basket_col, F.explode("items").alias("item"))
        .groupBy(basket_col, "item")
        .count()
    )
    item_window = Window.partitionBy(basket_col).orderBy("item")
    basket_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = item_counts_df.withColumns(
        {
            "block": F.floor((F.row_number().over(item_window) - 1) / block),
            "last_block": F.floor((F.count("*").over(basket_window) - 1) / block),
        }
    )
    item_count = F.struct("item", "count")
    blocks_df = indexed_df.groupBy(basket_col, "block", "last_block").agg(
        F.collect_list(item_count).alias("tallies")
    )

    tile_keys = [basket_col, "low", "high"]
    tile_blocks_df = (
        blocks_df.where("last_block > 0")
        .withColumn(
            "other",
            F.explode(
                F.array_remove(F.sequence(F.lit(0), "last_block"), F.col("block"))
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        # Tiles are small when shuffled but large once exploded; an explicit partition count prevents AQE coalescing.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *tile_keys)
    )
    cross_block_pairs_df = (
        tile_blocks_df.groupBy(*tile_keys)
        .agg(
            F.min_by("tallies", "block").alias("firsts"),
            F.max_by("tallies", "block").alias("seconds"),
        )
        .select(F.explode("firsts").alias("first"), "seconds")
        .select("first", F.explode("seconds").alias("second"))
    )
    pairs_df = pairs_in_row(blocks_df, "tallies").unionByName(cross_block_pairs_df)
    return pairs_df.selectExpr(
        "first.item AS first",
        "second.item AS second",
        "first.count * second.count AS together",
    )
