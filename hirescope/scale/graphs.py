"""Connected components and PageRank over edge tables."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.session import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 25_000


def symmetrize_edges(
    edges: DataFrame, source: str = "source", target: str = "target"
) -> DataFrame:
    """Return every edge and its reverse in a single pass, copying the other columns to both."""
    forward = F.struct(F.col(source), F.col(target))
    backward = F.struct(F.col(target).alias(source), F.col(source).alias(target))
    other_columns = [name for name in edges.columns if name not in (source, target)]
    return edges.select(F.inline(F.array(forward, backward)), *other_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node connected to another by a ``(source, target)`` edge.

    The component ID is its smallest node. Each iteration contracts every node into the leader of its
    neighbourhood and drops the resulting self-loops, until no edges remain. The graph shrinks by a constant factor
    per iteration on average, so even long chains take a logarithmic number of iterations and linear total work.
    """
    remaining_edges = Lookup.of(_simplify_edges(edges))
    leader_maps: list[Lookup] = []
    for iteration in count():
        # Two iterations with the same node ordering collapse a star of any size; reseeding then breaks up chains.
        source_priority, target_priority = (
            _node_priority(F.col(name), iteration // 2) for name in ("source", "target")
        )
        leader = F.least(source_priority, F.min(target_priority))["node"]
        leader_maps.append(
            Lookup.of(
                symmetrize_edges(remaining_edges.frame)
                .groupBy("source")
                .agg(leader)
                .toDF("node", "leader")
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges.frame, "source", leader_maps[-1]),
            "target",
            leader_maps[-1],
        )
        remaining_edges = Lookup.of(_simplify_edges(contracted))
        if remaining_edges.row_count == 0:
            break

    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        roots = Lookup.of(_relabel_nodes(leader_map.frame, "leader", roots))
    components = roots.frame.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots.frame, components, ["leader"]).drop("leader")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()


def _node_priority(node: Column, seed: int) -> Column:
    """Return a node sort key: natural order for seed 0, and a different pseudo-random order for each other seed."""
    return F.struct(
        (F.xxhash64(node, F.lit(seed)) if seed else F.lit(0)).alias("draw"),
        node.alias("node"),
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df,
        leaders.renamed(node=column, leader="_leader"),
        [column],
        "left",
        null_safe=False,
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank as ``(node, degree, score)`` over undirected ``(source, target, weight)`` edges.

    Each edge must appear only once. Scores are initialized uniformly and sum to 1. If the nodes are small enough
    to broadcast, which also bounds the maximum degree, the edges are partitioned by target once and no iteration
    shuffles. Otherwise, each iteration uses a salted join.
    """
    materialized_edges = Lookup.of(edges)
    directed_edges = symmetrize_edges(materialized_edges.frame)
    degree_aggs = F.count("*").alias("degree"), F.sum("weight").alias("strength")
    nodes = Lookup.of(directed_edges.groupBy("source").agg(*degree_aggs))
    if nodes.fits_broadcast:
        # AQE does not coalesce cached partitions, so use fewer partitions for a small graph.
        shuffle_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        directed_edges = directed_edges.repartition(
            min(
                shuffle_partitions, materialized_edges.row_count // _EDGES_PER_TASK + 1
            ),
            "target",
        ).persist()

    uniform_score = 1 / max(nodes.row_count, 1)
    score_agg = (
        (1 - damping) * uniform_score
        + damping * F.sum(F.col("weight") * F.col("per_weight"))
    ).alias("score")
    scores = nodes.frame.withColumnRenamed("source", "target").withColumn(
        "score", F.lit(uniform_score)
    )
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr(
            "target AS source", "score / strength AS per_weight"
        )
        if nodes.fits_broadcast:
            edge_contributions = directed_edges.join(
                F.broadcast(contributions), "source"
            )
        else:
            edge_contributions = lookup_join(directed_edges, contributions, ["source"])
        scores = edge_contributions.groupBy("target").agg(*degree_aggs, score_agg)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = checkpoint(scores)
    directed_edges.unpersist()
    return scores.select(F.col("target").alias("node"), "degree", "score")
