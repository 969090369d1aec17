"""Iterative graph algorithms over edge tables.

Each iteration is checkpointed to shared storage. This truncates lineage, limits recomputation after
an executor failure to one iteration, and gives Spark accurate sizes for choosing join strategies.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from shoptide.operators.joins import lookup_join
from shoptide.session import (
    use_default_settings,
    get_shuffle_partitions,
    limit_task_size,
    new_work_dir,
)
from shoptide.sinks.snapshots import SnapshotStore
from shoptide.sinks.tables import materialize

# Maximum number of scores to broadcast across all iterations; about 30 MB to collect.
_MOST_BROADCAST_NODES = 2_000_000
# Nodes with more outgoing edges than this are salted to spread their edges across tasks.
_EDGES_PER_PIECE = 50_000
# Each iteration is checkpointed, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _create_iteration_snapshots(df: DataFrame, label: str) -> SnapshotStore:
    return SnapshotStore(df.sparkSession, new_work_dir(df.sparkSession, label))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of undirected edges (``source``, ``target``).

    Each iteration contracts the graph by mapping every node to the minimum of itself and its
    neighbours. The ordering alternates between node id, which collapses stars in one step, and a
    reseeded hash, which shrinks any graph by a constant factor. Even a long chain therefore
    converges in O(log n) iterations (Bögeholz et al., "In-database connected component
    analysis", 2020). Nodes that only have self-loops are excluded.
    """
    snapshots = _create_iteration_snapshots(edges, "components")
    mappings: list[DataFrame] = []
    for iteration in count():
        canonical_edges = edges.filter("source != target").select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges = snapshots.save(iteration, canonical_edges.distinct())
        if edges.isEmpty():
            break
        endpoints = explode(array("source", "target"))
        candidates = edges.withColumn("node", endpoints).withColumn("offer", endpoints)
        sort_key = xxhash64(lit(iteration), "offer") if iteration % 2 else col("offer")
        representatives = candidates.groupBy("node").agg(
            min_by("offer", sort_key).alias("component")
        )
        mappings.append(materialize(representatives, "merges"))
        for endpoint_col in ("source", "target"):
            mapped_edges = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint_col), endpoint_col
            )
            edges = mapped_edges.drop(endpoint_col).withColumnRenamed(
                "component", endpoint_col
            )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels


def find_k_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of ``edges`` in which every node meets its minimum degree.

    ``min_degrees`` maps each endpoint column to its threshold. Edges with an endpoint below the
    threshold are pruned until convergence; the pruning order does not affect the result.
    """
    snapshots = _create_iteration_snapshots(edges, "core")
    previous_edge_count = None
    for iteration in count():
        edges = snapshots.save(iteration, edges)
        edge_count = edges.count()
        if edge_count in (0, previous_edge_count):
            break
        previous_edge_count = edge_count
        for endpoint_col, min_degree in min_degrees.items():
            degrees = edges.groupBy(endpoint_col).agg(F.count("*").alias("degree"))
            eligible_nodes = degrees.filter(col("degree") >= min_degree).select(
                endpoint_col
            )
            edges = lookup_join(edges, eligible_nodes, [endpoint_col], "left_semi")
    return edges


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition weight (``part``) and salt (``piece``)."""
    transition_weight = (damping * col("weight") / col("total")).alias("part")
    salt = pmod(F.hash("target"), col("pieces")).alias("piece")
    # Zero-weight self-loops retain nodes without incoming edges and carry each node's salt bucket
    # count into the next iteration.
    return (
        lookup_join(edges, nodes, ["source"])
        .select("source", salt, "target", transition_weight, lit(1).alias("pieces"))
        .union(nodes.selectExpr("source", "0", "source", "0D", "pieces"))
    )


def _compute_scores(
    transitions: DataFrame, inflow: DataFrame, node_count: int, iterations: int
) -> DataFrame:
    join_hint = (
        "broadcast"
        if node_count * iterations <= _MOST_BROADCAST_NODES
        else "shuffle_hash"
    )
    snapshots = _create_iteration_snapshots(transitions, "page_rank")
    base_score = 1 / node_count
    for iteration in range(iterations):
        scores = inflow.selectExpr(
            "node AS source",
            "explode(sequence(0, pieces - 1)) AS piece",
            f"inflow + {base_score!r}D AS score",
        )
        next_inflow = (
            transitions.join(scores.hint(join_hint), ["source", "piece"])
            .groupBy("target")
            .agg(expr("sum(score * part)"), F.max("pieces"))
            .toDF("node", "inflow", "pieces")
        )
        observation = Observation()
        inflow = snapshots.save(
            iteration, next_inflow.observe(observation, expr("sum(inflow) AS inflow"))
        )
        base_score = (1 - observation.get["inflow"]) / node_count
    return inflow.select("node", (col("inflow") + base_score).alias("score"))


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over a fixed number of iterations.

    A node distributes a ``damping`` fraction of its score over its outgoing edges by ``weight``.
    The remainder, including the scores of dangling nodes, is distributed uniformly. This base score
    is the same for every node, so only the inflow from edges is stored per node, and the base score
    is derived from the constraint that scores sum to 1.

    Edges are partitioned by source once, and each iteration shuffles the scores to match. For small
    graphs, the scores are broadcast instead.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    with limit_task_size(spark, rows=edges.count()), use_default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 1, target, weight * 0, 0) AS (source, weight, degree)"
        )
        num_salt_buckets = expr(
            f"INT(sum(degree) DIV {_EDGES_PER_PIECE}) + 1 AS pieces"
        )
        node_stats = endpoints.groupBy("source").agg(
            F.sum("weight").alias("total"), num_salt_buckets
        )
        nodes = materialize(node_stats, "nodes")
        node_count = nodes.count()
        inflow = nodes.selectExpr("source AS node", "0D AS inflow", "pieces")
        if node_count == 0:
            return inflow.selectExpr("node", "inflow AS score")

        transitions = _compute_transition_weights(edges, nodes, damping).repartition(
            get_shuffle_partitions(spark), "source", "piece"
        )
        try:
            return _compute_scores(transitions.cache(), inflow, node_count, iterations)
        finally:
            transitions.unpersist()
