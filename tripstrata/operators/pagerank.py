"""Weighted PageRank by power iteration: each pass joins the scores to the edges and sums them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tripstrata.operators.joins import (
    prepare_lookup,
    is_broadcastable,
    null_safe_join,
    union_all,
)
from tripstrata.runtime.workspace import checkpoint

ITERATIONS_PER_CHECKPOINT = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a `score` per `node` from distinct edges (`source`, `target`) with positive `weight`.

    The random walk follows an edge, chosen by weight, with probability `damping` and otherwise
    teleports to a random node; dangling nodes always teleport. Iteration stops when the relative
    L1 change in the scores between two checkpoints is at most `tolerance`.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (source, weight)"
    )
    nodes = prepare_lookup(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    n_nodes = nodes.count()
    scores = nodes.select("source", lit(1 / max(n_nodes, 1)).alias("score"))
    if not n_nodes:
        return scores.toDF("node", "score")
    transitions = checkpoint(_build_transitions(edges, nodes, n_nodes, damping))
    join_hint = "broadcast" if is_broadcastable(scores) else "merge"

    while True:
        prev_scores = scores
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            scores = (
                null_safe_join(transitions, scores.hint(join_hint), ["source"])
                .groupBy(col("target").alias("source"))
                .agg(expr("sum(chance * score) AS score"))
            )
        scores = checkpoint(scores)
        l1_delta, total_score = (
            null_safe_join(
                scores, prev_scores.toDF("source", "before").hint(join_hint), ["source"]
            )
            .filter("source IS NOT NULL")
            .selectExpr("sum(abs(score - before))", "sum(score)")
            .first()
        )
        if l1_delta <= tolerance * total_score:
            return (
                scores.dropna()
                .select("source", col("score") / total_score)
                .toDF("node", "score")
            )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix, routing teleports through a virtual null node to keep it sparse.

    Probability mass on the virtual node only scales the other scores. Its self-loop with
    probability 0.5 prevents the walk from oscillating between it and the dangling nodes.
    """
    virtual_node = lit(None).cast(nodes.schema["source"].dataType)
    edge_prob = damping * col("weight") / col("outflow")
    teleport_prob = when(col("outflow") > 0, 1 - damping).otherwise(1.0)
    transitions = [
        edges.join(nodes, "source").select("source", "target", edge_prob),
        nodes.select("source", virtual_node, teleport_prob),
        nodes.select(virtual_node, "source", lit(0.5 / n_nodes)),
        edges.sparkSession.range(1, numPartitions=1).select(
            virtual_node, virtual_node, lit(0.5)
        ),
    ]
    return union_all(df.toDF("source", "target", "chance") for df in transitions)
