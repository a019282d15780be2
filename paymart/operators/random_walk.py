"""The stationary distribution of a random walk with teleportation (weighted PageRank; Brin and Page, 1998)."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import literal_rows, union_all
from paymart.operators.joins import fits_broadcast, salted_join
from paymart.sources.scratch import iterate, materialize, materialize_scoped

_STEPS_PER_JOB = 8

# Teleports go through this virtual node, so each iteration is one join and one aggregation, with no global sum.
# Its self-loop makes the chain aperiodic; without it, scores would oscillate forever on a graph with no edges.
_HUB_NODE = "\0"
_SELF_LOOP_PROBABILITY = 0.5


def compute_stationary_scores(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given one row per string `source` and `target` with a `weight`.

    With probability `damping` the walk follows an outgoing edge, chosen in proportion to its positive weight.
    Otherwise, or from a dangling node, it teleports to a random node. Edges without a positive weight only add
    their endpoints to the graph.

    Scores are materialized every few iterations. Iteration stops once their change bounds the L1 error by roughly
    `tolerance`. Raises `ArithmeticError` if they do not converge within `max_steps`.
    """
    return materialize_scoped(
        edges_df.sparkSession,
        lambda: _run_power_iteration(edges_df, damping, tolerance, max_steps),
    )


def _run_power_iteration(
    edges_df: DataFrame, damping: float, tolerance: float, max_steps: int
) -> DataFrame:
    edges_df = materialize(
        edges_df.selectExpr(
            "source AS node", "target", "greatest(CAST(weight AS double), 0D) AS weight"
        )
    )
    endpoints_df = edges_df.select("node", "weight").union(
        edges_df.select("target", F.lit(0.0))
    )
    nodes_df = materialize(
        endpoints_df.groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    # The right side of every join has one row per node, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(nodes_df)
    uniform_prob = 1 / max(nodes_df.count(), 1)

    def join_on_node(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(lookup_df), "node")
            if can_broadcast
            else salted_join(df, lookup_df, ["node"], "inner")
        )

    def propagate_scores(scores_df: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_JOB):
            contributions = join_on_node(transitions_df, scores_df).groupBy(
                F.col("target").alias("node")
            )
            scores_df = contributions.agg(F.expr("sum(score * chance) AS score"))
        return scores_df

    hub = F.lit(_HUB_NODE)
    has_out_edges = F.col("outflow") > 0
    edge_prob = F.col("weight") / F.col("outflow")
    transition_parts = [
        join_on_node(edges_df.where("weight > 0"), nodes_df).select(
            "node", "target", damping * edge_prob
        ),
        nodes_df.select("node", hub, F.when(has_out_edges, 1 - damping).otherwise(1.0)),
        nodes_df.select(
            hub, "node", F.lit((1 - _SELF_LOOP_PROBABILITY) * uniform_prob)
        ),
        literal_rows(
            edges_df.sparkSession,
            [(_HUB_NODE, _HUB_NODE, _SELF_LOOP_PROBABILITY)],
            {"from": "string", "to": "string", "p": "double"},
        ),
    ]
    transitions_df = materialize(
        union_all(df.toDF("node", "target", "chance") for df in transition_parts)
    )

    # Each job scales the error by at most this factor, so the change in scores bounds the remaining error.
    contraction_factor = max(damping, 1 - _SELF_LOOP_PROBABILITY) ** _STEPS_PER_JOB
    initial_df = nodes_df.select("node", F.lit(uniform_prob).alias("score"))
    for prev_df, curr_df in islice(
        iterate(initial_df, propagate_scores), max_steps // _STEPS_PER_JOB
    ):
        deltas_df = (
            curr_df.union(prev_df.select("node", -F.col("score")))
            .groupBy("node")
            .agg(F.sum("score").alias("step"))
        )
        l1_delta = deltas_df.agg(F.sum(F.abs("step"))).first()[0] or 0.0
        if l1_delta * contraction_factor / (1 - contraction_factor) <= tolerance:
            scores_df = curr_df.where(F.col("node") != hub)
            return scores_df.withColumn(
                "score", F.col("score") / scores_df.agg(F.sum("score")).scalar()
            )
    raise ArithmeticError(f"the walk has not converged in {max_steps} steps")
