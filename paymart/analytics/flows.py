"""Payment flows between regions and age groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import is_calendar_month
from paymart.model import REGIONS
from paymart.operators.allocation import allocate_unknown
from paymart.operators.kmeans import kmeans
from paymart.operators.random_walk import compute_stationary_scores
from paymart.operators.ranking import top_k
from paymart.sources.scratch import materialize

PAYER_SEGMENT = ("pag_regiao", "pag_age_group")
RECEIVER_SEGMENT = ("rec_regiao", "rec_age_group")
CORRIDOR = (*PAYER_SEGMENT, *RECEIVER_SEGMENT)


def rank_segments(clean_rows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score each (region, age group) segment by PageRank on the payment graph, weighted by payment value."""
    flows = clean_rows.groupBy(*CORRIDOR).agg(F.sum("valor").alias("weight"))
    edges = flows.select(
        F.to_json(F.array(*PAYER_SEGMENT)).alias("source"),
        F.to_json(F.array(*RECEIVER_SEGMENT)).alias("target"),
        "weight",
    )
    segment = F.from_json("node", "array<string>")
    return compute_stationary_scores(edges, damping).select(
        segment[0].alias("region"), segment[1].alias("age_group"), "score"
    )


def estimate_regional_flows(
    clean_rows: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return monthly transaction counts between known regions.

    `observed` is the reported count, and `estimated` adds the transactions allocated from unknown regions.
    """

    def null_if_unknown(region_col: str) -> Column:
        return F.when(F.col(region_col).isin(*regions), F.col(region_col))

    counts = (
        clean_rows.withColumns(
            {
                "payer_region": null_if_unknown("pag_regiao"),
                "receiver_region": null_if_unknown("rec_regiao"),
            }
        )
        .groupBy("anomes", "payer_region", "receiver_region")
        .agg(F.sum("quantidade").alias("observed"))
        .where((F.col("observed") > 0) & is_calendar_month(F.col("anomes")))
    )
    return allocate_unknown(
        counts, "anomes", "payer_region", "receiver_region", "observed"
    )


def compute_purpose_shares(clean_rows: DataFrame, n_purposes: int = 6) -> DataFrame:
    """Return each corridor's transaction total and `mix`: the shares of the global top purposes, then of all others."""
    counts = clean_rows.groupBy(*CORRIDOR, "finalidade").agg(
        F.sum("quantidade").alias("transactions")
    )
    counts = materialize(counts.where("transactions > 0"))
    purpose_totals = counts.groupBy("finalidade").agg(
        F.sum("transactions").alias("transactions")
    )
    top_purposes = [
        row.finalidade
        for row in top_k(
            purpose_totals, "transactions", ["finalidade"], n_purposes
        ).collect()
    ]

    purpose = F.col("finalidade")
    total = F.sum("transactions")
    conditions = [
        *[purpose == top_purpose for top_purpose in top_purposes],
        ~purpose.isin(top_purposes),
    ]
    shares = F.array(
        *[
            F.sum(F.when(condition, F.col("transactions")).otherwise(0)) / total
            for condition in conditions
        ]
    )
    return counts.groupBy(*CORRIDOR).agg(
        total.alias("total_transactions"), shares.alias("mix")
    )


def cluster_corridors(
    clean_rows: DataFrame, n_clusters: int = 5, n_purposes: int = 6
) -> DataFrame:
    """Cluster payer-to-receiver corridors with k-means on the vectors from `compute_purpose_shares`."""
    return kmeans(
        materialize(compute_purpose_shares(clean_rows, n_purposes)), "mix", n_clusters
    ).drop("mix")
