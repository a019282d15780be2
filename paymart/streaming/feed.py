"""Streaming jobs for the revision feed. Messages may be out of order or duplicated, and none is dropped as late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.functions.keys import fingerprint
from paymart.functions.periods import Scope, first_day, is_calendar_month
from paymart.model import AGE_RULES, CELL_KEYS, MEASURES, PAYMENTS, SCOPE, AgeRules
from paymart.operators.frames import union_tagged
from paymart.operators.joins import lookup_join
from paymart.operators.star import Star
from paymart.plans import gold, revisions, silver
from paymart.sources import changes
from paymart.sources.scratch import materialize
from paymart.sources.warehouse import Table, Warehouse
from paymart.streaming.ledger import (
    merge_batch_aggregates,
    append_and_compact,
    deduplicate_messages,
)
from paymart.streaming.runtime import start_foreach_batch

CELL_CHANGES = Table("gold", "cell_changes", partition="anomes", regroup=True)
LATEST_CELLS = Table("gold", "latest_cells")
CLOSING_CELLS = Table("gold", "closing_cells", partition="cell_bucket", regroup=True)
CLOSING_SUMS = Table("gold", "closing_sums")
CLOSING_FIGURES = Table("gold", "closing_figures")
LATE_REVISIONS = Table("gold", "late_revisions", partition="batch_id")
DAILY_QUALITY = Table("quality", "feed_by_day")
UNKNOWN_LABELS = Table("quality", "unknown_labels")

_BUCKETS_PER_MONTH = 8

_LATEST_CELLS_QUERY = f"""
SELECT {", ".join(CELL_KEYS)}, latest.quantidade_transacoes, latest.valor_total, latest.revision_id, latest.published_at
FROM (
    SELECT {", ".join(CELL_KEYS)},
           max(struct(published_at, revision_id, withdrawn, quantidade_transacoes, valor_total)) AS latest
    FROM {{{CELL_CHANGES.name}}}
    GROUP BY xxhash64({", ".join(CELL_KEYS)}), {", ".join(CELL_KEYS)}
)
WHERE NOT latest.withdrawn
"""


def start_latest_cells(
    warehouse: Warehouse,
    feed: DataFrame,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `LATEST_CELLS` view, which holds the latest measures of every cell that has not been withdrawn.

    Each batch applies upserts and deletes by appending its latest revision per cell to `CELL_CHANGES`, which is
    compacted periodically. Withdrawals are retained as tombstones, so late-arriving older revisions and replayed
    batches have no effect.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = materialize(revisions.latest(batch_df), warehouse.spark)
        append_and_compact(warehouse, CELL_CHANGES, latest_df, revisions.latest)
        warehouse.publish_view(LATEST_CELLS, _LATEST_CELLS_QUERY, [CELL_CHANGES])

    valid_df = revisions.get_valid_revisions(feed, scope, age_rules).drop("received_at")
    return start_foreach_batch(valid_df, warehouse, CELL_CHANGES, every, process_batch)


def start_month_close(
    warehouse: Warehouse,
    feed: DataFrame,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
    months_open: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each month's totals as of its closing date, and route late revisions to `LATE_REVISIONS`.

    A month closes `months_open` months after it starts. Lateness is based on `received_at` rather than processing
    time, so reprocessing the feed gives the same results. Each cell's latest on-time revision is stored in a hash
    bucket within its month, and each batch updates the totals with the deltas of the affected cells.
    """
    closing_date = F.add_months(first_day(F.col("anomes")), months_open).alias(
        "closing_date"
    )
    is_late = F.col("received_at").cast("date") >= closing_date
    cell_hash = fingerprint("cell", *CELL_KEYS)
    bucket = F.col("anomes").cast("bigint") * _BUCKETS_PER_MONTH + F.pmod(
        cell_hash["cell_low"], F.lit(_BUCKETS_PER_MONTH)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_messages(
            warehouse, CLOSING_FIGURES, materialize(batch_df, warehouse.spark), batch_id
        )
        on_time_df = deduped_df.where(~is_late)
        late_df = deduped_df.where(is_late)
        warehouse.replace_partitions(
            LATE_REVISIONS,
            late_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        )

        keyed_df = on_time_df.withColumns(cell_hash | {"cell_bucket": bucket})
        incoming_df = keyed_df.select(
            "anomes",
            *cell_hash,
            *revisions.REVISION_ORDER,
            "withdrawn",
            *MEASURES,
            "cell_bucket",
        )
        before_df = incoming_df.limit(0)
        if warehouse.exists(CLOSING_CELLS):
            changes.finish_interrupted(warehouse, CLOSING_CELLS)
            existing_df = changes.stored_partitions(
                warehouse, CLOSING_CELLS, incoming_df
            )
            before_df = materialize(
                lookup_join(
                    existing_df,
                    incoming_df.select(*cell_hash).distinct(),
                    list(cell_hash),
                    "left_semi",
                )
            )
        after_df = materialize(
            revisions.latest(before_df.unionByName(incoming_df), list(cell_hash))
        )

        # Commit the sums first: once the cells are upserted, a replayed batch can no longer compute its deltas.
        sums_df = merge_batch_aggregates(
            warehouse,
            CLOSING_SUMS,
            batch_id,
            _compute_closing_deltas(on_time_df, late_df, before_df, after_df),
            ["anomes"],
        )
        upserts_df = after_df.withColumn(changes.DELETED, F.lit(False))
        changes.upsert(
            warehouse,
            CLOSING_CELLS,
            f"batch-{batch_id}",
            upserts_df,
            ["cell_bucket", *cell_hash],
        )
        warehouse.overwrite(
            CLOSING_FIGURES, _select_closing_figures(sums_df, closing_date)
        )

    valid_df = revisions.get_valid_revisions(feed, scope, age_rules).where(
        is_calendar_month(F.col("anomes"))
    )
    return start_foreach_batch(
        valid_df, warehouse, CLOSING_FIGURES, every, process_batch
    )


def start_daily_quality(
    warehouse: Warehouse,
    feed: DataFrame,
    late_after_hours: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of deliveries, revisions, late arrivals and invalid messages per publication day."""
    change_kind = F.col("change_kind")
    flags = {
        "revisions": F.lit(True),
        "late_revisions": F.expr(
            f"received_at > published_at + INTERVAL {late_after_hours} HOURS"
        ),
        "withdrawals": change_kind == "D",
        "unknown_kinds": change_kind.isNull() | ~change_kind.isin("U", "D"),
        "unusable_values": (change_kind == "U") & silver.parse_raw_value(feed).isNull(),
    }
    flagged_df = feed.withColumns(
        flags | {"published_day": F.col("published_at").cast("date")}
    )
    messages_df = flagged_df.where("published_day IS NOT NULL").select(
        "revision_id", "received_at", "published_day", *flags
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_df = materialize(batch_df, warehouse.spark)
        deduped_df = deduplicate_messages(
            warehouse, DAILY_QUALITY, received_df, batch_id
        )
        is_deduped = F.col("counted") == "once"
        grouped_by_day = union_tagged(
            {"always": received_df, "once": deduped_df}, "counted"
        ).groupBy("published_day")
        counts = [F.count_if(is_deduped & F.col(name)).alias(name) for name in flags]
        metrics_df = grouped_by_day.agg(
            F.count_if(~is_deduped).alias("deliveries"), *counts
        )
        merge_batch_aggregates(
            warehouse, DAILY_QUALITY, batch_id, metrics_df, ["published_day"]
        )

    return start_foreach_batch(
        messages_df, warehouse, DAILY_QUALITY, every, process_batch
    )


def start_unknown_labels(
    warehouse: Warehouse,
    feed: DataFrame,
    star: Star,
    scope: Scope = SCOPE,
    every: str | None = None,
) -> StreamingQuery:
    """Track nature, purpose and channel labels that appear in revisions but are missing from the dimension tables."""
    keys = ["dimension", "label"]
    metadata_cols = ["revision_id", "received_at"]
    known_labels_df = gold.union_category_dimensions(star).select(*keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = materialize(
            lookup_join(batch_df, known_labels_df, keys, "left_anti"), warehouse.spark
        )
        deduped_df = deduplicate_messages(
            warehouse, UNKNOWN_LABELS, unmatched_df, batch_id
        )
        metrics_df = deduped_df.groupBy(*keys).agg(
            F.count("*").alias("revisions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        agg_fns = {"first_received": F.min, "last_received": F.max}
        merge_batch_aggregates(
            warehouse, UNKNOWN_LABELS, batch_id, metrics_df, keys, agg_fns
        )

    cells_df = silver.to_cells(
        silver.clean_extract(feed, scope, keep=metadata_cols), keep=metadata_cols
    )
    return start_foreach_batch(
        cells_df.select(gold.explode_categories(), *metadata_cols),
        warehouse,
        UNKNOWN_LABELS,
        every,
        process_batch,
    )


def _compute_closing_deltas(
    on_time_df: DataFrame, late_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compute a batch's deltas per month: new revision counts, and after minus before for the affected cells."""
    revision_dfs = {"on_time_revisions": on_time_df, "late_revisions": late_df}
    dfs_by_tag = revision_dfs | {"before": before_df, "after": after_df}
    tagged_df = union_tagged(
        {
            name: df.select("anomes", "withdrawn", *MEASURES)
            for name, df in dfs_by_tag.items()
        },
        "part",
    )
    tag = F.col("part")
    sign = (
        F.when(F.col("withdrawn"), 0)
        .when(tag == "after", 1)
        .when(tag == "before", -1)
        .otherwise(0)
    )
    return tagged_df.groupBy("anomes").agg(
        *[F.count_if(tag == name).alias(name) for name in revision_dfs],
        F.sum(sign).alias("live_cells"),
        *[
            F.sum(sign * F.col(measure.column))
            .cast(measure.total_dtype)
            .alias(measure.total)
            for measure in PAYMENTS.measures
        ],
        *[
            F.sum(sign * F.isnotnull(name).cast("int")).alias(f"cells_with_{name}")
            for name in MEASURES
        ],
    )


def _select_closing_figures(sums_df: DataFrame, closing_date: Column) -> DataFrame:
    totals = [
        F.when(F.col(f"cells_with_{measure.column}") > 0, F.col(measure.total)).alias(
            measure.total
        )
        for measure in PAYMENTS.measures
    ]
    return sums_df.select(
        "anomes",
        closing_date,
        "on_time_revisions",
        "late_revisions",
        "live_cells",
        *totals,
    )
