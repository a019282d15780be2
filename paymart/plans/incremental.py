"""Incremental updates to stored tables. Only the affected periods are rewritten.

New rows must be cleaned with the same age rules as the stored rows, otherwise they map to different cell keys.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.numbers import null_safe_add
from paymart.functions.periods import Scope
from paymart.model import AGE_RULES, PAYMENTS, SCOPE, TIME, AgeRules
from paymart.operators.frames import run_concurrently, literal_rows, union_tagged
from paymart.operators.star import Measure
from paymart.plans import bronze, gold, revisions, silver
from paymart.quality.layers import summarize_periods
from paymart.quality.periods import validate_scope
from paymart.sources import changes
from paymart.sources.scratch import materialize, scratch_scope
from paymart.sources.warehouse import Table, TableMissing, Warehouse

APPLIED_REVISIONS = Table("gold", "applied_revisions", partition="anomes", regroup=True)

# Lineage columns for changes to a fact row since the build: the last merged load, its outcome, and the last revision.
LINEAGE_TYPES = {"load_id": "string", "outcome": "string", "revision_id": "bigint"}


def reload_periods(
    warehouse: Warehouse,
    extract: DataFrame,
    reload_scope: Scope,
    age_rules: AgeRules = AGE_RULES,
) -> DataFrame:
    """Overwrite the clean table's partitions for the extract's periods within `reload_scope`. Idempotent.

    Returns every period in the table with its outcome (replaced, added or kept), before/after row counts, and totals.
    """
    incoming = silver.clean_extract(extract, reload_scope, age_rules)
    by_period = union_tagged(
        {"stored": warehouse.read(silver.CLEAN), "fresh": incoming}, "side"
    ).groupBy("anomes")
    before = materialize(
        by_period.agg(
            F.expr("count_if(side = 'stored') AS rows_before"),
            F.expr("any(side = 'fresh') AS reloaded"),
        )
    )
    warehouse.replace_partitions(silver.CLEAN, incoming)

    after = (
        warehouse.read(silver.CLEAN)
        .groupBy("anomes")
        .agg(F.count("*").alias("rows_after"), *silver.clean_total_aggregates())
    )
    outcome = (
        F.when(~F.col("reloaded"), "kept")
        .when(F.col("rows_before") > 0, "replaced")
        .otherwise("added")
    )
    return after.join(before, "anomes").select(
        "anomes",
        outcome.alias("outcome"),
        "rows_before",
        "rows_after",
        "total_transactions",
        "total_value_brl",
    )


def merge_extract(
    warehouse: Warehouse,
    extract: DataFrame,
    load_id: str,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
) -> bool:
    """Merge an extract into the stored star schema, adding its measures to existing cells and inserting new cells.

    A sum that overflowed its type is restored when the extract reverses the value that caused the overflow.
    Idempotent per `load_id`, even after a partial failure. Returns False if the load was already applied.
    """
    change_id = f"load-{load_id}"
    _prepare_fact_for_updates(warehouse)
    if changes.was_applied(warehouse, gold.FACT, change_id):
        return False
    with scratch_scope(warehouse.spark):
        cells = silver.to_cells(silver.clean_extract(extract, scope, age_rules))
        steps = [
            partial(materialize, PAYMENTS.fact(cells)),
            partial(gold.add_members, warehouse, cells),
        ]
        additions, _ = run_concurrently(warehouse.spark, steps)
        merge = partial(_merge_additive_measures, additions=additions, load_id=load_id)
        return changes.rewrite_partitions(
            warehouse, gold.FACT, change_id, additions, merge
        )


def get_merge_outcomes(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each stored cell with its outcome (inserted, updated or kept) in the latest merge, `load_id`."""
    outcome = F.when(F.col("load_id") == load_id, F.col("outcome")).otherwise("kept")
    cells = gold.denormalize_fact(gold.read_star(warehouse), "outcome", "load_id")
    return cells.withColumn("outcome", outcome).drop("load_id")


def apply_revisions(
    warehouse: Warehouse,
    feed: DataFrame,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
) -> None:
    """Upsert or delete cells in the stored star schema according to their latest revisions.

    Applied revisions are recorded, including withdrawals. The feed can therefore be replayed or delivered in batches,
    in any order, and an older revision never overwrites a newer one.
    """
    incoming = revisions.get_valid_revisions(feed, scope, age_rules)
    _prepare_fact_for_updates(warehouse)
    with scratch_scope(warehouse.spark):
        applied = changes.stored_partitions(warehouse, APPLIED_REVISIONS, incoming)
        newer_revisions = materialize(revisions.get_newer_revisions(incoming, applied))
        gold.add_members(warehouse, newer_revisions.where(~F.col("withdrawn")))
        fact_changes = PAYMENTS.with_ids(newer_revisions).select(
            *PAYMENTS.fact_types,
            "revision_id",
            F.col("withdrawn").alias(changes.DELETED),
        )
        changes.upsert(
            warehouse,
            gold.FACT,
            f"revisions-{uuid.uuid4().hex}",
            fact_changes,
            PAYMENTS.keys,
        )
        warehouse.append(APPLIED_REVISIONS, newer_revisions)


def update_scope(
    warehouse: Warehouse, scope: Scope, age_rules: AgeRules = AGE_RULES
) -> DataFrame:
    """Change the scope of the clean table and star schema: backfill from raw tables and remove out-of-scope periods.

    Retained periods are not rewritten. Each step works from the current table contents, and the clean table is updated
    last, so the job can be rerun after a failure at any point. Returns every period with its outcome (retired, added
    or kept) and its resulting row counts, time dimension member count and totals.
    """
    extracts = bronze.stored_extracts(warehouse)
    if not extracts:
        raise TableMissing(
            f"there is no raw table in {warehouse.root} to backfill from"
        )
    in_scope_rows = silver.clean_extracts(extracts.values(), scope, age_rules)
    existing_periods = set(
        changes.partition_values(silver.CLEAN, warehouse.read(silver.CLEAN))
    )
    outcomes = dict.fromkeys(
        changes.partition_values(silver.CLEAN, in_scope_rows), "added"
    )
    outcomes |= {
        period: "kept" if scope.first <= period <= scope.last else "retired"
        for period in existing_periods
    }
    if set(outcomes.values()) <= {"retired"}:
        raise ValueError(f"the warehouse has no rows from {scope}")
    backfill_rows = in_scope_rows.where(~F.col("anomes").isin(sorted(existing_periods)))

    changes.finish_interrupted(warehouse, gold.FACT)
    cells = silver.to_cells(backfill_rows)
    gold.add_members(warehouse, cells)
    warehouse.declare(gold.FACT, PAYMENTS.overflow_types)
    empty_fact = warehouse.read(gold.FACT).limit(0)
    warehouse.replace_partitions(
        gold.FACT,
        empty_fact.unionByName(PAYMENTS.fact(cells), allowMissingColumns=True),
    )
    _truncate_out_of_scope_partitions(
        warehouse, gold.FACT, gold.TABLES[TIME.table], scope
    )
    if warehouse.exists(APPLIED_REVISIONS):
        _truncate_out_of_scope_partitions(
            warehouse, APPLIED_REVISIONS, APPLIED_REVISIONS, scope
        )
    gold.drop_unused_members(warehouse)

    warehouse.replace_partitions(silver.CLEAN, backfill_rows)
    _truncate_out_of_scope_partitions(warehouse, silver.CLEAN, silver.CLEAN, scope)
    clean_rows = warehouse.read(silver.CLEAN)
    star = gold.read_star(warehouse)
    validate_scope("clean", clean_rows, scope)

    members = (
        star.dimensions[TIME.table]
        .groupBy("anomes")
        .agg(F.count("*").alias("time_members"))
    )
    periods = literal_rows(
        warehouse.spark, outcomes.items(), {"anomes": "string", "outcome": "string"}
    )
    count_cols = ["clean_rows", "fact_rows", "time_members"]
    report = periods.join(summarize_periods(clean_rows, star), "anomes", "left").join(
        members, "anomes", "left"
    )
    return report.fillna(0, count_cols).select(
        "anomes", "outcome", *count_cols, "total_transactions", "total_value_brl"
    )


def _truncate_out_of_scope_partitions(
    warehouse: Warehouse, table: Table, period_table: Table, scope: Scope
) -> None:
    """Truncate the partitions of `table` whose period, looked up in `period_table`, is out of scope."""
    out_of_scope_rows = warehouse.read(period_table).where(
        ~scope.contains(F.col("anomes"))
    )
    for value in changes.partition_values(table, out_of_scope_rows):
        warehouse.empty_partition(table, value)


def _prepare_fact_for_updates(warehouse: Warehouse) -> None:
    """Add lineage and overflow columns to a newly built fact table and clear the previous build's applied revisions."""
    if not LINEAGE_TYPES.keys() <= set(gold.read_star(warehouse).fact.columns):
        warehouse.overwrite(
            APPLIED_REVISIONS,
            literal_rows(warehouse.spark, [], revisions.REVISION_TYPES),
        )
        warehouse.declare(gold.FACT, LINEAGE_TYPES | PAYMENTS.overflow_types)


def _merge_additive_measures(
    stored: DataFrame, additions: DataFrame, load_id: str
) -> DataFrame:
    def coalesce_overflow(measure: Measure) -> Column:
        return F.coalesce(measure.overflow, measure.column)

    was_stored = F.col("was_stored")
    is_added = F.col("is_added")
    added_measures = [
        coalesce_overflow(measure).alias(f"added_{measure.column}")
        for measure in PAYMENTS.measures
    ]
    joined = stored.withColumn("was_stored", F.lit(True)).join(
        additions.select(
            *PAYMENTS.keys, *added_measures, F.lit(True).alias("is_added")
        ),
        PAYMENTS.keys,
        "full",
    )
    sums = {}
    for measure in PAYMENTS.measures:
        sums |= measure.narrowed(
            null_safe_add(coalesce_overflow(measure), F.col(f"added_{measure.column}"))
        )
    lineage = {
        "load_id": F.when(is_added, load_id).otherwise(F.col("load_id")),
        "outcome": F.when(is_added & was_stored, "updated")
        .when(is_added, "inserted")
        .otherwise(F.col("outcome")),
    }
    return joined.withColumns(sums | lineage).select(*stored.columns)
