"""The gold layer: a star schema with six dimensions and one aggregated fact table.

The seven tables must be consistent with each other, so they are staged individually and published in one commit.
Readers see the previous version until that commit, and continue to see it if the rebuild fails.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paymart.functions.keys import surrogate_key
from paymart.functions.periods import Scope
from paymart.model import CATEGORIES, CELL_KEYS, MEASURES, PAYMENTS, SCOPE, TIME
from paymart.operators.frames import run_concurrently, stack, union_tagged
from paymart.operators.star import Dimension, DimensionLink, Star
from paymart.plans.silver import to_cells
from paymart.quality.integrity import (
    summarize_foreign_key_usage,
    observe_key_violations,
)
from paymart.quality.periods import validate_scope
from paymart.sources import changes
from paymart.sources.scratch import materialize, scratch_scope
from paymart.sources.warehouse import Table, TableMissing, TableVersion, Warehouse

logger = logging.getLogger(__name__)

FACT = Table(
    "gold", PAYMENTS.fact_table, partition=TIME.key, regroup=True, group="star"
)
TABLES = {FACT.name: FACT} | {
    dim.table: Table("gold", dim.table, group="star") for dim in PAYMENTS.dimensions
}


def explode_categories() -> Column:
    """Return a generator expression that unpivots nature, purpose and channel into `dimension` and `label`."""
    return stack("dimension", {name: {"label": name} for name in CATEGORIES})


def extract_category_members(clean_rows: DataFrame) -> DataFrame:
    """Extract the nature, purpose and channel dimension members into one DataFrame, in a single scan."""
    labels_df = to_cells(clean_rows).select(explode_categories()).distinct()
    return labels_df.select(
        "dimension", surrogate_key(F.col("label")).alias("member_id"), "label"
    )


def union_category_dimensions(star: Star, *extra_cols: str) -> DataFrame:
    """Union the nature, purpose and channel dimensions, including `extra_cols` from each."""

    def select_members(link: DimensionLink) -> DataFrame:
        (label,) = link.dimension.labels
        return star.members_of(link).selectExpr(
            f"{label} AS label", f"{link.dimension.key} AS member_id", *extra_cols
        )

    return union_tagged(
        {name: select_members(star.schema.link_of(name)) for name in CATEGORIES},
        "dimension",
    )


def build_star(
    warehouse: Warehouse, clean_rows: DataFrame, scope: Scope = SCOPE
) -> Star:
    """Build and publish the star schema from clean rows. Empty or out-of-scope input fails before any write."""
    validate_scope("clean", clean_rows, scope)
    return build_star_unchecked(warehouse, clean_rows)


def build_star_unchecked(warehouse: Warehouse, clean_rows: DataFrame) -> Star:
    """Rebuild and publish the star schema from clean rows, skipping the scope validation in `build_star`."""
    tasks = [
        partial(stage, warehouse, clean_rows)
        for stage in (stage_dimensions, stage_fact)
    ]
    staged_dimensions, staged_fact = run_concurrently(warehouse.spark, tasks)
    publish(warehouse, staged_dimensions | staged_fact)
    return read_star(warehouse)


def write_star(warehouse: Warehouse, star: Star) -> Star:
    """Overwrite the gold tables, including their schemas, with `star` and return the stored result."""
    publish(warehouse, _stage_tables(warehouse, star.tables))
    return read_star(warehouse)


def stage_dimensions(
    warehouse: Warehouse, clean_rows: DataFrame
) -> dict[str, TableVersion]:
    """Build the six dimensions in a single scan of the clean rows and stage them for `publish`."""
    with scratch_scope(warehouse.spark):
        return _stage_tables(warehouse, _build_dimensions(to_cells(clean_rows)))


def stage_fact(warehouse: Warehouse, clean_rows: DataFrame) -> dict[str, TableVersion]:
    """Build the fact table from clean rows, stage it for `publish`, and log duplicate and null key counts.

    The files also contain the overflow columns, which stay hidden until a merge adds them to the table schema.
    """
    observation = Observation()
    version = warehouse.stage(
        FACT,
        observe_key_violations(
            PAYMENTS.fact(to_cells(clean_rows)), PAYMENTS.keys, observation
        ),
    )
    violations = {name: count for name, count in observation.get.items() if count}
    logger.log(
        logging.WARNING if violations else logging.INFO,
        "faults in the fact's ids: %s",
        violations or "none",
    )
    return {FACT.name: version._replace(columns=PAYMENTS.fact_types)}


def publish(warehouse: Warehouse, staged: Mapping[str, Sequence]) -> None:
    """Commit the staged versions of all seven tables, each given as a `TableVersion` or a sequence of its fields."""
    missing_tables = [name for name in TABLES if name not in staged]
    if missing_tables:
        raise TableMissing(f"cannot publish a star without {', '.join(missing_tables)}")
    warehouse.commit(
        {table: TableVersion(*staged[name]) for name, table in TABLES.items()}
    )


def read_star(warehouse: Warehouse) -> Star:
    """Read the latest published fact and dimension tables."""
    read_tasks = [partial(warehouse.read, table) for table in TABLES.values()]
    tables = dict(
        zip(TABLES, run_concurrently(warehouse.spark, read_tasks), strict=True)
    )
    return Star(PAYMENTS, tables.pop(FACT.name), tables)


def add_members(warehouse: Warehouse, cells: DataFrame) -> None:
    """Append the dimension members referenced by `cells` that are not stored yet.

    Idempotent. Call this before loading the cells into the fact table so that readers never see orphaned keys.
    """

    def append_new_members(dimension: Dimension) -> None:
        changes.append_unseen(
            warehouse,
            TABLES[dimension.table],
            required_members[dimension.table],
            [dimension.key],
        )

    with scratch_scope(warehouse.spark):
        required_members = _build_dimensions(cells)
        run_concurrently(
            warehouse.spark,
            [partial(append_new_members, dim) for dim in PAYMENTS.dimensions],
        )


def drop_unused_members(warehouse: Warehouse) -> None:
    """Delete dimension members that no fact row references. The remaining members keep their surrogate keys."""
    star = read_star(warehouse)

    def get_used_members(dimension: Dimension) -> DataFrame:
        keys_df = used_keys_df.where(F.col("dimension") == dimension.table).select(
            F.col("member_id").alias(dimension.key)
        )
        return star.dimensions[dimension.table].join(
            keys_df, dimension.key, "left_semi"
        )

    with scratch_scope(warehouse.spark):
        used_keys_df = materialize(
            summarize_foreign_key_usage(star).select("dimension", "member_id")
        )
        staged = _stage_tables(
            warehouse, {dim.table: get_used_members(dim) for dim in PAYMENTS.dimensions}
        )
    warehouse.commit({TABLES[name]: version for name, version in staged.items()})


def denormalize_fact(star: Star, *extra_cols: str) -> DataFrame:
    """Denormalize the fact table into cells with their labels and measures, followed by `extra_cols`."""
    return star.labelled().select(*CELL_KEYS, *MEASURES, *extra_cols)


def _build_dimensions(cells: DataFrame) -> dict[str, DataFrame]:
    return PAYMENTS.dimension_tables(materialize(PAYMENTS.label_list(cells)))


def _stage_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, TableVersion]:
    write_tasks = [
        partial(warehouse.stage, TABLES[name], df) for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(warehouse.spark, write_tasks), strict=True)
    )
