"""Maintenance jobs for an externally loaded star schema with opaque ids and no enforced constraints."""

import itertools
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.keys import surrogate_key
from paymart.model import CATEGORIES, CELL_KEYS, MEASURES, TIME, UNKNOWN_AGE
from paymart.operators.frames import run_concurrently, literal_rows, union_all
from paymart.operators.ranking import ascending_order
from paymart.operators.star import Dimension, DimensionLink, Star
from paymart.plans import gold
from paymart.quality.integrity import validate_integrity
from paymart.sources.scratch import materialize
from paymart.sources.warehouse import Table, Warehouse

WIDE_TABLE = Table("gold", "payments_wide", partition="anomes")

UNKNOWN_ID = -1
UNKNOWN_LABEL = "UNKNOWN"


def deduplicate_dimension(star: Star, link: DimensionLink) -> DataFrame:
    """Drop null ids from the linked dimension and deduplicate by id, keeping the row whose labels sort first."""
    dimension = link.dimension
    sort_order = ascending_order(
        *dict.fromkeys([*link.names.values(), *dimension.labels])
    )
    row_number = F.row_number().over(
        Window.partitionBy(dimension.key).orderBy(*sort_order)
    )
    members = star.members_of(link).where(F.isnotnull(dimension.key))
    return (
        members.withColumn("place", row_number)
        .where("place = 1")
        .select(*dimension.types)
    )


def flatten(star: Star, target: Warehouse) -> DataFrame:
    """Write and return a denormalized table with exactly one row per fact row and labels in place of ids."""
    views = {
        link: link.view(deduplicate_dimension(star, link), link.label_attributes)
        for link in star.schema.links
    }
    # Spark writes nulls and empty strings to the same partition, so a flag is needed to distinguish them.
    is_blank = F.col("anomes").eqNullSafe("").alias("blank_period")
    denormalized = star.look_up(views, regroup_by=TIME.key).select(
        *CELL_KEYS, *MEASURES, is_blank
    )
    period = F.when(F.col("blank_period"), "").otherwise(F.col("anomes"))
    return (
        target.overwrite(WIDE_TABLE, denormalized)
        .withColumn("anomes", period)
        .drop("blank_period")
    )


def repair_star(star: Star, target: Warehouse) -> Star:
    """Write, validate and return a repaired copy of the star schema, preserving its totals.

    Each dimension is deduplicated by id and gets an unknown member, to which null and orphaned foreign keys are mapped.
    Fact rows with the same keys are summed into one row, with the original row count in `source_rows`.
    """
    schema = star.schema
    dimensions = {
        dimension.table: _add_unknown_member(star, dimension)
        for dimension in schema.dimensions
    }
    key_lookups = {
        link: link.view(star.members_of(link), {})
        .distinct()
        .withColumn(f"known_{link.key}", F.col(link.key))
        for link in schema.links
    }
    foreign_keys = [
        F.coalesce(f"known_{key}", F.lit(UNKNOWN_ID)).alias(key) for key in schema.keys
    ]
    fact = (
        star.look_up(key_lookups)
        .groupBy(*foreign_keys)
        .agg(*schema.measure_sums(), F.count("*").alias("source_rows"))
    )
    repaired = gold.write_star(target, Star(schema, fact, dimensions))
    validate_integrity(repaired)
    return repaired


def upsert_categories(
    star: Star, clean_rows: DataFrame, target: Warehouse
) -> DataFrame:
    """Write the nature, purpose and channel dimensions, inserting any new labels found in `clean_rows`.

    Existing rows are unchanged. Returns the union of the three dimensions, with inserted members flagged `is_new`.
    """
    existing = gold.union_category_dimensions(star)
    new_labels = (
        gold.extract_category_members(clean_rows)
        .drop("member_id")
        .join(existing, ["dimension", "label"], "left_anti")
    )
    members = existing.withColumn("is_new", F.lit(False)).unionByName(
        _assign_surrogate_keys(new_labels, existing).withColumn("is_new", F.lit(True))
    )

    def write_dimension(name: str) -> tuple[str, DataFrame]:
        dimension = star.schema.link_of(name).dimension
        rows = members.where(F.col("dimension") == name).select(
            "member_id", "label", "is_new"
        )
        return dimension.table, target.overwrite(
            gold.TABLES[dimension.table], rows.toDF(*dimension.types, "is_new")
        )

    updated = star.with_dimensions(
        dict(
            run_concurrently(
                target.spark, [partial(write_dimension, name) for name in CATEGORIES]
            )
        )
    )
    return gold.union_category_dimensions(updated, "is_new").selectExpr(
        "dimension",
        "label",
        "member_id",
        "if(is_new, NULL, member_id) AS stored_id",
        "is_new",
    )


def _add_unknown_member(star: Star, dimension: Dimension) -> DataFrame:
    labels = [
        UNKNOWN_AGE if label == "faixa_etaria" else UNKNOWN_LABEL
        for label in dimension.labels
    ]
    unknown_member = (UNKNOWN_ID, *labels, *[None] * len(dimension.derived))
    members = deduplicate_dimension(star, star.schema.links_to(dimension)[0]).where(
        F.col(dimension.key) != UNKNOWN_ID
    )
    return members.unionByName(
        literal_rows(members.sparkSession, [unknown_member], dimension.types)
    )


def _assign_surrogate_keys(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each new label its standard hash key, rehashing with a salt on collision until the key is unused."""
    key_cols = ["dimension", "member_id"]
    assigned: list[DataFrame] = []
    for attempt in itertools.count():
        hash_inputs = [F.col("label"), F.lit(attempt)] if attempt else [F.col("label")]
        used_keys = (
            union_all([members, *assigned])
            .select(*key_cols, F.lit(True).alias("taken"))
            .distinct()
        )
        is_assignable = F.isnull("taken") & (
            F.row_number().over(Window.partitionBy(*key_cols).orderBy("label")) == 1
        )
        candidates = labels.withColumn("member_id", surrogate_key(*hash_inputs)).join(
            used_keys, key_cols, "left"
        )
        candidates = materialize(
            candidates.select(
                "dimension", "label", "member_id", is_assignable.alias("wins")
            )
        )
        assigned.append(candidates.where("wins").drop("wins"))
        labels = candidates.where("NOT wins").select("dimension", "label")
        if labels.isEmpty():
            break
    return union_all(assigned)
