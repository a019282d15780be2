"""Star schema integrity checks: grain, keys, value domains and derived shares."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from paymart.model import AGE_GROUPS, USER
from paymart.operators.frames import run_concurrently, union_tagged
from paymart.operators.star import DimensionLink, Star

SHARE_TOLERANCE = 1e-6


class StarIntegrityError(ValueError):
    """Raised when a star schema has orphaned foreign keys, duplicate dimension ids or duplicate fact keys."""


def observe_key_violations(
    fact_df: DataFrame, keys: Sequence[str], observation: Observation
) -> DataFrame:
    """The fact's rows. Computing them tells `faults` the repeated id combinations and the nulls in each id column.

    Rows that come out of a grouping by these ids are not shuffled again for that.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_hash", *keys).orderBy("_hash")
    )
    numbered_df = fact_df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_copy", row_number
    )
    null_counts = [F.count_if(F.isnull(key)).alias(f"null_{key}") for key in keys]
    duplicate_count = F.count_if(F.col("_copy") == 2).alias("repeated_combinations")
    return numbered_df.observe(observation, duplicate_count, *null_counts).select(
        *fact_df.columns
    )


def find_grain_violations(star: Star) -> DataFrame:
    """Find key combinations shared by multiple fact rows. If `distinct_figures` is 1, the rows are exact duplicates."""
    row_counts = star.fact.groupBy(*star.schema.fact_types).count()
    key_counts = row_counts.groupBy(*star.schema.keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_figures")
    )
    return key_counts.where("row_count > 1")


def summarize_foreign_key_usage(
    star: Star,
    links: Sequence[DimensionLink] | None = None,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Compute fact row counts, totals and `further` measure aggregates per foreign key column and value in one scan.

    All key checks join to this summary instead of the fact table, as it is about as small as the dimensions.
    """
    links = links or star.schema.links
    measures = star.schema.measures
    exploded_df = star.fact.select(
        F.posexplode(F.array(*[link.key for link in links])).alias("link", "member_id"),
        *[measure.column for measure in measures],
    )
    totals = [F.sum(measure.column).alias(measure.total) for measure in measures]
    usage = exploded_df.groupBy("link", "member_id").agg(
        F.count("*").alias("fact_rows"), *totals, *further
    )
    return usage.select(
        F.get(F.lit([link.key for link in links]), "link").alias("fk_column"),
        F.get(F.lit([link.dimension.table for link in links]), "link").alias(
            "dimension"
        ),
        *usage.columns[1:],
    )


def get_member_ids(star: Star) -> DataFrame:
    """Return the `dimension` and `member_id` of every dimension row."""
    ids_by_dimension = {
        dimension.table: star.dimensions[dimension.table].selectExpr(
            f"{dimension.key} AS member_id"
        )
        for dimension in star.schema.dimensions
    }
    return union_tagged(ids_by_dimension, "dimension")


def orphan_ids(star: Star) -> DataFrame:
    """Find foreign keys with no dimension member, including nulls, and the rows and totals each drops from reports."""
    usage = summarize_foreign_key_usage(star)
    orphans = usage.join(get_member_ids(star), ["dimension", "member_id"], "left_anti")
    return orphans.select(*usage.columns).withColumnRenamed("member_id", "orphan_id")


def find_role_mismatches(star: Star) -> DataFrame:
    """Find foreign keys whose member exists only for another role, such as a payer key referencing a receiver region.

    Reports ignore the stored role and these keys pass the orphan check, but a query filtering on role drops their
    rows. Members with a missing or misspelt role do not belong to another role, so they are not reported.
    """
    links = [link for link in star.schema.links if link.fixed]

    def has_role(link: DimensionLink) -> Column:
        return F.bool_or(F.array(*link.fixed) == F.lit(list(link.fixed.values())))

    def flag_mismatches(link: DimensionLink) -> DataFrame:
        has_any_role = F.array_max(
            F.array(*map(has_role, star.schema.links_to(link.dimension)))
        )
        by_id = star.members_of(link).groupBy(
            F.col(link.dimension.key).alias("member_id")
        )
        return by_id.agg((has_any_role & ~has_role(link)).alias("is_misfit"))

    mismatches = union_tagged(
        {link.key: flag_mismatches(link) for link in links}, "fk_column"
    ).where("is_misfit")
    return (
        summarize_foreign_key_usage(star, links)
        .join(mismatches, ["fk_column", "member_id"], "left_semi")
        .drop("dimension")
    )


def find_duplicate_ids(star: Star) -> DataFrame:
    """Find duplicate ids in each dimension, including nulls, with the number of distinct row `variants` per id."""

    def serialize_members(table: str, key: str) -> DataFrame:
        members = star.dimensions[table]
        return members.select(
            F.col(key).alias("member_id"),
            F.to_json(F.struct(*members.columns)).alias("variant"),
        )

    df = union_tagged(
        {
            dim.table: serialize_members(dim.table, dim.key)
            for dim in star.schema.dimensions
        },
        "table_name",
    )
    id_counts = df.groupBy("table_name", "member_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("variant").alias("variants")
    )
    return id_counts.where("row_count > 1")


def compute_duplicate_id_impact(star: Star) -> DataFrame:
    """Extend `find_duplicate_ids` with the number of fact references to each id, which would fan out in a join."""
    usage_by_id = summarize_foreign_key_usage(star).groupBy(
        F.col("dimension").alias("table_name"), "member_id"
    )
    counts = usage_by_id.agg(F.sum("fact_rows").alias("fact_references"))
    return (
        find_duplicate_ids(star)
        .join(counts, ["table_name", "member_id"], "left")
        .fillna({"fact_references": 0})
    )


def check_age_group_domain(
    star: Star, allowed_groups: Sequence[str] = AGE_GROUPS
) -> DataFrame:
    """Count user dimension `members` per age group and flag whether the group is `allowed` (null for a null label)."""
    labels = (
        star.dimensions[USER.table]
        .groupBy("faixa_etaria")
        .agg(F.count("*").alias("members"))
    )
    return labels.withColumn("allowed", F.col("faixa_etaria").isin(*allowed_groups))


def summarize_age_group_usage(
    star: Star, allowed_groups: Sequence[str] = AGE_GROUPS
) -> DataFrame:
    """Extend `check_age_group_domain` with each age group's fact row count per role."""
    links = star.schema.links_to(USER)
    members = (
        star.dimensions[USER.table]
        .selectExpr(f"{USER.key} AS member_id", "faixa_etaria AS label")
        .distinct()
    )
    role_counts = [
        F.sum(F.when(F.col("fk_column") == link.key, F.col("fact_rows"))).alias(
            f"{link.role.lower()}_fact_rows"
        )
        for link in links
    ]
    usage = (
        summarize_foreign_key_usage(star, links)
        .join(members, "member_id")
        .groupBy("label")
        .agg(*role_counts)
    )
    join_condition = F.col("faixa_etaria").eqNullSafe(F.col("label"))
    return (
        check_age_group_domain(star, allowed_groups)
        .join(usage, join_condition, "left")
        .drop("label")
        .fillna(0)
    )


def validate_integrity(star: Star) -> None:
    """Raise `StarIntegrityError` unless every foreign key matches exactly one member and the fact grain is unique."""
    checks = {
        "orphaned ids": orphan_ids(star),
        "repeated dimension ids": find_duplicate_ids(star),
        "repeated id combinations": star.fact.groupBy(*star.schema.keys)
        .count()
        .where("count > 1"),
    }
    counts = run_concurrently(
        star.fact.sparkSession, [partial(DataFrame.count, df) for df in checks.values()]
    )
    failed_checks = [name for name, count in zip(checks, counts, strict=True) if count]
    if failed_checks:
        raise StarIntegrityError(f"the star has {' and '.join(failed_checks)}")


def check_share_sums(view: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Check that the regional shares in the concentration view sum to 1 for each month and role.

    A national total of 0 passes because its shares are undefined. A null total fails.
    """

    def has_valid_sum(share_col: str, total_col: str) -> Column:
        return F.coalesce(
            (F.abs(F.sum(share_col) - 1) <= tolerance) | (F.max(total_col) == 0),
            F.lit(False),
        )

    share_to_total = {
        "share_valor": "valor_total_nacional",
        "share_quantidade": "quantidade_transacoes_nacional",
    }
    return view.groupBy("anomes", "papel").agg(
        *[F.sum(share_col).alias(f"sum_{share_col}") for share_col in share_to_total],
        *[F.max(total_col).alias(total_col) for total_col in share_to_total.values()],
        F.count_distinct("regiao").alias("distinct_regions"),
        *[
            has_valid_sum(share_col, total_col).alias(f"{share_col}_ok")
            for share_col, total_col in share_to_total.items()
        ],
    )


def filter_share_violations(share_sums: DataFrame) -> DataFrame:
    """Return the rows from `check_share_sums` that fail for either measure."""
    return share_sums.where("NOT (share_valor_ok AND share_quantidade_ok)")
