"""Association rule mining over the values of a small number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.numbers import decimal_literal
from paymart.sources.scratch import materialize


def association_rules(
    baskets: DataFrame,
    columns: Sequence[str],
    weight_col: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine association rules with a single-item consequent. Baskets must have positive weights and no nulls.

    Each basket has exactly one item per column, so a cube counts all itemsets in one aggregation, and at most
    1 / `min_support` itemsets per column combination can be frequent. Both thresholds use exact decimal comparison.
    Items are formatted as `column=value`. The output `weight_col` is the total weight of baskets supporting the rule.
    """
    items = [F.concat(F.lit(f"{name}="), name) for name in columns]
    itemsets = baskets.cube(*columns).agg(F.sum(weight_col).alias(weight_col))
    total_weight = baskets.agg(F.sum(weight_col)).scalar()
    weighted_itemsets = itemsets.select(
        F.array(*items).alias("items"), weight_col, total_weight.alias("total")
    )
    frequent = materialize(
        weighted_itemsets.where(
            F.col(weight_col) >= decimal_literal(min_support) * F.col("total")
        )
    )

    def mask_items(is_consequent: bool) -> Column:
        return F.transform(
            "items",
            lambda item, index: F.when(
                (index == F.col("index")) == is_consequent, item
            ),
        )

    def select_weights(name: str) -> DataFrame:
        return frequent.select(
            F.col("items").alias(name), F.col(weight_col).alias(f"{name}_weight")
        )

    candidates = (
        frequent.where(F.size(F.array_compact("items")) > 1)
        .select("*", F.posexplode("items").alias("index", "consequent"))
        .where(F.isnotnull("consequent"))
        .withColumns({"given": mask_items(False), "implied": mask_items(True)})
    )
    rules = candidates.join(select_weights("given"), "given").join(
        select_weights("implied"), "implied"
    )
    confidence = F.col(weight_col) / F.col("given_weight")
    return rules.where(
        F.col(weight_col) >= decimal_literal(min_confidence) * F.col("given_weight")
    ).select(
        F.concat_ws(" & ", "given").alias("antecedent"),
        "consequent",
        weight_col,
        (F.col(weight_col) / F.col("total")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("implied_weight") / F.col("total"))).alias("lift"),
    )
