"""Additive model of log ticket size, trained on earlier periods and evaluated on later ones.

The log ticket is modelled as the mean for its nature plus one effect each for purpose, age group and region.
Effects are fitted sequentially, each on the residuals of the previous ones. Rows are aggregated per feature
combination in one pass, and all fitting uses those aggregates.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.analytics.tickets import with_ticket
from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ("natureza", "finalidade", "pag_age_group", "pag_regiao")


def predict_log_tickets(
    clean_rows: DataFrame, test_from: str, shrinkage_rows: int = 20
) -> DataFrame:
    """Return the actual and predicted mean log ticket per combination of `FEATURES`, from `test_from` onwards.

    Each effect is shrunk by adding `shrinkage_rows` pseudo-observations with zero residual, so rare labels get little
    weight and unseen labels get none. Logs the test MSE of the model and of a baseline using only the nature means.
    """
    target = F.log("ticket")
    group_stats = materialize(
        with_ticket(clean_rows)
        .groupBy(*FEATURES, (F.col("anomes") >= test_from).alias("is_test"))
        .agg(
            F.count("*").alias("size"),
            F.avg(target).alias("actual"),
            F.var_pop(target).alias("variance"),
        )
    )
    overall_mean = (
        group_stats.where("NOT is_test")
        .selectExpr("sum(size * actual) / sum(size)")
        .collect()[0][0]
    )
    fitted = _add_effect(
        group_stats.withColumn("predicted", F.lit(overall_mean).cast("double")),
        FEATURES[0],
        0,
    )
    fitted = fitted.withColumn("baseline", F.col("predicted"))
    for feature in FEATURES[1:]:
        fitted = _add_effect(fitted, feature, shrinkage_rows)

    test_stats = fitted.where("is_test")
    errors = test_stats.agg(
        _mean_squared_error("predicted"), _mean_squared_error("baseline")
    ).collect()[0]
    logger.info(
        "mean squared error on the test rows: model %s, nature means %s", *errors
    )
    return test_stats.selectExpr(
        *FEATURES,
        "size AS test_rows",
        "actual AS actual_log_ticket",
        "predicted AS predicted_log_ticket",
    )


def _add_effect(group_stats: DataFrame, feature: str, shrinkage_rows: int) -> DataFrame:
    effect = F.expr(
        f"sum(size * (actual - predicted)) / (sum(size) + {shrinkage_rows}) AS effect"
    )
    effects = materialize(group_stats.where("NOT is_test").groupBy(feature).agg(effect))
    adjusted = lookup_join(group_stats, effects, [feature]).withColumn(
        "predicted", F.expr("predicted + coalesce(effect, 0)")
    )
    return adjusted.drop("effect")


def _mean_squared_error(prediction_col: str) -> Column:
    """Compute row-level MSE from group statistics: the size-weighted mean of variance plus squared bias."""
    return F.expr(
        f"sum(size * (variance + pow(actual - {prediction_col}, 2))) / sum(size)"
    )
