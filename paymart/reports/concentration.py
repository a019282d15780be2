"""Regional concentration reports: each region's share of national payment volume per month and role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import Scope
from paymart.model import PAYMENTS, REGION, SCOPE, TIME
from paymart.operators.ranking import ascending_order, add_concentration_metrics
from paymart.operators.star import Star
from paymart.plans import gold
from paymart.reports.business import TRANSACTIONS, VALUE, totals_by
from paymart.sources.warehouse import Table, Warehouse

VIEW = Table("gold", "regional_concentration")
VIEW_INPUTS = {
    PAYMENTS.fact_table: PAYMENTS.fact_types,
    TIME.table: TIME.types,
    REGION.table: REGION.types,
}

# This report uses SQL because persistent views are stored as SQL text. The fact table is scanned once and
# pre-aggregated by its foreign keys, and each window partition has one row per region. The cumulative share is
# computed from an exact running total so that it ends at exactly 1.
_VIEW_QUERY = """
WITH flows AS (
    SELECT id_tempo, id_regiao_pagador, id_regiao_recebedor,
           sum(valor_total) AS money, sum(quantidade_transacoes) AS payments
    FROM {mart_fact}
    GROUP BY id_tempo, id_regiao_pagador, id_regiao_recebedor
),
regional AS (
    SELECT period.anomes, side.papel, region.regiao,
           CAST(sum(money) AS decimal(28,2)) AS money, sum(payments) AS payments
    FROM flows UNPIVOT (id_regiao FOR papel IN (id_regiao_pagador AS Pagador, id_regiao_recebedor AS Recebedor)) side
    JOIN {mart_time} period USING (id_tempo)
    JOIN {mart_region} region USING (id_regiao)
    GROUP BY period.anomes, side.papel, region.regiao
),
placed AS (
    SELECT *,
           sum(money) OVER country AS all_money,
           sum(payments) OVER country AS all_payments,
           sum(money) OVER money_order AS money_so_far,
           sum(payments) OVER payments_order AS payments_so_far,
           dense_rank() OVER (PARTITION BY anomes, papel ORDER BY money DESC NULLS LAST) AS rank_valor,
           dense_rank() OVER (PARTITION BY anomes, papel ORDER BY payments DESC NULLS LAST) AS rank_quantidade
    FROM regional
    WINDOW country AS (PARTITION BY anomes, papel),
           money_order AS (PARTITION BY anomes, papel ORDER BY money DESC NULLS LAST, regiao NULLS LAST),
           payments_order AS (PARTITION BY anomes, papel ORDER BY payments DESC NULLS LAST, regiao NULLS LAST)
)
SELECT anomes, papel, regiao,
       money AS valor_total_regiao,
       payments AS quantidade_transacoes_regiao,
       all_money AS valor_total_nacional,
       all_payments AS quantidade_transacoes_nacional,
       if(all_money = 0, 0D, double(money) / double(all_money)) AS share_valor,
       if(all_payments = 0, 0D, payments / all_payments) AS share_quantidade,
       rank_valor,
       rank_quantidade,
       if(all_money = 0, 0D, double(money_so_far) / double(all_money)) AS cumulative_share_valor,
       if(all_payments = 0, 0D, payments_so_far / all_payments) AS cumulative_share_quantidade
FROM placed
"""

# Maps view column names to business report column names.
_REPORT_COLUMN_NAMES = {
    "anomes": "anomes",
    "papel": "role_pt",
    "regiao": "region",
    "share_valor": "value_share",
    "share_quantidade": "transaction_share",
    "rank_valor": "value_rank",
    "rank_quantidade": "transaction_rank",
    "cumulative_share_valor": "cumulative_value_share",
    "cumulative_share_quantidade": "cumulative_transaction_share",
}


def view_rows(star: Star) -> DataFrame:
    """Compute each region's totals, national shares, ranks and cumulative shares for all periods in `star`.

    Each payment is counted once for the payer's region (`Pagador`) and once for the receiver's (`Recebedor`).
    """
    return star.fact.sparkSession.sql(
        _VIEW_QUERY, **{name: star.tables[name] for name in VIEW_INPUTS}
    )


def publish_view(warehouse: Warehouse, view: Table = VIEW) -> DataFrame:
    """Publish the `view_rows` query as a view over the warehouse's gold tables. It reflects later changes to them."""
    return warehouse.publish_view(
        view, _VIEW_QUERY, [gold.TABLES[name] for name in VIEW_INPUTS]
    )


def regional_concentration(view_df: DataFrame, scope: Scope = SCOPE) -> DataFrame:
    """Return in-scope shares, ranks and cumulative shares, sorted by month, role and value rank."""
    report_df = (
        scope.filter(view_df, "anomes")
        .select(*_REPORT_COLUMN_NAMES)
        .toDF(*_REPORT_COLUMN_NAMES.values())
    )
    return report_df.orderBy(
        "anomes", "role_pt", "value_rank", *ascending_order("region")
    )


def concentration_by(star: Star, attribute: str, scope: Scope = SCOPE) -> DataFrame:
    """The figures of `regional_concentration` for the labels of any attribute, per month."""
    totals_df = totals_by(star, scope, "anomes", attribute)
    measures = {"value": VALUE, "transaction": TRANSACTIONS}
    return add_concentration_metrics(totals_df, ["anomes"], attribute, measures).drop(
        VALUE, TRANSACTIONS
    )


def concentration_index(view_df: DataFrame, scope: Scope = SCOPE) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of both measures and the top region by value, per month and role.

    `share_gap` is the dissimilarity index: the fraction of value that would have to move between regions to match
    the distribution of transactions.
    """
    value_share = F.col("share_valor")
    transaction_share = F.col("share_quantidade")
    return (
        scope.filter(view_df, "anomes")
        .groupBy("anomes", "papel")
        .agg(
            F.count("*").alias("regions"),
            F.sum(value_share * value_share).alias("value_index"),
            F.sum(transaction_share * transaction_share).alias("transaction_index"),
            (F.sum(F.abs(value_share - transaction_share)) / 2).alias("share_gap"),
            F.min(F.when(F.col("rank_valor") == 1, F.col("regiao"))).alias(
                "leading_region"
            ),
        )
    )
