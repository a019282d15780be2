"""Monthly fault rates for the clean table, with alerts when they exceed their thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.numbers import decimal_literal
from paymart.model import NOT_INFORMED
from paymart.operators.frames import stack
from paymart.sources.changes import append_unseen
from paymart.sources.warehouse import Table, Warehouse

FAULT_RATES = Table("quality", "fault_rates")
ALERTS = Table("quality", "alerts")


@dataclass(frozen=True)
class AlertRule:
    """A SQL condition that flags bad rows in the clean table, and the maximum fraction of them allowed per month."""

    condition: str
    threshold: float


RULES = {
    "null_value": AlertRule("valor IS NULL", 0.01),
    "null_quantity": AlertRule("quantidade IS NULL", 0.01),
    "negative_measure": AlertRule("valor < 0 OR quantidade < 0", 0.01),
    "unknown_payer_region": AlertRule(f"pag_regiao = '{NOT_INFORMED}'", 0.05),
}


def compute_fault_rates(
    clean_rows: DataFrame, rules: Mapping[str, AlertRule] = RULES
) -> DataFrame:
    """Compute each rule's fault rate per period. Decimal comparison ensures a rate at its threshold doesn't alert."""
    bad_row_counts = [
        F.count_if(F.expr(rule.condition)).alias(name) for name, rule in rules.items()
    ]
    per_rule = {
        name: {"bad_rows": name, "threshold": decimal_literal(rule.threshold)}
        for name, rule in rules.items()
    }
    counts = clean_rows.groupBy("anomes").agg(
        F.count("*").alias("row_count"), *bad_row_counts
    )
    return counts.select(
        "anomes", "row_count", stack("rule_name", per_rule)
    ).selectExpr(
        "anomes",
        "rule_name",
        "row_count",
        "bad_rows",
        "bad_rows / row_count AS bad_rate",
        "CAST(threshold AS double) AS threshold",
        "bad_rows > threshold * row_count AS alert",
    )


def monitor_fault_rates(
    warehouse: Warehouse, clean_rows: DataFrame, rules: Mapping[str, AlertRule] = RULES
) -> DataFrame:
    """Write and return the current fault rates, and append any alerts that have not already been raised."""
    rates = warehouse.overwrite(FAULT_RATES, compute_fault_rates(clean_rows, rules))
    alerts = (
        rates.where("alert")
        .drop("alert")
        .withColumn("raised_at", F.current_timestamp())
    )
    append_unseen(warehouse, ALERTS, alerts, ["anomes", "rule_name"])
    return rates
