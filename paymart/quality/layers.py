"""Reconciliation and schema checks across the bronze, silver and gold layers."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import fingerprint
from paymart.functions.numbers import exact_sum
from paymart.functions.periods import Scope
from paymart.model import CELL_KEYS, MEASURES, MONEY, PROFILE, SCOPE, TIME
from paymart.operators.frames import literal_rows, union_all, union_tagged
from paymart.operators.star import Star
from paymart.plans.silver import parse_raw_value, to_cells

# Expected types of the period and measure columns; a slash separates accepted alternatives.
_ANY_INTEGER = "int/long/bigint"
ROW_TYPES = {"anomes": "string", "valor": MONEY, "quantidade": _ANY_INTEGER}
FACT_TYPES = {"valor_total": MONEY, "quantidade_transacoes": _ANY_INTEGER}


def count_layer_rows(
    extracts: Mapping[str, DataFrame], clean_df: DataFrame, star: Star
) -> DataFrame:
    """Count the rows in every bronze, silver and gold table."""

    def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
        counts = {
            name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
        }
        return union_tagged(counts, "table_name")

    layers = {"bronze": extracts, "silver": {"clean": clean_df}, "gold": star.tables}
    return union_tagged(
        {layer: count_table_rows(tables) for layer, tables in layers.items()}, "layer"
    )


def check_types(
    datasets: Mapping[str, DataFrame], expected_types: Mapping[str, str]
) -> DataFrame:
    """Check each dataset's schema against the expected types without reading any rows. A missing column fails."""
    results = []
    for dataset, df in datasets.items():
        dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
        for column, expected in expected_types.items():
            results.append(
                (
                    dataset,
                    column,
                    expected,
                    dtypes.get(column),
                    dtypes.get(column) in expected.split("/"),
                )
            )
    string_columns = ("dataset", "column_name", "expected_dtype", "actual_dtype")
    result_types = dict.fromkeys(string_columns, "string") | {"passed": "boolean"}
    return literal_rows(
        next(iter(datasets.values())).sparkSession, results, result_types
    )


def reconcile_layers(
    extracts: Iterable[DataFrame], clean_df: DataFrame, star: Star, scope: Scope = SCOPE
) -> DataFrame:
    """Reconcile each period's row count, transactions and value across the three layers and assign a `status`.

    An in-scope period is `balanced` if cleaning kept all its rows and both measures match in every layer; otherwise
    its status is `differs`. The fact table may have fewer rows because it is aggregated to the cell grain.
    """
    period = F.col("anomes")
    raw_df = union_all(
        extract.select(
            period.cast("string"), "quantidade", parse_raw_value(extract).alias("valor")
        )
        for extract in extracts
    )
    layers = [
        _aggregate_layer_by_period("raw", raw_df),
        _aggregate_layer_by_period("clean", clean_df),
        _aggregate_fact_by_period(star),
    ]
    metric_cols = [
        f"{layer}_{metric}"
        for metric in ("rows", "transactions", "value")
        for layer in ("raw", "clean", "fact")
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layers
    )
    wide_df = (
        combined_df.groupBy(period)
        .agg(*[F.max(name).alias(name) for name in metric_cols])
        .fillna(0, metric_cols[:3])
    )

    def layers_match(metric: str) -> Column:
        clean_total = F.col(f"clean_{metric}")
        return F.col(f"raw_{metric}").eqNullSafe(clean_total) & F.col(
            f"fact_{metric}"
        ).eqNullSafe(clean_total)

    is_balanced = (
        (F.col("raw_rows") == F.col("clean_rows"))
        & layers_match("transactions")
        & layers_match("value")
    )
    status = F.when(period.isNull() | ~scope.contains(period), "out_of_scope").when(
        is_balanced, "balanced"
    )
    return wide_df.withColumn("status", status.otherwise("differs"))


def summarize_periods(clean_df: DataFrame, star: Star) -> DataFrame:
    """Return the clean row count, fact row count and fact totals for each period."""
    joined_df = _aggregate_layer_by_period("clean", clean_df).join(
        _aggregate_fact_by_period(star), "anomes", "full"
    )
    return joined_df.selectExpr(
        "anomes",
        "coalesce(clean_rows, 0) AS clean_rows",
        "coalesce(fact_rows, 0) AS fact_rows",
        "fact_transactions AS total_transactions",
        "fact_value AS total_value_brl",
    )


def compute_cell_drift(clean_df: DataFrame, star: Star) -> DataFrame:
    """Count the cells per period where later loads have caused the fact table to drift from the clean table.

    `cell_missing` counts cells found only in the clean table, `cell_extra` those found only in the fact table, and
    `cell_differs` those with mismatched measures. Cells are matched on a fingerprint of their labels.
    """
    sides = {"clean": to_cells(clean_df), "fact": star.labelled()}
    combined_df = union_tagged(
        {side: df.select(*CELL_KEYS, *MEASURES) for side, df in sides.items()}, "side"
    )
    fingerprint_cols = fingerprint("profile", *PROFILE)

    def sum_measures(side: str) -> Column:
        is_from_side = F.col("side") == side
        sums = [
            exact_sum(F.when(is_from_side, F.col(measure.column)), measure.dtype)
            for measure in star.schema.measures
        ]
        return F.when(F.bool_or(is_from_side), F.struct(*sums)).alias(side)

    cells = (
        combined_df.withColumns(fingerprint_cols)
        .groupBy("anomes", *fingerprint_cols)
        .agg(*map(sum_measures, sides))
    )
    return cells.groupBy("anomes").agg(
        F.count_if(F.isnull("fact")).alias("cell_missing"),
        F.count_if(F.isnull("clean")).alias("cell_extra"),
        F.count_if(F.col("clean") != F.col("fact")).alias("cell_differs"),
    )


def _aggregate_layer_by_period(layer: str, df: DataFrame) -> DataFrame:
    return df.groupBy("anomes").agg(
        F.count("*").alias(f"{layer}_rows"),
        F.sum("quantidade").alias(f"{layer}_transactions"),
        F.sum("valor").alias(f"{layer}_value"),
    )


def _aggregate_fact_by_period(star: Star) -> DataFrame:
    """Sum the fact table by period, pre-aggregating by time key before the join. Unknown periods are grouped as null."""
    measures = "quantidade_transacoes AS quantidade", "valor_total AS valor"
    by_id = _aggregate_layer_by_period(
        "fact", star.fact.selectExpr(f"{TIME.key} AS anomes", *measures)
    )
    joined_df = by_id.withColumnRenamed("anomes", TIME.key).join(
        star.dimensions[TIME.table], TIME.key, "left"
    )
    return joined_df.groupBy("anomes").agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in by_id.dtypes[1:]]
    )
