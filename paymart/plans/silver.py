"""The silver (clean) layer: in-scope raw rows with typed columns and standardized labels."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.numbers import locale_decimal
from paymart.functions.periods import Scope, is_calendar_month
from paymart.functions.text import normalize_text, classify_by_regex, relabel
from paymart.model import (
    AGE_RULES,
    CATEGORY_COLUMNS,
    MONEY,
    NOT_INFORMED,
    PLACEHOLDERS,
    PROFILE_SOURCES,
    RAW_TYPES,
    SCOPE,
    UNKNOWN_AGE,
    AgeRules,
)
from paymart.operators.frames import (
    run_concurrently,
    union_all,
    union_tagged,
    with_columns_evaluated_once,
)
from paymart.sources.inputs import read_raw_rows
from paymart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

CLEAN = Table("silver", "payments", partition="anomes")
DEDUPLICATED = Table("silver", "payments_deduplicated")
ACCEPTED = Table("silver", "payments_accepted", partition="anomes")
QUARANTINED = Table("silver", "quarantined_rows")


def clean_extract(
    raw: DataFrame,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean the in-scope raw rows, returning the fourteen clean columns followed by the columns in `keep`.

    Duplicates are kept, person types are unchanged, and unparseable amounts become null. There is no shuffle,
    so this works on both batch and streaming DataFrames.
    """
    rows = scope.filter(raw.select(*RAW_TYPES, *keep), "anomes")
    return rows.withColumns(_normalized_text_columns()).select(
        *_label_columns(tuple(age_rules)),
        parse_raw_value(rows).alias("valor"),
        F.col("quantidade").cast("bigint"),
        *keep,
    )


def parse_raw_value(raw: DataFrame) -> Column:
    """Parse the raw `valor` as a decimal. A numeric column is cast, since its dot is not a thousands separator."""
    value = F.col("valor")
    return (
        locale_decimal(value, MONEY)
        if dict(raw.dtypes)["valor"] == "string"
        else value.try_cast(MONEY)
    )


def normalize_category_text(raw: Column) -> Column:
    """Normalize a raw category for comparison. Null becomes an empty string."""
    return normalize_text(F.coalesce(raw.cast("string"), F.lit("")))


def to_category_label(text: Column) -> Column:
    """Map publisher placeholders in `normalize_category_text` output to standard labels; other values pass through."""
    return relabel(text, PLACEHOLDERS, otherwise=text)


def clean_extracts(
    extracts: Iterable[DataFrame], scope: Scope = SCOPE, age_rules: AgeRules = AGE_RULES
) -> DataFrame:
    """Clean and union multiple extracts, whose columns may differ in order and type."""
    return union_all(clean_extract(extract, scope, age_rules) for extract in extracts)


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the extracts in `data_dir` without writing them."""
    return clean_extract(read_raw_rows(spark, data_dir))


def to_cells(clean_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project clean rows to the star schema's column names: the cell attributes, the two measures, then `keep`."""
    attributes = [
        f"coalesce({source}, '{NOT_INFORMED}') AS {name}"
        for name, source in PROFILE_SOURCES.items()
    ]
    measures = ["quantidade AS quantidade_transacoes", "valor AS valor_total"]
    return clean_rows.selectExpr("anomes", *attributes, *measures, *keep)


def clean_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the total transactions and total value of clean rows."""
    return [
        F.sum("quantidade").alias("total_transactions"),
        F.sum("valor").alias("total_value_brl"),
    ]


def load_clean(
    warehouse: Warehouse,
    extracts: Iterable[DataFrame],
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
) -> DataFrame:
    """Overwrite the clean table, log its period and value ranges, and return it."""
    stored = warehouse.overwrite(CLEAN, clean_extracts(extracts, scope, age_rules))
    (stats,) = stored.agg(
        F.count("*").alias("rows"),
        F.min("anomes").alias("min_anomes"),
        F.max("anomes").alias("max_anomes"),
        F.count_if(F.isnull("valor")).alias("null_valor"),
        F.min("valor").alias("min_valor"),
        F.max("valor").alias("max_valor"),
    ).collect()
    logger.info(
        "clean table: %s",
        ", ".join(f"{name} {value}" for name, value in stats.asDict().items()),
    )
    return stored


def load_deduplicated(
    warehouse: Warehouse, extracts: Iterable[DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Overwrite and return the deduplicated clean table, with each raw row's occurrence count in `copies`.

    Deduplication runs before cleaning, because rows that differ only in spelling are separate records.
    """
    raw = union_all(extract.select(*RAW_TYPES) for extract in extracts)
    rows = clean_extract(
        raw.groupBy(*RAW_TYPES).agg(F.count("*").alias("copies")),
        scope,
        keep=["copies"],
    )
    stored = warehouse.overwrite(DEDUPLICATED, rows)
    logger.info(
        "dropped %d copies",
        stored.selectExpr("coalesce(sum(copies - 1), 0)").collect()[0][0],
    )
    return stored


def build_quarantine_conditions(
    amount: Column, scope: Scope = SCOPE
) -> dict[str, Column]:
    """Return the failure condition for each raw row validation rule, keyed by rule name."""
    period = F.col("anomes").cast("string")
    quantity = F.col("quantidade")
    return {
        "bad_period": period.isNull() | ~is_calendar_month(period),
        "out_of_scope": is_calendar_month(period) & ~scope.contains(period),
        "missing_person_type": F.isnull("pag_pfpj") | F.isnull("rec_pfpj"),
        "missing_value": amount.isNull(),
        "negative_value": amount < 0,
        "missing_quantity": quantity.isNull(),
        "negative_quantity": quantity < 0,
    }


def load_with_quarantine(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Clean and write valid rows, and quarantine invalid rows unchanged with every rule they failed.

    The rules come from `build_quarantine_conditions`. Returns the quarantine table.
    """
    raw = union_tagged(
        {name: extract.select(*RAW_TYPES) for name, extract in extracts.items()},
        "source_table",
    )
    violations = [
        F.when(condition, rule)
        for rule, condition in build_quarantine_conditions(
            F.col("money"), scope
        ).items()
    ]
    parsed = with_columns_evaluated_once(raw, {"money": parse_raw_value(raw)})
    validated = with_columns_evaluated_once(
        parsed, {"reasons": F.concat_ws(",", *violations)}
    )
    accepted = validated.where("reasons = ''").withColumn("valor", F.col("money"))
    quarantined, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.overwrite(
                QUARANTINED, validated.where("reasons != ''").drop("money")
            ),
            lambda: warehouse.overwrite(ACCEPTED, clean_extract(accepted, scope)),
        ],
    )
    return quarantined


@cache
def _normalized_text_columns() -> dict[str, Column]:
    """Build a separate projection so that each text column is normalized once, however many rules reference it."""
    ages = {name: F.trim(name) for name in ("pag_idade", "rec_idade")}
    return ages | {
        name: normalize_category_text(F.col(name)) for name in CATEGORY_COLUMNS
    }


@cache
def _label_columns(age_rules: AgeRules) -> list[Column]:
    def label_category(name: str) -> Column:
        return to_category_label(F.col(name)).alias(name)

    def classify_age(role: str) -> Column:
        return classify_by_regex(F.col(f"{role}_idade"), age_rules, UNKNOWN_AGE).alias(
            f"{role}_age_group"
        )

    return [
        *[F.col(name).cast("string") for name in ("anomes", "pag_pfpj", "rec_pfpj")],
        *map(label_category, ("pag_regiao", "rec_regiao")),
        *map(F.col, ("pag_idade", "rec_idade")),
        *map(classify_age, ("pag", "rec")),
        *map(label_category, ("formainiciacao", "natureza", "finalidade")),
    ]
