"""Per-file profiling and lineage for delivered source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions import csv
from paymart.functions.numbers import (
    FLOAT_PATTERN,
    has_decimal_dot,
    locale_decimal,
    share,
    parse_strict_integer,
)
from paymart.functions.periods import Scope
from paymart.model import SCOPE
from paymart.operators.joins import lookup_join
from paymart.plans import bronze, silver
from paymart.sources.scratch import materialize

# Ordered from narrowest to widest: each type can hold the values of the preceding types.
_CANDIDATE_TYPES = ["int", "bigint", "double", "string"]


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, using all lines whose field count matches the header.

    An amount column inferred as `double` uses a decimal dot, which cleaning would misparse. Lines are aggregated by
    field count before the join to the headers, so only a few rows per file are shuffled.
    """
    fields = bronze.split_lines(lines.where("line_no > 1")).select(
        "file_name", "width", F.posexplode_outer("fields").alias("index", "field")
    )
    field_values = fields.withColumn("text", csv.field_value(F.col("field")))
    type_stats = field_values.groupBy("file_name", "width", "index").agg(
        F.max(_narrowest_type_index(F.col("text"))).alias("type"),
        F.count("text").alias("filled"),
    )
    header_columns = bronze.file_headers(lines).select(
        "file_name",
        F.size("names").alias("width"),
        F.posexplode("names").alias("index", "column_name"),
    )
    return header_columns.join(
        materialize(type_stats), ["file_name", "width", "index"], "left"
    ).select(
        "file_name",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        F.coalesce(F.get(F.lit(_CANDIDATE_TYPES), "type"), F.lit("string")).alias(
            "inferred_type"
        ),
        F.coalesce("filled", F.lit(0)).alias("filled_fields"),
    )


def find_decimal_dot_files(lines: DataFrame) -> DataFrame:
    """Find files with more decimal-dot values than comma values, and report how much cleaning inflates their totals.

    A file can mix both formats, so each value is parsed according to its last separator. Multiple dots can only be
    thousands separators.
    """
    raw_value = F.col("valor")
    dot_value = F.when(
        ~raw_value.rlike(r",[^.]*\z"), locale_decimal(raw_value, group=",", point=".")
    )
    by_file = bronze.loaded_rows(bronze.classify_lines(lines)).groupBy("file_name")
    file_stats = by_file.agg(
        F.count_if(has_decimal_dot(raw_value)).alias("dot_rows"),
        F.count_if(raw_value.contains(",")).alias("comma_rows"),
        F.sum(locale_decimal(raw_value)).alias("value_as_loaded"),
        F.sum(F.coalesce(dot_value, locale_decimal(raw_value))).alias(
            "value_as_written"
        ),
    )
    return file_stats.where("dot_rows > comma_rows")


def build_file_lineage(lines: DataFrame, scope: Scope = SCOPE) -> DataFrame:
    """Trace each period's clean rows to source files and line ranges, with each file's share of the period's value."""
    clean_df = silver.clean_extract(
        bronze.loaded_rows(bronze.classify_lines(lines)),
        scope,
        keep=["file_name", "line_no"],
    )
    file_totals = materialize(
        clean_df.groupBy("anomes", "file_name").agg(
            F.count("*").alias("row_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            *silver.clean_total_aggregates(),
        )
    )
    # Use a join because a window would shuffle all files of a period into a single task.
    period_totals = file_totals.groupBy("anomes").agg(
        F.sum("total_value_brl").alias("period_value")
    )
    value_share = share(F.col("total_value_brl"), F.col("period_value"))
    return lookup_join(file_totals, period_totals, ["anomes"]).select(
        *file_totals.columns, value_share.alias("value_share")
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the narrowest type in `_CANDIDATE_TYPES` that fits the text, or null for null input."""
    return (
        F.when(text.isNull(), None)
        .when(~text.rlike(FLOAT_PATTERN), _CANDIDATE_TYPES.index("string"))
        .when(
            parse_strict_integer(text, "int").isNotNull(), _CANDIDATE_TYPES.index("int")
        )
        .when(
            parse_strict_integer(text, "bigint").isNotNull(),
            _CANDIDATE_TYPES.index("bigint"),
        )
        .otherwise(_CANDIDATE_TYPES.index("double"))
    )
