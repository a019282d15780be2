"""Strength of association between categorical payment attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize

# Column pairs matching the age group and region breakdowns in the standard reports.
PAIRS = (
    ("pag_age_group", "rec_age_group"),
    ("pag_age_group", "finalidade"),
    ("pag_regiao", "finalidade"),
    ("pag_regiao", "natureza"),
)

_CONTINGENCY_KEYS = ["anomes", "attribute_a", "attribute_b"]


def cramers_v(
    clean_rows: DataFrame, pairs: Sequence[tuple[str, str]] = PAIRS
) -> DataFrame:
    """Compute Cramer's V per column pair and period, from 0 (independent) to 1 (one determines the other).

    Each contingency table holds the positive transaction totals per label pair. V is null if a column has only one
    label. All pairs are computed in one scan, and empty cells are never generated: their combined contribution to
    chi-square equals the sum of their expected counts.
    """

    def pair_struct(col_a: str, col_b: str) -> Column:
        # Wrap labels in structs to make the join keys null-safe.
        labels = [
            F.struct(F.col(name).cast("string").alias("text"))
            for name in (col_a, col_b)
        ]
        return F.struct(F.lit(col_a), F.lit(col_b), *labels)

    entries = F.inline(
        F.array(*[pair_struct(*pair) for pair in dict.fromkeys(pairs)])
    ).alias(*_CONTINGENCY_KEYS[1:], "a", "b")
    grouped = clean_rows.select("anomes", entries, "quantidade").groupBy(
        *_CONTINGENCY_KEYS, "a", "b"
    )
    cells = counts = materialize(
        grouped.agg(F.sum("quantidade").alias("observed")).where("observed > 0")
    )
    for margin, keys in {
        "of_a": [*_CONTINGENCY_KEYS, "a"],
        "of_b": [*_CONTINGENCY_KEYS, "b"],
        "transactions": _CONTINGENCY_KEYS,
    }.items():
        cells = lookup_join(
            cells, counts.groupBy(*keys).agg(F.sum("observed").alias(margin)), keys
        )

    # Integer arithmetic keeps the differences exact when the attributes are nearly independent.
    observed, total_a, total_b, total = (
        F.col(n).cast("decimal(18,0)")
        for n in ("observed", "of_a", "of_b", "transactions")
    )
    nonempty_term = F.sum(
        F.pow(observed * total - total_a * total_b, 2) / (total_a * total_b)
    )
    empty_term = total * total - F.sum(total_a * total_b)
    n_labels_a = F.count_distinct("a")
    n_labels_b = F.count_distinct("b")
    association = F.sqrt(
        F.try_divide(nonempty_term + empty_term, F.least(n_labels_a, n_labels_b) - 1)
    ) / F.col("transactions")
    return cells.groupBy(*_CONTINGENCY_KEYS, "transactions").agg(
        n_labels_a.alias("labels_a"),
        n_labels_b.alias("labels_b"),
        association.alias("cramers_v"),
    )
