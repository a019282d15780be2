"""The publisher's change feed of cell corrections (`U`) and withdrawals (`D`).

A cell's revisions are applied in order of `published_at`, then `revision_id`, regardless of arrival order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.periods import Scope
from paymart.functions.text import case_when
from paymart.model import AGE_RULES, CELL_KEYS, MEASURES, PAYMENTS, SCOPE, AgeRules
from paymart.operators.ordered import ordered_scan
from paymart.plans.silver import clean_extract, to_cells
from paymart.sources.warehouse import Table

HISTORY = Table("gold", "revision_history")

REVISION_ORDER = ("published_at", "revision_id")

_ENVELOPE_TYPES = {
    "revision_id": "bigint",
    "published_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "withdrawn": "boolean",
}
REVISION_TYPES = (
    dict.fromkeys(CELL_KEYS, "string") | PAYMENTS.measure_types | _ENVELOPE_TYPES
)


def get_valid_revisions(
    feed: DataFrame, scope: Scope = SCOPE, age_rules: AgeRules = AGE_RULES
) -> DataFrame:
    """Return in-scope corrections and withdrawals that have a `published_at`, as cleaned cells. Duplicates are kept."""
    valid_rows = feed.where("published_at IS NOT NULL AND change_kind IN ('U', 'D')")
    flagged_rows = valid_rows.withColumn("withdrawn", F.col("change_kind") == "D")
    envelope_cols = list(_ENVELOPE_TYPES)
    return to_cells(
        clean_extract(flagged_rows, scope, age_rules, keep=envelope_cols),
        keep=envelope_cols,
    )


def latest(revisions: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Return the latest revision for each key of a batch or streaming DataFrame.

    Uses an aggregate rather than a window, so each task shuffles one candidate per key however often a cell is revised.
    Spark runs this as a sort-based aggregate, and the leading hash saves string comparisons on the keys.
    """
    value_cols = [
        name for name in revisions.columns if name not in (*keys, *REVISION_ORDER)
    ]
    latest_rows = revisions.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct(*REVISION_ORDER, *value_cols)).alias("last")
    )
    return latest_rows.select(*keys, "last.*").select(*revisions.columns)


def get_newer_revisions(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each cell's latest incoming revision if it is newer than all of that cell's applied revisions."""
    combined = incoming.withColumn("is_known", F.lit(False)).unionByName(
        applied.withColumn("is_known", F.lit(True))
    )
    return latest(combined).where(~F.col("is_known")).drop("is_known")


def build_revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the cell's next correction or withdrawal."""
    deduped = (
        revisions.drop("received_at")
        .distinct()
        .withColumn("versions", (~F.col("withdrawn")).cast("int"))
    )
    sequenced = ordered_scan(
        deduped,
        CELL_KEYS,
        REVISION_ORDER,
        running_sum={"version_no": "versions"},
        next_value={"valid_to": "published_at"},
    )
    return sequenced.where(~F.col("withdrawn")).select(
        "revision_id",
        *CELL_KEYS,
        *MEASURES,
        F.col("version_no").cast("int"),
        F.col("published_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between `start_date` and `end_date`, inclusive."""
    starts = [
        date(year, month, 1)
        for year in range(start_date.year, end_date.year + 1)
        for month in (1, 4, 7, 10)
    ]
    return [day for day in starts if start_date <= day <= end_date]


def compute_totals_as_of(revisions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute each period's active cell count and totals as of the start of each cutoff date.

    Only a cell's latest revision between two cutoffs matters. Reducing to those first leaves at most one row per
    cell and cutoff, which is then exploded across all cutoffs until the cell's next row supersedes it.
    """
    cutoff_dates = sorted(set(cutoffs))
    published_date = F.col("published_at").cast("date")
    start_index = case_when(
        [(published_date < cutoff, index) for index, cutoff in enumerate(cutoff_dates)],
        F.lit(None),
    )
    visible = (
        revisions.where(published_date < cutoff_dates[-1])
        .drop("received_at")
        .withColumn("seen_from", start_index)
    )
    end_index = F.lead("seen_from", 1, len(cutoff_dates)).over(
        Window.partitionBy(*CELL_KEYS).orderBy("seen_from")
    )
    intervals = (
        latest(visible, [*CELL_KEYS, "seen_from"])
        .withColumn("replaced_at", end_index)
        .where(~F.col("withdrawn"))
    )
    covered_cutoffs = F.slice(
        F.lit(cutoff_dates),
        F.col("seen_from") + 1,
        F.col("replaced_at") - F.col("seen_from"),
    )
    return (
        intervals.withColumn("cutoff_date", F.explode(covered_cutoffs))
        .groupBy("cutoff_date", "anomes")
        .agg(
            F.count("*").alias("live_cells"),
            F.sum("quantidade_transacoes").alias("total_transactions"),
            F.sum("valor_total").alias("total_value_brl"),
        )
    )
