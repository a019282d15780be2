"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative token count, including the document itself, divided by the source's target weight. Sorting all queues by
finish time interleaves the sources in their target proportions throughout. The result is truncated at the budget.

Only narrow rows are sorted, using range partitioning, and running sums are computed in balanced blocks, so a source
of any size is distributed across all tasks. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.columns import (
    quoted_col,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from paymart.operators.joins import lookup_join
from paymart.operators.ordered import ordered_scan
from paymart.sources.scratch import materialize, materialize_scoped

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The budget is `budget_share` times the corpus token count, and each document appears at most `max_epochs` times.
    Token counts come from `size_column` if set, otherwise from splitting the text on ASCII whitespace.
    """

    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"
    size_column: str | None = None

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and there must be an epoch"
            )

    def size(self) -> Column:
        """Return the row's token count, or 0 for a null text or a null or negative size."""
        if self.size_column:
            return F.greatest(quoted_col(self.size_column).cast("bigint"), F.lit(0))
        return F.regexp_count(
            sanitized_text(self.text_column), F.lit(_WORD_PATTERN)
        ).cast("bigint")

    def document(self) -> Column:
        """Return the row's composite key. Wrapping the fields in a struct makes joins on it null-safe."""
        content_hash = F.xxhash64(
            quoted_col(self.size_column or self.text_column)
        ).alias("content")
        return F.struct(
            quoted_col(self.id_column).alias("id"),
            _source_key(quoted_col(self.source_column)).alias("queue"),
            content_hash,
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in ascending source order with nulls last."""
    sources = (
        docs.select(quoted_col(source_column).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("rank") - 1) % len(cycle)).cast("int"),
    )

    def build() -> DataFrame:
        ranked = ordered_scan(
            sources, [], [F.asc_nulls_last("source")], running_sum={"rank": "one"}
        )
        return ranked.select("source", weight.alias("weight"))

    return materialize_scoped(docs.sparkSession, build)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the sampling plan, with one output row per input row.

    Returns `doc_id`, `size`, the source's `source_size` and `target`, the tokens `taken` from the row, `source`, and
    the row's `positions` in the mix.

    `weights` has `source` and `weight` columns. The budget is allocated by weight, with each target capped at
    `max_epochs` times the source size and the excess redistributed to other sources. Documents are never split, so a
    source can miss its target by about one document. The mix never exceeds the budget.

    Null is a valid source and a valid id. Sources without a positive weight contribute nothing, and a source listed
    more than once uses its maximum weight. Documents with no tokens are never selected. Rows with the same id, source
    and text are all counted and are selected together. Finish-time ties are broken by a row hash, so results are
    deterministic regardless of partitioning. Other columns are ignored, and empty input gives empty output.
    """
    plan = _build_schedule(docs, weights, config)
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("document.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "document.queue.source",
        "positions",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    position_column: str | None = None,
) -> DataFrame:
    """Return each row as many times as `plan_mix` selects it, preserving all columns.

    If `position_column` is set, add each row's position in the mix, which defines the training order.
    """
    join_key = unique_column_name(docs, "document")
    positions_column = unique_column_name(docs, "positions")
    selected = (
        _build_schedule(docs, weights, config)
        .where(F.size("positions") > 0)
        .select("document", "positions")
    )
    joined = docs.join(
        selected.toDF(join_key, positions_column).hint("shuffle_hash"),
        config.document() == F.col(join_key),
    )
    exploded = joined.withColumn(positions_column, F.explode(positions_column))
    if position_column:
        exploded = with_struct_fields(
            exploded, F.struct(F.col(positions_column).alias(position_column))
        )
    return exploded.drop(join_key, positions_column)


def _source_key(source: Column) -> Column:
    return F.struct(source.cast("string").alias("source"))


def _build_schedule(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each distinct document with its size, copy count, source size, source target and positions in the mix."""

    def build() -> DataFrame:
        doc_sizes = docs.select(
            config.document().alias("document"), config.size().alias("size")
        )
        doc_counts = materialize(
            doc_sizes.groupBy("document", "size").agg(F.count("*").alias("copies"))
        )
        doc_counts = doc_counts.withColumns(
            {
                "queue": F.col("document.queue"),
                "tokens": F.col("size") * F.col("copies"),
            }
        )
        targets, budget = _allocate_token_budget(
            doc_counts.groupBy("queue").agg(F.sum("tokens").alias("source_size")),
            weights,
            config,
        )
        documents = lookup_join(doc_counts, targets, ["queue"], "inner")

        doc_epochs = (
            documents.where("tokens > 0 AND target > 0")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(1), F.lit(config.max_epochs)))
            )
            .withColumn("chance", F.xxhash64(F.lit(config.seed), "epoch", "document"))
            .select("queue", "epoch", "chance", "document", "tokens", "target")
        )
        queued = ordered_scan(
            doc_epochs,
            ["queue"],
            ["epoch", "chance", "document"],
            running_sum={"served": "tokens"},
        )
        finish_times = queued.withColumns(
            {"finish": F.col("served") / F.col("target"), "one": F.lit(1)}
        )
        interleaved = ordered_scan(
            finish_times.select("finish", "chance", "document", "tokens", "one"),
            [],
            ["finish", "chance", "document"],
            running_sum={"spent": "tokens", "position": "one"},
        )
        positions = F.sort_array(F.collect_list(F.col("position") - 1)).alias(
            "positions"
        )
        selected = (
            interleaved.where(F.col("spent") <= budget)
            .groupBy("document")
            .agg(positions)
        )
        scheduled = documents.drop("queue", "tokens").join(selected, "document", "left")
        return scheduled.withColumn(
            "positions", F.coalesce("positions", F.array().cast("array<bigint>"))
        )

    return materialize_scoped(docs.sparkSession, build)


def _allocate_token_budget(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each queue's `source_size` and `target`, along with the total token budget.

    Uses water-filling: sources reach their cap in order of size per unit weight. Assuming that all sources before a
    given one are capped yields a lower bound on tokens per unit weight, and the largest such bound is the exact value.
    """
    grouped_weights = weights.where(F.col("weight") > 0).groupBy(
        _source_key(F.col("source")).alias("queue")
    )
    sources = materialize(
        source_sizes.join(
            grouped_weights.agg(F.max("weight").cast("double").alias("weight")),
            "queue",
            "left",
        )
    )
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    cap = config.max_epochs * F.col("source_size")
    weighted = sources.dropna(subset="weight").withColumns(
        {"cap": cap, "room": cap / F.col("weight")}
    )
    # Sum in reverse order to avoid catastrophic cancellation: subtracting two large sums would lose a tiny weight.
    suffix_sums = ordered_scan(
        weighted,
        [],
        [F.desc("room"), "queue"],
        running_sum={"caps": "cap", "weights": "weight"},
    )
    total_cap = weighted.agg(F.sum("cap")).first()[0] or 0
    tokens_per_weight = (
        suffix_sums.agg(
            F.max((budget - (total_cap - F.col("caps"))) / F.col("weights"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        cap.cast("double"), tokens_per_weight * F.coalesce("weight", F.lit(0.0))
    )
    return sources.select("queue", "source_size", target.alias("target")), budget
