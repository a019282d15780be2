"""Point-in-time filtering of captures against the block and allow lists in effect when each page was fetched.

Each list is stored as a change log with these columns:

| `list_name`    | Name of the list, such as "malware"                                                   |
| `pattern`      | A domain (including its subdomains) with an optional path prefix                      |
| `action`       | "add" or "remove"                                                                     |
| `effective_at` | When the change takes effect                                                          |

Matching ignores the scheme, user, port, query and fragment, and hosts are case-insensitive. Percent escapes are
decoded and "." and ".." segments are resolved, so that an equivalent URL cannot bypass a list. A pattern matches
only whole host labels and path segments. This module uses only built-in Spark functions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.columns import quoted_col, unique_column_name, with_struct_fields
from paymart.operators.joins import lookup_join
from paymart.operators.ordered import ordered_scan
from paymart.sources.scratch import materialize, materialize_scoped

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#]*)"
# Matches a stray percent sign, or one that escapes "#", "%", "/" or "?", where decoding would change the meaning.
_PRESERVED_PERCENT_PATTERN = r"%(?![0-9A-Fa-f]{2})|%(?=23|25|2F|3F)"
_RULE_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_to`) intervals for each list and pattern. `valid_to` is null if still open.

    Adding a listed pattern or removing an unlisted one is a no-op, so duplicate entries are safe. If a pattern is
    added and removed at the same timestamp, the add takes precedence. Entries with a null, no host or an unknown
    action are ignored, as are other columns.
    """
    normalized = entries.select(
        F.col("list_name").cast("string"),
        _build_pattern(*_parse_url(F.col("pattern"))).alias("pattern"),
        F.col("effective_at").try_cast("timestamp").alias("valid_from"),
        F.lower(F.trim("action")).alias("action"),
    )
    valid_df = normalized.dropna().where(
        F.col("action").isin("add", "remove") & F.col("pattern").rlike("^[^/]")
    )

    def build_intervals() -> DataFrame:
        states = valid_df.groupBy(*_RULE_KEYS, "valid_from").agg(
            F.bool_or(F.col("action") == "add").alias("listed")
        )
        states = ordered_scan(
            states,
            _RULE_KEYS,
            [F.desc("valid_from")],
            next_value={"was_listed": "listed"},
        )
        changes = states.where(
            F.col("listed") != F.coalesce("was_listed", F.lit(False))
        )
        intervals = ordered_scan(
            changes, _RULE_KEYS, ["valid_from"], next_value={"valid_to": "valid_from"}
        )
        return intervals.where("listed").select(*_RULE_KEYS, "valid_from", "valid_to")

    return materialize_scoped(entries.sparkSession, build_intervals)


def with_list_verdict(
    captures: DataFrame,
    intervals: DataFrame,
    allow_lists: Collection[str] = (),
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add `blocked`, plus the `list_name`, `pattern` and `listed_since` of the highest-priority matching rule, if any.

    `intervals` comes from `build_validity_intervals`. Rules that match a capture and are active at its fetch time
    are ranked by longest host, then longest path, then allow lists before block lists, then ascending list name.
    Any list not in `allow_lists` is a block list.

    A capture with a null or unparseable URL or timestamp matches nothing and is not blocked. Every input row,
    including duplicates, is returned exactly once with its other columns; the four new columns overwrite any with
    the same names. Either input may be empty.
    """
    capture = F.struct(
        quoted_col(url_column).cast("string").alias("url"),
        quoted_col(time_column).try_cast("timestamp").alias("time"),
    )

    def build_verdicts() -> DataFrame:
        active = _filter_active_at_fetch(
            _find_matching_rules(captures.select(capture.alias("capture")), intervals),
            intervals,
        )
        is_blocked = ~F.col("list_name").isin(list(allow_lists))
        verdict = F.struct(is_blocked.alias("blocked"), *_RULE_KEYS, "listed_since")
        rank = F.struct(
            -F.length(F.substring_index("pattern", "/", 1)),
            -F.length("pattern"),
            is_blocked,
            "list_name",
        )
        return active.groupBy("capture").agg(F.min_by(verdict, rank).alias("verdict"))

    join_key = unique_column_name(captures, "capture")
    verdict_col = unique_column_name(captures, "verdict")
    verdicts = materialize_scoped(captures.sparkSession, build_verdicts).toDF(
        join_key, verdict_col
    )
    joined = with_struct_fields(
        captures.join(verdicts, capture == F.col(join_key), "left"), F.col(verdict_col)
    ).drop(join_key, verdict_col)
    return joined.withColumn("blocked", F.coalesce("blocked", F.lit(False)))


def _find_matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct capture to every list and pattern that matches its URL, regardless of validity interval.

    Each URL is looked up by every domain suffix and path prefix, up to the maximum depth of any pattern.
    """
    rules = materialize(intervals.select(*_RULE_KEYS).distinct())
    pattern_parts = F.split("pattern", "/")
    depths = F.size(F.split(pattern_parts[0], r"\.")), F.size(pattern_parts) - 1
    max_labels, max_segments = rules.select(
        *[F.coalesce(F.max(depth), F.lit(0)) for depth in depths]
    ).first()

    def explode_depths(min_depth: int, parts_col: str, max_depth: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_depth),
                F.least(F.size(parts_col), F.lit(max(max_depth, min_depth))),
            )
        )

    labels, segments = _parse_url(F.col("capture.url"))
    domain = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    path = F.slice("segments", 1, F.col("n_segments"))
    candidates = (
        captures.where("capture.time IS NOT NULL")
        .distinct()
        .withColumns({"labels": labels, "segments": segments})
        .where(F.size("labels") > 0)
        .withColumn("n_labels", explode_depths(1, "labels", max_labels))
        .withColumn("n_segments", explode_depths(0, "segments", max_segments))
        .select("capture", _build_pattern(domain, path).alias("pattern"))
    )
    return materialize(lookup_join(candidates, rules, ["pattern"], "inner"))


def _filter_active_at_fetch(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep matches whose rule is active at fetch time and add the start of that interval (an as-of join).

    Captures and interval boundaries are merged into one timeline per rule. Two running sums track the open interval
    count and the start time: each interval adds to them when it opens and subtracts when it closes. Each capture
    therefore matches at most one interval, and the timeline of a heavily skewed rule is split across many tasks.
    """
    start = F.unix_micros("valid_from").cast("decimal(20,0)")

    def make_event(time_col: str, sign: int) -> Column:
        return F.struct(
            F.col(time_col).alias("time"),
            F.lit(sign).alias("opens"),
            (sign * start).alias("start"),
        )

    events = intervals.select(
        *_RULE_KEYS,
        F.inline(F.array(make_event("valid_from", 1), make_event("valid_to", -1)))
    ).dropna()
    timeline = events.unionByName(
        matches.withColumn("time", F.col("capture.time")), allowMissingColumns=True
    )
    # Boundary events have a null capture, so they sort before captures with the same timestamp.
    sums = ordered_scan(
        timeline,
        _RULE_KEYS,
        ["time", "capture"],
        running_sum={"open": "opens", "since": "start"},
    )
    active = sums.where("capture IS NOT NULL AND open > 0")
    return active.select(
        "capture",
        *_RULE_KEYS,
        F.timestamp_micros(F.col("since").cast("bigint")).alias("listed_since")
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    host = _percent_decode(F.regexp_extract(url, _URL_PATTERN, 1))
    path = _percent_decode(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)))
    root = F.array().cast("array<string>")
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.aggregate(
        F.split(path, "/"), root, _apply_path_segment
    )


def _apply_path_segment(segments: Column, step: Column) -> Column:
    """Append one segment to the path, resolving empty and dot segments. At the root, ".." is a no-op."""
    parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return (
        F.when(step.isin("", "."), segments)
        .when(step == "..", parent)
        .otherwise(F.concat(segments, F.array(step)))
    )


def _percent_decode(component: Column) -> Column:
    """Percent-decode a host or path, preserving escaped delimiters and stray percent signs."""
    normalized = F.replace(
        F.replace(component, F.lit("%2f"), F.lit("%2F")), F.lit("%3f"), F.lit("%3F")
    )
    escaped = F.replace(
        F.regexp_replace(normalized, _PRESERVED_PERCENT_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.url_decode(escaped)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
