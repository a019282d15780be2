"""The command line: `python -m paymart --help`."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paymart.analytics import queries as analytics_queries
from paymart.functions.periods import Scope
from paymart.model import AGE_RULES, CORRECTED_AGE_RULES, FEED_TYPES, RAW_TYPES, SCOPE
from paymart.plans import compaction, gold, incremental, raw_updates, refresh
from paymart.plans import queries as plan_queries
from paymart.quality import audit
from paymart.quality import queries as quality_queries
from paymart.reports import business, concentration, export
from paymart.reports import queries as report_queries
from paymart.session import build_session
from paymart.sources.warehouse import TableMissing, Warehouse
from paymart.streaming import feed, loads
from paymart.streaming import queries as streaming_queries
from paymart.streaming.runtime import read_parquet_stream

logger = logging.getLogger("paymart")

_QUERY_MODULES = (
    plan_queries,
    report_queries,
    quality_queries,
    analytics_queries,
    streaming_queries,
)
_STREAMING_JOBS = (
    "files",
    "clean",
    "shares",
    "cells",
    "close",
    "feed-quality",
    "labels",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries on a data folder, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(options)
    except refresh.RunStopped as stop:
        logger.info("%s", stop)
    except (ValueError, TableMissing, FileNotFoundError, AnalysisException) as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _refresh(options: Namespace) -> None:
    """Rebuild all layers from delivered CSV files, audit them and export the reports."""
    result = refresh.full_refresh(
        options.source,
        _open_warehouse(options),
        _scope(options),
        snapshot_month=options.snapshot,
        age_rules=options.age_rules,
        mend_lines=options.mend_lines,
        own_years=options.own_years,
        year=options.year,
        run_id=options.run_id,
        stop_before=options.stop_before,
    )
    for finding in result.audit.where("NOT passed").collect():
        logger.warning(
            "%s of %s: %d failures",
            finding.check_name,
            finding.subject,
            finding.failures,
        )
    logger.info("reports are in %s", result.report_folder)


def _load(options: Namespace) -> None:
    """Add CSV files of any name to the raw table of a year. A file loaded again replaces its earlier rows."""
    raw_updates.load_files(
        _open_warehouse(options), dict.fromkeys(options.paths, options.year)
    )


def _repair(options: Namespace) -> None:
    """Load the rejected lines that a Parquet table of retyped lines repairs."""
    warehouse = _open_warehouse(options)
    raw_updates.reload_quarantine(
        warehouse, warehouse.spark.read.parquet(options.source)
    )


def _rebuild(options: Namespace) -> None:
    """Rebuild the clean table, the star and the view from the stored raw tables."""
    warehouse = _open_warehouse(options)
    refresh.refresh_extracts(warehouse, {}, _scope(options), options.age_rules)
    concentration.publish_view(warehouse)


def _merge(options: Namespace) -> None:
    """Add a Parquet extract to the stored star, once."""
    warehouse = _open_warehouse(options)
    extract = warehouse.spark.read.parquet(options.source)
    merged = incremental.merge_extract(
        warehouse, extract, options.load_id, _scope(options), options.age_rules
    )
    logger.info(
        "%s %s", options.load_id, "is merged" if merged else "had been merged before"
    )


def _revise(options: Namespace) -> None:
    """Apply a Parquet revision feed to the stored star."""
    warehouse = _open_warehouse(options)
    messages = warehouse.spark.read.parquet(options.source)
    incremental.apply_revisions(warehouse, messages, _scope(options), options.age_rules)


def _reload(options: Namespace) -> None:
    """Replace the stated months of the clean table from a Parquet extract."""
    warehouse = _open_warehouse(options)
    extract = warehouse.spark.read.parquet(options.source)
    periods = incremental.reload_periods(
        warehouse, extract, _scope(options), options.age_rules
    )
    _write_or_show(periods.orderBy("anomes"), options)


def _move(options: Namespace) -> None:
    """Move the clean table and the star to the stated scope, backfilling from the raw tables."""
    periods = incremental.update_scope(
        _open_warehouse(options), _scope(options), options.age_rules
    )
    _write_or_show(periods.orderBy("anomes"), options)


def _compact(options: Namespace) -> None:
    """Merge the small files in the partitions of the warehouse's tables, without changing a row."""
    warehouse = Warehouse.open(
        build_session(options.cores), options.warehouse, options.name
    )
    _write_or_show(
        compaction.compact_warehouse(warehouse).orderBy(
            "table_name", "partition_value"
        ),
        options,
    )


def _audit(options: Namespace) -> None:
    """Audit the warehouse as it is stored, and show the checks that fail."""
    findings = audit.audit_warehouse(_open_warehouse(options), _scope(options))
    _write_or_show(
        findings.where("NOT passed").orderBy("check_name", "subject"), options
    )


def _sql(options: Namespace) -> None:
    """Query the warehouse's tables and views by name."""
    warehouse = Warehouse.open(
        build_session(options.cores), options.warehouse, options.name
    )
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _follow(options: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    warehouse = _open_warehouse(options)
    scope = _scope(options)
    every = options.every
    if options.job == "files":
        loads.start_file_ingest(
            warehouse, options.source, every, options.year
        ).awaitTermination()
        return
    types = RAW_TYPES if options.job in ("clean", "shares") else FEED_TYPES
    rows = read_parquet_stream(warehouse.spark, options.source, types)
    starters = {
        "clean": lambda: loads.start_clean_append(
            warehouse, rows, scope, options.age_rules, every
        ),
        "shares": lambda: loads.start_regional_shares(
            warehouse, [rows], scope, options.age_rules, every
        ),
        "cells": lambda: feed.start_latest_cells(
            warehouse, rows, scope, options.age_rules, every
        ),
        "close": lambda: feed.start_month_close(
            warehouse, rows, scope, options.age_rules, every=every
        ),
        "feed-quality": lambda: feed.start_daily_quality(warehouse, rows, every=every),
        "labels": lambda: feed.start_unknown_labels(
            warehouse, rows, gold.read_star(warehouse), scope, every
        ),
    }
    starters[options.job]().awaitTermination()


def _totals(options: Namespace) -> None:
    """Sum the stored star by any of its attributes."""
    totals = business.totals_by(
        gold.read_star(_open_warehouse(options)), _scope(options), *options.attributes
    )
    _write_or_show(totals.orderBy(*options.attributes), options)


def _export(options: Namespace) -> None:
    """Export the standard reports of the stored star as CSV."""
    scope = _scope(options)
    star = gold.read_star(_open_warehouse(options))
    reports = export.export_reports(
        star, options.folder, scope, options.snapshot or scope.last
    )
    export.build_manifest(reports).show(truncate=False)


def _run(options: Namespace) -> None:
    """Run a named query on the Parquet tables of a data folder."""
    _write_or_show(
        named_queries()[options.query](build_session(options.cores), options.data_dir),
        options,
    )


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(options.cores), options.warehouse, options.name)


def _scope(options: Namespace) -> Scope:
    return Scope(options.first, options.last)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paymart", description="Load, check and report monthly payment statistics."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    commands = parser.add_subparsers(required=True, metavar="command")

    source, located, ages, snapshot, output, year = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("source", help="where the input lies")
    located.add_argument("warehouse", help="the warehouse's folder")
    located.add_argument(
        "--name", default="paymart", help="prefix of its schemas in the catalog"
    )
    # Commands that replace or remove whole months have no default: an extract holds stray rows of other months too.
    stored, stated = (
        argparse.ArgumentParser(add_help=False, parents=[located]) for _ in range(2)
    )
    for end, default in (("first", SCOPE.first), ("last", SCOPE.last)):
        stored.add_argument(
            f"--{end}", default=default, metavar="YYYYMM", help=f"{end} month in scope"
        )
        stated.add_argument(
            f"--{end}", required=True, metavar="YYYYMM", help=f"{end} month"
        )
    year.add_argument(
        "--year", type=int, help="extract year of the files whose names state none"
    )
    ages.add_argument(
        "--corrected-ages",
        dest="age_rules",
        action="store_const",
        const=CORRECTED_AGE_RULES,
        default=AGE_RULES,
        help='count "mais de 60 anos" as 60+; use it for all loads of a warehouse or for none',
    )
    snapshot.add_argument(
        "--snapshot",
        metavar="YYYYMM",
        help="month of the one-month reports (default: the last)",
    )
    output.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=50, help="how many rows to show")

    def command(
        action: Callable[[Namespace], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        return subparser

    full = command(_refresh, source, stored, ages, snapshot, year)
    full.add_argument(
        "--mend-lines",
        action="store_true",
        help="load lines with an unquoted decimal comma",
    )
    full.add_argument(
        "--own-years",
        action="store_true",
        help="take each year only from its own extract",
    )
    full.add_argument("--run-id", help="repeat the id of a stopped run to resume it")
    full.add_argument(
        "--stop-before",
        choices=refresh.STEPS,
        help="end the run when it gets to this step",
    )
    load = command(_load, located)
    load.add_argument("paths", nargs="+", help="the CSV files")
    load.add_argument("--year", type=int, required=True, help="their extract year")
    command(_repair, source, located)
    command(_rebuild, stored, ages)
    command(_merge, source, stored, ages).add_argument(
        "--load-id", required=True, help="a name for this extract"
    )
    command(_revise, source, stored, ages)
    command(_reload, source, stated, ages, output)
    command(_move, stated, ages, output)
    command(_compact, located, output)
    command(_audit, stored, output)
    command(_sql, located, output).add_argument(
        "statement", help="such as SELECT * FROM paymart_gold.mart_time"
    )
    follow = command(_follow, source, stored, ages, year)
    follow.add_argument("--job", required=True, choices=_STREAMING_JOBS)
    follow.add_argument(
        "--every",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    command(_totals, stored, output).add_argument(
        "attributes", nargs="+", help="such as anomes or payer_region"
    )
    command(_export, stored, snapshot).add_argument(
        "folder", help="gets one subfolder per report"
    )
    run = command(_run, output)
    run.add_argument(
        "query", choices=named_queries(), metavar="query", help="see the list command"
    )
    run.add_argument("data_dir", help="the folder with the input tables")
    command(_list)
    return parser
