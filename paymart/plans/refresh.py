"""A checkpointed, resumable refresh of all layers."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from paymart.functions.periods import Scope
from paymart.model import AGE_RULES, SCOPE, AgeRules
from paymart.operators.frames import run_concurrently
from paymart.operators.star import Star
from paymart.plans import bronze, gold, silver
from paymart.quality import audit
from paymart.quality.periods import validate_scope
from paymart.reports import concentration, export
from paymart.sources import files
from paymart.sources.deliveries import read_lines
from paymart.sources.scratch import scratch_scope
from paymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEPS = ("raw", "clean", "dimensions", "fact", "publish", "reports")

_CHECKPOINT_FILE = "_refresh.json"


class RunStopped(Exception):
    """Raised when a run reaches its `stop_before` step."""


class RefreshRun:
    """Tracks the completed steps of a refresh in a checkpoint file in the warehouse.

    Only the latest run is checkpointed. A different `run_id` starts from the beginning, because its steps overwrite
    the tables written by the earlier run. Set `stop_before` to one of `STEPS` to stop the run before that step,
    for example to stage a new star schema and publish it later.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        stop_before: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.stop_before = stop_before
        self.run_id = run_id or uuid.uuid4().hex
        self._journal = f"{warehouse.root}/{_CHECKPOINT_FILE}"
        checkpoint = files.read_json(warehouse.spark, self._journal)
        self.finished: dict[str, Any] = (
            checkpoint["finished"]
            if checkpoint and checkpoint["run_id"] == self.run_id
            else {}
        )
        self._save()

    def step(self, name: str, action: Callable[[], Any]) -> Any:
        """Run a step unless it has already completed. Its result is checkpointed and must be JSON-serializable."""
        if name in self.finished:
            logger.info("run %s: %s is already done", self.run_id, name)
        elif name == self.stop_before:
            raise RunStopped(f"run {self.run_id} stopped before the step {name}")
        else:
            self.finished[name] = action()
            self._save()
            logger.info("run %s: finished %s", self.run_id, name)
        return self.finished[name]

    def _save(self) -> None:
        files.write_json(
            self.warehouse.spark,
            self._journal,
            {"run_id": self.run_id, "finished": self.finished},
        )


@dataclass(frozen=True)
class RefreshResult:
    """The outputs of a full refresh."""

    star: Star
    concentration: DataFrame
    audit: DataFrame
    report_folder: str


def get_unpublished_run_id(warehouse: Warehouse) -> str | None:
    """Return the latest run's id if its fact table is staged but not yet published, otherwise None."""
    checkpoint = files.read_json(
        warehouse.spark, f"{warehouse.root}/{_CHECKPOINT_FILE}"
    )
    is_unpublished = (
        checkpoint
        and "fact" in checkpoint["finished"]
        and "publish" not in checkpoint["finished"]
    )
    return checkpoint["run_id"] if is_unpublished else None


def refresh_model(
    run: RefreshRun,
    extracts: Iterable[DataFrame],
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
) -> None:
    """Load the clean table from raw tables, then stage and publish the star schema, skipping completed steps.

    If the raw tables have no in-scope rows, validation fails before anything is overwritten.
    """
    warehouse = run.warehouse

    def load_clean_table() -> None:
        raw_extracts = list(extracts)
        validate_scope(
            "clean", silver.clean_extracts(raw_extracts, scope, age_rules), scope
        )
        silver.load_clean(warehouse, raw_extracts, scope, age_rules)

    run.step("clean", load_clean_table)
    clean_rows = warehouse.read(silver.CLEAN)
    dimensions = run.step(
        "dimensions", partial(gold.stage_dimensions, warehouse, clean_rows)
    )
    fact = run.step("fact", partial(gold.stage_fact, warehouse, clean_rows))
    run.step("publish", partial(gold.publish, warehouse, dimensions | fact))


def refresh_extracts(
    warehouse: Warehouse,
    extracts: Mapping[int, DataFrame],
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
) -> None:
    """Overwrite each given year's raw table from its DataFrame, then rebuild the clean table and the star schema.

    Failures propagate to the caller. Layers completed before the failure are updated; the rest keep their previous data.
    """
    writes = [
        partial(bronze.store_extract, warehouse, year, extract)
        for year, extract in extracts.items()
    ]
    run_concurrently(warehouse.spark, writes)
    refresh_model(
        RefreshRun(warehouse),
        bronze.stored_extracts(warehouse).values(),
        scope,
        age_rules,
    )


def full_refresh(
    source_dir: str,
    warehouse: Warehouse,
    scope: Scope = SCOPE,
    *,
    snapshot_month: str | None = None,
    age_rules: AgeRules = AGE_RULES,
    mend_lines: bool = False,
    own_years: bool = False,
    year: int | None = None,
    run_id: str | None = None,
    stop_before: str | None = None,
) -> RefreshResult:
    """Rebuild the raw, clean and star tables, concentration view, audit and reports from the files in `source_dir`.

    Args:
        snapshot_month: The month for single-month reports. Defaults to the last month in scope.
        mend_lines: Repair and load lines malformed by an unquoted decimal comma instead of rejecting them.
        own_years: Filter each extract to its own year, so that overlapping extracts cannot inflate totals.
        year: The fallback extract year for files with no year in their name. If omitted, those files are not loaded.
        run_id: The id of a stopped run to resume. The other arguments must match that run.
        stop_before: The step in `STEPS` before which to raise `RunStopped`.
    """
    spark = warehouse.spark
    run = RefreshRun(warehouse, run_id, stop_before)

    def load_raw() -> list[int]:
        with scratch_scope(spark):
            lines = read_lines(spark, source_dir, year)
            if lines.where("extract_year IS NOT NULL").isEmpty():
                raise FileNotFoundError(
                    f"no file with an extract year has been delivered to {source_dir}"
                )
            return bronze.load_raw(
                warehouse, bronze.mend_lines(lines) if mend_lines else lines
            )

    years = run.step("raw", load_raw)
    extracts = bronze.stored_extracts(warehouse)
    refresh_model(
        run,
        (
            _read_year_filtered_extracts(warehouse, years)
            if own_years
            else extracts.values()
        ),
        scope,
        age_rules,
    )

    star = gold.read_star(warehouse)
    view = concentration.publish_view(warehouse)
    report_folder = f"{warehouse.root}/reports"

    def audit_and_report() -> None:
        run_concurrently(
            spark,
            [
                lambda: audit.run_audit(
                    warehouse, extracts, warehouse.read(silver.CLEAN), star, view, scope
                ),
                lambda: export.export_reports(
                    star, report_folder, scope, snapshot_month or scope.last
                ),
            ],
        )

    run.step("reports", audit_and_report)
    return RefreshResult(star, view, warehouse.read(audit.FINDINGS), report_folder)


def _read_year_filtered_extracts(
    warehouse: Warehouse, years: Iterable[int]
) -> list[DataFrame]:
    return [
        Scope.year(year).filter(warehouse.read(bronze.raw_table(year)), "anomes")
        for year in years
    ]
