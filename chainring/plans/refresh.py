"""Full refresh: rebuild the nine silver tables and four reports from the extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chainring.entities import ENTITIES, Entity
from chainring.operators.joins import union_all
from chainring.plans.bronze import ingest_extract
from chainring.plans.corrections import NO_CORRECTIONS, Corrections
from chainring.plans.gold import REPORTS, ReportPublisher
from chainring.plans.silver import publish_clean, publish_quarantine
from chainring.plans.threads import run_concurrently, submit
from chainring.sources.folders import make_folder, numeric_partition_values
from chainring.sources.raw import Source
from chainring.sources.tables import Table
from chainring.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The column summed to produce each silver table's control total.
CONTROL_COLUMNS = {
    "products": "list_price",
    "stocks": "quantity",
    "orders": "delivery_span",
    "order_items": "quantity",
}


class Status(StrEnum):
    DONE = "done"
    KEPT = "kept"
    FAILED = "failed"
    BLOCKED = "blocked"


@dataclass(frozen=True)
class TableOutcome:
    """A table's outcome in one refresh attempt. ``kept`` means an earlier attempt built it."""

    table_name: str
    status: Status
    reason: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (Status.DONE, Status.KEPT)


class RefreshError(RuntimeError):
    """Raised when some tables were not rebuilt. ``outcomes`` covers all tables."""

    def __init__(self, outcomes: list[TableOutcome]):
        failures = (outcome for outcome in outcomes if not outcome.succeeded)
        super().__init__(
            "\n".join(f"{o.table_name} {o.status}: {o.reason}" for o in failures)
        )
        self.outcomes = outcomes


def refresh(
    source: Source,
    warehouse: Warehouse,
    corrections: Corrections = NO_CORRECTIONS,
    resume: bool = False,
    quarantine: bool = False,
) -> list[TableOutcome]:
    """Rebuild every silver table and report, each as soon as its dependencies have succeeded.

    A failure blocks downstream tables while the others continue, and ``RefreshError`` is raised
    at the end. Failed and blocked tables keep their existing data. With ``resume``, tables already
    completed by the latest refresh are skipped. With ``quarantine``, rows rejected by cleaning are
    also written, at the cost of a second pass over each extract.
    """
    attempt_folder, completed = begin_attempt(warehouse, resume)
    corrections.note_in(warehouse)
    publisher = ReportPublisher(warehouse, REPORTS, corrections)

    def build_silver_table(entity: Entity) -> None:
        extract_df = ingest_extract(source, entity, warehouse)
        if quarantine:
            publish_quarantine(extract_df, entity, warehouse)
        publish_clean(extract_df, entity, warehouse, corrections)

    def run_step(
        name: str, build: Callable[[], None], upstream: list[Future]
    ) -> TableOutcome:
        outcome = (
            TableOutcome(name, Status.KEPT)
            if name in completed
            else _try_build_table(name, build, upstream)
        )
        _log_outcome(warehouse, attempt_folder, outcome)
        return outcome

    steps = [
        (entity.name, partial(build_silver_table, entity), entity.after)
        for entity in ENTITIES
    ]
    for report in REPORTS:
        inputs = tuple(entity.name for entity in report.reads)
        steps.append((report.name, partial(publisher.publish, report), inputs))
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for name, build, dependencies in steps:
            upstream = [futures[dependency] for dependency in dependencies]
            futures[name] = submit(
                pool, warehouse.spark, run_step, name, build, upstream
            )
    outcomes = [future.result() for future in futures.values()]
    if not all(outcome.succeeded for outcome in outcomes):
        raise RefreshError(outcomes)
    return outcomes


def refresh_log(warehouse: Warehouse) -> DataFrame:
    """Return the logged outcome of each table across all refreshes and attempts."""
    schema = "status string, reason string, refresh_no int, attempt_no int, table_name string"
    return warehouse.spark.read.schema(schema).json(warehouse.folder("refresh_log"))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each silver table and report."""

    def summarize_table(layer: str, table: Table, column: str | None) -> DataFrame:
        return table.read().agg(
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast("double")
            .alias("control_total"),
        )

    specs = [
        ("silver", warehouse.silver(e), CONTROL_COLUMNS.get(e.name)) for e in ENTITIES
    ]
    specs += [
        ("gold", warehouse.gold(report.name), report.measure) for report in REPORTS
    ]
    return union_all(
        run_concurrently(warehouse.spark, lambda spec: summarize_table(*spec), specs)
    )


def begin_attempt(warehouse: Warehouse, resume: bool) -> tuple[str, set[str]]:
    """Create the next attempt's log folder, and return its path and the table names to skip."""
    spark = warehouse.spark
    log_folder = warehouse.folder("refresh_log")
    refresh_no = max(
        numeric_partition_values(spark, log_folder, "refresh_no"), default=0
    )
    completed = set()
    if resume and refresh_no:
        is_done = (col("refresh_no") == refresh_no) & (
            col("status") == Status.DONE.value
        )
        completed = {
            row.table_name for row in refresh_log(warehouse).filter(is_done).collect()
        }
    else:
        refresh_no += 1
    refresh_folder = f"{log_folder}/refresh_no={refresh_no}"
    attempt_no = (
        max(numeric_partition_values(spark, refresh_folder, "attempt_no"), default=0)
        + 1
    )
    attempt_folder = f"{refresh_folder}/attempt_no={attempt_no}"
    # Created up front so a refresh that crashes immediately is not mistaken for the previous one.
    make_folder(spark, attempt_folder)
    return attempt_folder, completed


def _try_build_table(
    name: str, build: Callable[[], None], upstream: list[Future]
) -> TableOutcome:
    upstream_outcomes = [future.result() for future in upstream]
    blocked_by = [
        outcome.table_name for outcome in upstream_outcomes if not outcome.succeeded
    ]
    if blocked_by:
        return TableOutcome(name, Status.BLOCKED, f"waits for {', '.join(blocked_by)}")
    try:
        build()
    except Exception as error:
        logger.exception("could not build %s", name)
        return TableOutcome(name, Status.FAILED, f"{type(error).__name__}: {error}")
    return TableOutcome(name, Status.DONE)


def _log_outcome(
    warehouse: Warehouse, attempt_folder: str, outcome: TableOutcome
) -> None:
    outcome_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(outcome.status.value).alias("status"),
        lit(outcome.reason).cast("string").alias("reason"),
    )
    outcome_df.write.json(f"{attempt_folder}/table_name={outcome.table_name}")
