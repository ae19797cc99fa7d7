"""Daily pipeline orchestration: bronze, then silver, then the three gold tables concurrently.

Each task overwrites its own table, so reruns are idempotent and cannot lose or duplicate rows. Task
outcomes are persisted in a log directory: pass a new one to start a run, or the same one to resume it.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import partial
from time import sleep

from pyspark.sql import SparkSession

from waybill.plans.bronze import DEFAULT_SOURCE_NAME, run_bronze
from waybill.plans.gold import GOLD_TABLES, GoldTable, run_gold
from waybill.plans.silver import run_silver
from waybill.session import run_concurrently
from waybill.sources import files, tables

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class RunPaths:
    """Input and output paths for a run. Each can be any URI accessible to Spark."""

    exports: str
    bronze: str
    silver: str
    gold: str
    run_log: str

    @classmethod
    def under(cls, root: str) -> "RunPaths":
        """Build the five paths as subdirectories of ``root``, each named after its field."""
        return cls(
            *(
                f"{root}/{name}"
                for name in ("exports", "bronze", "silver", "gold", "run_log")
            )
        )


@dataclass(frozen=True)
class Task:
    """A pipeline task whose ``work`` callable overwrites the table at ``output`` and returns row counts."""

    name: str
    output: str
    work: Callable[[], dict[str, int]]


@dataclass(frozen=True)
class TaskOutcome:
    """The result of a task's latest attempt, with its total attempt count across resumed runs."""

    status: str = "not started"
    attempts: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None


class TaskFailedError(RuntimeError):
    """Raised when a task exhausts its retries. Downstream tasks are not started."""


def build_daily_stages(
    spark: SparkSession,
    paths: RunPaths,
    source_name: str = DEFAULT_SOURCE_NAME,
    strict: bool = False,
    also_private: Collection[str] = (),
) -> list[list[Task]]:
    """Build the five tasks, grouped into stages that each read the previous stage's output."""
    files.require_disjoint_paths(spark, *asdict(paths).values())

    def run_bronze_task() -> dict[str, int]:
        return {
            "rows_written": run_bronze(
                spark, paths.exports, paths.bronze, source_name, strict
            )
        }

    def run_silver_task() -> dict[str, int]:
        return asdict(
            run_silver(spark, paths.bronze, paths.silver, strict, also_private)
        )

    def run_gold_task(table: GoldTable) -> dict[str, int]:
        return {
            "rows_written": run_gold(spark, paths.silver, paths.gold, [table])[
                table.name
            ]
        }

    return [
        [Task("bronze", paths.bronze, run_bronze_task)],
        [Task("silver", paths.silver, run_silver_task)],
        [
            Task(table.name, table.path(paths.gold), partial(run_gold_task, table))
            for table in GOLD_TABLES
        ],
    ]


@dataclass(frozen=True)
class PipelineRun:
    """A resumable pipeline run that persists task outcomes as JSON files under ``log_path``."""

    spark: SparkSession
    log_path: str
    retries: int = 1
    retry_delay: timedelta = RETRY_DELAY

    def outcome(self, task_name: str) -> TaskOutcome:
        return TaskOutcome(
            **files.read_json(self.spark, f"{self.log_path}/{task_name}.json") or {}
        )

    def execute(self, stages: Sequence[Sequence[Task]]) -> dict[str, TaskOutcome]:
        """Run the pending tasks stage by stage and return every task's outcome."""
        for index, stage in enumerate(stages):
            pending_tasks = [task for task in stage if not self._is_finished(task)]
            if pending_tasks:
                self._mark_outdated(
                    [
                        task
                        for downstream_stage in stages[index + 1 :]
                        for task in downstream_stage
                    ]
                )
                run_concurrently(self.spark, self._attempt, pending_tasks)
        return {
            task.name: self.outcome(task.name) for stage in stages for task in stage
        }

    def _is_finished(self, task: Task) -> bool:
        return self.outcome(task.name).status == "succeeded" and tables.is_committed(
            self.spark, task.output
        )

    def _mark_outdated(self, downstream_tasks: Sequence[Task]) -> None:
        for task in downstream_tasks:
            outcome = self.outcome(task.name)
            if outcome.status == "succeeded":
                self._record(task, TaskOutcome("outdated", outcome.attempts))

    def _attempt(self, task: Task) -> None:
        for retries_left in range(self.retries, -1, -1):
            attempts = self.outcome(task.name).attempts + 1
            self._record(task, TaskOutcome("running", attempts))
            try:
                row_counts = task.work()
            except Exception as error:
                self._record(
                    task,
                    TaskOutcome(
                        "failed", attempts, error=f"{type(error).__name__}: {error}"
                    ),
                )
                if not retries_left:
                    raise TaskFailedError(
                        f"task {task.name} failed on attempt {attempts}"
                    ) from error
                log.warning(
                    "task %s failed, retrying in %s: %s",
                    task.name,
                    self.retry_delay,
                    error,
                )
                sleep(self.retry_delay.total_seconds())
            else:
                self._record(task, TaskOutcome("succeeded", attempts, row_counts))
                return

    def _record(self, task: Task, outcome: TaskOutcome) -> None:
        files.write_json(
            self.spark, f"{self.log_path}/{task.name}.json", asdict(outcome)
        )


def run_daily(
    spark: SparkSession,
    paths: RunPaths,
    source_name: str = DEFAULT_SOURCE_NAME,
    strict: bool = False,
    also_private: Collection[str] = (),
    retry_delay: timedelta = RETRY_DELAY,
) -> dict[str, TaskOutcome]:
    """Start or resume the daily run. A failed task is retried once, after ``retry_delay``."""
    stages = build_daily_stages(spark, paths, source_name, strict, also_private)
    return PipelineRun(spark, paths.run_log, retry_delay=retry_delay).execute(stages)
