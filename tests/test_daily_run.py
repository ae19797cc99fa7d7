"""Tests for task ordering, retries and resumption in the daily run."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import PlantedFailure, make_csv_record, collect_rows, write_export
from waybill.plans import daily_run
from waybill.plans.daily_run import (
    PipelineRun,
    RunPaths,
    Task,
    TaskFailedError,
    run_daily,
)
from waybill.plans.gold import DELIVERY


class FakeTasks:
    """Three stages of fake tasks that record each attempt and fail a configured number of times."""

    def __init__(self, folder: Path, **failure_counts: int):
        self.folder = folder
        self.failures = Counter(failure_counts)
        self.starts = []
        self.stages = [
            [self._task("load")],
            [self._task("clean")],
            [self._task("left"), self._task("right")],
        ]

    def _task(self, name: str) -> Task:
        def run_task():
            self.starts.append(name)
            if self.starts.count(name) <= self.failures[name]:
                raise PlantedFailure(name)
            (self.folder / name).mkdir(exist_ok=True)
            (self.folder / name / "_SUCCESS").touch()
            return {"rows_written": 1}

        return Task(name, str(self.folder / name), run_task)


@pytest.fixture
def run(spark, tmp_path):
    return PipelineRun(spark, str(tmp_path / "log"), retry_delay=timedelta(0))


def test_failed_task_is_retried_after_five_minutes(spark, tmp_path, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(daily_run, "sleep", retry_delays.append)
    outcomes = PipelineRun(spark, str(tmp_path / "log")).execute(
        FakeTasks(tmp_path, clean=1).stages
    )
    assert [outcome.attempts for outcome in outcomes.values()] == [1, 2, 1, 1]
    assert retry_delays == [300]


def test_second_failure_aborts_run_and_resume_skips_completed_tasks(run, tmp_path):
    tasks = FakeTasks(tmp_path, clean=2)
    with pytest.raises(TaskFailedError):
        run.execute(tasks.stages)
    assert tasks.starts == ["load", "clean", "clean"]
    assert run.outcome("clean").error == "PlantedFailure: clean"

    assert run.execute(tasks.stages)["clean"].attempts == 3
    assert sorted(tasks.starts[3:]) == ["clean", "left", "right"]


def test_failure_does_not_block_independent_tasks(run, tmp_path):
    with pytest.raises(TaskFailedError):
        run.execute(FakeTasks(tmp_path, left=2).stages)
    assert (run.outcome("left").status, run.outcome("right").status) == (
        "failed",
        "succeeded",
    )


def test_missing_success_marker_reruns_task_and_downstream_tasks(run, tmp_path):
    tasks = FakeTasks(tmp_path)
    run.execute(tasks.stages)
    (tmp_path / "clean" / "_SUCCESS").unlink()
    assert [outcome.attempts for outcome in run.execute(tasks.stages).values()] == [
        1,
        2,
        2,
        2,
    ]


def test_silver_task_retry_is_idempotent(spark, tmp_path, fail_once):
    paths = RunPaths.under(str(tmp_path))
    write_export(
        Path(paths.exports, "site.csv"),
        make_csv_record(1),
        make_csv_record(1),
        make_csv_record(2),
        make_csv_record(None),
    )
    fail_once(daily_run, "run_silver", after=True)
    outcomes = run_daily(spark, paths, retry_delay=timedelta(0))
    assert [outcome.attempts for outcome in outcomes.values()] == [1, 2, 1, 1, 1]
    assert outcomes["silver"].counts == {
        "rows_before": 4,
        "rows_dropped": 2,
        "rows_written": 2,
    }
    assert collect_rows(DELIVERY.read(spark, paths.gold), "total_orders") == [(2,)]


def test_rejects_overlapping_paths_before_any_task_starts(spark, tmp_path):
    paths = RunPaths.under(str(tmp_path))
    with pytest.raises(ValueError, match="equal or nested"):
        run_daily(spark, replace(paths, gold=paths.exports))
    assert not list(tmp_path.iterdir())
