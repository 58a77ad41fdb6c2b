"""Run metadata and step orchestration: parallel execution, retries and completion tracking."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Table, Warehouse, validate_path_component

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class StepFailed(RuntimeError):
    """A step failed on every attempt. Downstream steps were not started."""


@dataclass(frozen=True)
class Run:
    """One run of a job. Rerunning a job with the same ``run_id`` resumes it."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    retries: int = 3
    retry_delay_seconds: float = 0

    def __post_init__(self) -> None:
        validate_path_component(self.run_id)


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle.

    All tasks finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def get_completed_steps(warehouse: Warehouse, run: Run) -> set[str]:
    """Return the names of the steps completed in any attempt of this run."""
    return warehouse.marks(f"run-{run.run_id}")


def run_steps(
    warehouse: Warehouse, run: Run, steps: Mapping[str, Callable[[], object]]
) -> None:
    """Run independent, idempotent steps in parallel, skipping those this run has completed."""
    completed_steps = get_completed_steps(warehouse, run)
    pending_steps = {
        name: step for name, step in steps.items() if name not in completed_steps
    }
    run_in_parallel(
        warehouse.spark,
        [
            partial(_run_step, warehouse, run, name, step)
            for name, step in pending_steps.items()
        ],
    )


def get_pending_batches(
    warehouse: Warehouse, table: Table, offered: Iterable[str]
) -> list[str]:
    """Return the table's batches in ``offered`` that no run has processed yet."""
    return sorted(set(offered) - warehouse.marks(f"taken-from-{table.name}"))


@contextmanager
def new_batches(
    warehouse: Warehouse, table: Table, offered: Iterable[str]
) -> Iterator[list[str]]:
    """Yield the pending batches and mark them as processed if the block succeeds."""
    pending_batches = get_pending_batches(warehouse, table, offered)
    yield pending_batches
    for batch in pending_batches:
        warehouse.mark(f"taken-from-{table.name}", batch)


def _run_step(
    warehouse: Warehouse, run: Run, name: str, step: Callable[[], object]
) -> None:
    for attempts_left in range(run.retries, -1, -1):
        try:
            with scratch_scope():
                step()
        except Exception as error:
            if not attempts_left:
                raise StepFailed(f"step {name} of run {run.run_id} failed") from error
            log.warning("step %s failed and will be retried: %s", name, error)
            time.sleep(run.retry_delay_seconds)
        else:
            warehouse.mark(f"run-{run.run_id}", name)
            return
