"""Running independent Spark jobs side by side from the driver.

Writing a pack of small tables one job after another leaves most executor cores
idle while each job starts and finishes; submitting them from a few driver
threads lets the scheduler overlap them. Each call still is an ordinary Spark job
with its own retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

DEFAULT_WORKERS = 4


def run_all(tasks: Sequence[Callable[[], R]], workers: int = DEFAULT_WORKERS) -> list[R]:
    """Run the callables concurrently; results in input order; the first error is raised."""
    if len(tasks) <= 1 or workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
