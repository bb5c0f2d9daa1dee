"""Independent Spark actions submitted together from driver threads.

Writing ten tables, or materialising six marts, is a set of jobs that share no
data.  Run one after another, each leaves most of the cluster idle while its last
tasks finish; submitted from several threads, the scheduler interleaves their
tasks.  Each action is still an ordinary job: a failure is raised to the caller
after every submitted action has ended.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(actions: Mapping[str, Callable[[], T]], workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run every action, at most ``workers`` at a time; results by name, the first error re-raised."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        done = {}
        for name, future in futures.items():
            done[name] = future.result()
    return done
