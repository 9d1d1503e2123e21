"""Running independent Spark writes side by side.

Spark schedules jobs submitted from several threads concurrently; small
per-batch writes then overlap instead of queueing.  ``InheritableThread``
carries the caller's local properties (job group, streaming query ids) to
each thread, and the first error is raised once every write has finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import InheritableThread


def run_together(*tasks: Callable[[], None]) -> None:
    errors: list[BaseException] = []

    def guarded(task: Callable[[], None]) -> None:
        try:
            task()
        except BaseException as exc:
            errors.append(exc)

    threads = [InheritableThread(target=guarded, args=(task,)) for task in tasks[1:]]
    for thread in threads:
        thread.start()
    guarded(tasks[0])
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
