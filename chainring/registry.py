"""Registry of all batch jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chainring.analytics import jobs as analytics
from chainring.changes import jobs as changes
from chainring.plans import jobs as plans
from chainring.quality import jobs as quality

# A job is a public function in a ``jobs`` module. It takes a session and a raw input directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        plans,
        changes,
        quality,
        analytics,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
