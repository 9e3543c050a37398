"""Registry of jobs by name. A job is a function that takes a session, a source and options, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from flowlens.plans.commands import jobs as commands
from flowlens.plans.events import jobs as events
from flowlens.plans.inventory import jobs as inventory
from flowlens.plans.items import jobs as items
from flowlens.plans.logs import jobs as logs
from flowlens.plans.models import jobs as models
from flowlens.plans.processes import jobs as processes
from flowlens.plans.search import jobs as search
from flowlens.plans.tasks import jobs as tasks
from flowlens.plans.upkeep import jobs as upkeep
from flowlens.plans.variables import jobs as variables
from flowlens.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    search,
    tasks,
    commands,
    variables,
    events,
    processes,
    items,
    logs,
    inventory,
    upkeep,
    models,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a `jobs` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
