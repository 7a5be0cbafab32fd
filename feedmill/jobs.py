"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.plans import (
    audits,
    browsing,
    catalogue,
    checking,
    cleaning,
    combining,
    documents,
    imports,
    joining,
    launches,
    linking,
    loads,
    maintenance,
    onboarding,
    partners,
    scans,
    shaping,
)
from feedmill.streaming import announcements, dealer_sets, files, messages, rows

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        loads,
        launches,
        onboarding,
        partners,
        imports,
        files,
        dealer_sets,
        messages,
        rows,
    ),
    *(announcements, catalogue, audits, scans),
    *(
        cleaning,
        shaping,
        checking,
        combining,
        joining,
        linking,
        documents,
        browsing,
        maintenance,
    ),
)

# A job is a public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def writes_output(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters
