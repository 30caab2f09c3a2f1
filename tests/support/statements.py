"""Look up each job's reference SQL by its uppercased name in the sibling SQL module."""

from importlib import import_module
from importlib.util import find_spec

from starcast.cli import Job, jobs


def _find_reference_sql(job: Job) -> str | None:
    is_streaming = job.__module__.startswith("starcast.streaming")
    module = (
        "starcast.streaming.results_sql" if is_streaming else f"{job.__module__}_sql"
    )
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS = jobs()
REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := _find_reference_sql(job))
}
