"""Reference SQL of the jobs.

Some jobs have their result stated as plain SQL over the input tables
(``dispatches``, ``polls``, ``connectivity_log``), in a ``<job>.sql`` file
beside the job's module. It is used to check the Spark plans on small data
with another SQL engine.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("aroundtime.plans", "aroundtime.streaming")


def _files():
    for pkg in PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                yield p


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[: -len(".sql")] for p in _files())


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    for p in _files():
        if p.name == f"{name}.sql":
            return p.read_text()
    raise KeyError(f"no reference SQL for {name!r}")
