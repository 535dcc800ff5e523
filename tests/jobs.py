"""Look up a job of the library by name."""

from __future__ import annotations

import importlib

MODULES = ["report", "orders", "devices", "quality", "graph", "primitives", "approx", "learning", "bundles", "trail", "known", "history", "reachability", "delivery"]


def job(name: str):
    """The ``<name>_job(spark, data_dir)`` function of the plans modules."""
    for m in MODULES:
        mod = importlib.import_module(f"aroundtime.plans.{m}")
        f = getattr(mod, f"{name}_job", None)
        if f is not None:
            return f
    raise KeyError(name)
