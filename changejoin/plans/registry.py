"""All jobs by name: every public function (spark, data_dir, ...) of the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from changejoin.plans import (changelog_jobs, delivery_jobs, enrich_jobs, output_jobs, report_jobs,
                              stream_jobs, user_jobs, wire_jobs)

MODULES = (changelog_jobs, delivery_jobs, enrich_jobs, output_jobs, report_jobs, stream_jobs, user_jobs, wire_jobs)


def jobs() -> dict[str, Callable]:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
