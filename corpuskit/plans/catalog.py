"""Index of the jobs and of the reference SQL that states their results."""

from __future__ import annotations

import importlib
from collections.abc import Callable

MODULES = [
    "corpuskit.plans.labelling",
    "corpuskit.plans.text_jobs",
    "corpuskit.plans.activity",
    "corpuskit.plans.modelling",
    "corpuskit.plans.sketch_jobs",
    "corpuskit.plans.ingest",
    "corpuskit.plans.streams",
    "corpuskit.plans.insights",
    "corpuskit.plans.deliveries",
    "corpuskit.plans.text_models",
]


def _modules():
    return [importlib.import_module(m) for m in MODULES]


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for m in _modules():
        out.update(getattr(m, "REFERENCE_SQL", {}))
    return out


def jobs() -> dict[str, Callable]:
    out: dict[str, Callable] = {}
    for m in _modules():
        for name in getattr(m, "REFERENCE_SQL", {}):
            out[name] = getattr(m, name)
        for name in getattr(m, "JOBS", []):
            out[name] = getattr(m, name)
    return out
