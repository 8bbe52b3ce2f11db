"""Query functions of the plan modules by name (the tests' own lookup)."""

from __future__ import annotations

import importlib

MODULES = ["feedback", "walls", "comments", "catalog", "digests", "calibration", "pages"]


def plan(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"classpulse.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
