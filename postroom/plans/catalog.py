"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from postroom.plans import jobs, models, reports, streams


def _discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _discover_plans(reports, models)
PLANS = _discover_plans(jobs, streams) | REPORTS
