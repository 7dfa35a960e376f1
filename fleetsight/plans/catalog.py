"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetsight.plans import (
    fleet,
    health,
    lifecycle,
    loading,
    maintenance,
    models,
    production,
    quality,
    replays,
    security,
    traffic,
    uptime,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    loading,
    maintenance,
    lifecycle,
    quality,
    health,
    traffic,
    uptime,
    production,
    security,
    fleet,
    replays,
    models,
)


def get_all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
