"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from staylake import plans

Plan = Callable[[SparkSession, str], DataFrame]


def get_module_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the functions in ``module`` with the signature ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_all_plans() -> dict[str, Plan]:
    """Return all plans in this package, sorted by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        plans_by_name |= get_module_plans(importlib.import_module(module_info.name))
    return dict(sorted(plans_by_name.items()))


def find_plan(name: str) -> Plan:
    """Return the named plan, or raise a ``ValueError`` listing the available plans."""
    available_plans = get_all_plans()
    if name not in available_plans:
        raise ValueError(f"no plan {name!r}; there are: {', '.join(available_plans)}")
    return available_plans[name]
