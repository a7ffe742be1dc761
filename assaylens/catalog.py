"""Registry of named queries and jobs: public functions that require only ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame

from assaylens import jobs, plans, streaming


@dataclass(frozen=True)
class NamedQuery:
    """A query or job and its equivalent SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    def accepts(self, option: str) -> bool:
        """Return whether the query function accepts the given keyword argument."""
        return option in inspect.signature(self.run).parameters


def named_queries() -> dict[str, NamedQuery]:
    """Discover all queries and jobs and return them keyed by function name."""
    queries = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _required_parameters(
                    function
                ) == ["spark", "data_dir"]:
                    queries[name] = NamedQuery(
                        function, getattr(module, f"{name.upper()}_SQL", None)
                    )
    return queries


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
