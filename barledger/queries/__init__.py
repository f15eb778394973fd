"""Ready-made queries. Each takes a session and a landing folder, and returns a DataFrame.

Those that stand for a job run the whole job against a temporary store and return what it wrote,
so they change nothing that lasts.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barledger.queries import bar_log, history, inputs, live, models, quality, serving


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name."""
    return {
        name: function
        for module in (history, bar_log, serving, inputs, quality, live, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
