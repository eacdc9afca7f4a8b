"""Ship the Python helpers behind the Arrow UDFs by value.

Executors then need no copy of this package on their path: the helper code
travels with each UDF, and only numpy/pandas must be installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors."""
    mod = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(mod)
    except ValueError:
        pass
