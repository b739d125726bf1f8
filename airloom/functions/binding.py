"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if reused in branches or lambdas."""
    return F.transform(F.array(value), body)[0]
