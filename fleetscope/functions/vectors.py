"""Vector (array<double>) helpers evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assemble(cols) -> Column:
    """Pack columns, in order, into one array<double>."""
    return F.array(*[_col(c).cast("double") for c in cols])


def mean_squared_error(x, x_hat) -> Column:
    """Mean over the components of (x - x_hat)^2, per row."""
    sq = F.zip_with(_col(x), _col(x_hat), lambda a, b: (a - b) * (a - b))
    return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v) / F.size(_col(x))
