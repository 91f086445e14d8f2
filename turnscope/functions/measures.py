"""Numeric helpers: bounded ratios and time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bounded_ratio(num, den) -> Column:
    """``num / den`` clipped to [0, 1] when ``den > 0``; otherwise, or when null, 0.

    The null test comes before the clipping because ``least``/``greatest``
    skip nulls rather than propagate them.
    """
    n, d = _as_col(num), _as_col(den)
    raw = F.coalesce(F.when(d > 0, n / d), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw))


def minutes_between(start, end) -> Column:
    """Signed fractional minutes from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end)) / F.lit(60_000_000.0)
