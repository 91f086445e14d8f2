"""Fixed-decimal formatting of report numbers.

Report lines round the exact binary value of a double half to even (0.125
gives ``0.12``, 1.015 gives ``1.01``). Java's formatter, behind
``format_string``, rounds half up on a decimal rendering instead, so the
report text is produced by a vectorised pandas UDF applying Python's
formatting to the few report rows. It only ever sees the handful of rows of
an already-aggregated report.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fixed(places: int):
    @F.pandas_udf(StringType())
    def fmt(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None or pd.isna(v) else format(float(v), f".{places}f"))

    return fmt


_FORMATTERS = {p: _fixed(p) for p in range(0, 7)}


def fixed(c, places: int) -> Column:
    """Text of ``c`` with ``places`` decimals, rounding the exact value half to even; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return _FORMATTERS[places](col.cast("double"))
