"""Lenient parsers for raw export text.

Raw feeds carry junk (``bad``, ``TBD``, ``--:--``, ``n/a``, empty strings) in
date, time and number columns. Every parser here returns null (or a default)
for such values instead of failing, and each is a plain Spark expression, so
it runs inside whole-stage codegen. With ANSI mode on, the ``try_`` casts are
what keeps a bad value from failing the task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

# ISO date, optionally followed by a space or `T` and anything (a time that is ignored).
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"
# Local wall-clock timestamp with a space or `T` between date and time.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# Decimal number text, optionally signed, with an optional exponent and padding.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c) -> Column:
    """ISO ``YYYY-MM-DD`` with an optional trailing time; anything else is null."""
    c = _as_col(c)
    text = c.cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def lenient_timestamp(c, dtype=None) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``) as a zone-less wall-clock timestamp; junk is null.

    With ``dtype`` a timestamp type, the value is kept as it is, fractions of a second included.
    """
    c = _as_col(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return c.cast("timestamp_ntz")
    text = c.cast("string")
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


# Parts of a date pattern, in the order of an ISO timestamp.
_PATTERN_PARTS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def iso_text(c, pattern: str) -> Column:
    """Date or time text of another shape, such as ``MM/dd/yyyy``, as ISO text; any other text is null.

    ``pattern`` holds ``yyyy``, ``MM`` and ``dd``, and for times also ``HH``,
    ``mm`` and, if the text has seconds, ``ss``. Whether the result is a real
    date is for the lenient parsers to tell.
    """
    found = re.findall("|".join(_PATTERN_PARTS), pattern)
    dated, timed = set(found) & {"yyyy", "MM", "dd"}, set(found) & {"HH", "mm", "ss"}
    if len(set(found)) != len(found) or len(dated) != 3 or timed not in ({"HH", "mm", "ss"}, {"HH", "mm"}, set()):
        raise ValueError(f"not a date pattern: {pattern!r}")
    shape = "".join(
        rf"(\d{{{len(part)}}})" if part in _PATTERN_PARTS else re.escape(part)
        for part in re.split(f"({'|'.join(_PATTERN_PARTS)})", pattern)
    )
    place = {part: f"${found.index(part) + 1}" for part in found}
    iso = f"{place['yyyy']}-{place['MM']}-{place['dd']}"
    if timed:
        iso += f" {place['HH']}:{place['mm']}:{place.get('ss', '00')}"
    text = _as_col(c).cast("string")
    return F.when(text.rlike(rf"\A{shape}\z"), F.regexp_replace(text, rf"\A{shape}\z", iso))


def parsed_number(c, dtype=None) -> Column:
    """The decimal reading of a value, null when it is not a number (NaN counts as not a number)."""
    c = _as_col(c)
    if dtype is not None and isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    # Only number-shaped text reaches the cast: a failing cast is far slower than the pattern test.
    text = c.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_number(c, default: float = 0.0, dtype=None) -> Column:
    """Decimal reading of text; junk, empty, NaN and null become ``default``."""
    return F.coalesce(parsed_number(c, dtype), F.lit(float(default)))


def is_text(dtype) -> bool:
    return isinstance(dtype, StringType)
