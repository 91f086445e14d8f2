"""Text tests on free-text feed columns: yes/no flags, service codes, bag types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings that read as "yes" after stripping and upper-casing.
TRUE_TOKENS = ["Y", "YES", "T", "TRUE", "1"]

# Upper-cased request texts that mean "no request".
EMPTY_REQUEST_TOKENS = ["", "NONE", "NAN"]

# Special service request categories and the codes that signal each one,
# matched as whole words (letters, digits and underscore of any script are
# word characters).
SSR_CATEGORY_CODES = {
    "wheelchair": ["WCHC", "WCHR", "WCHS"],
    "umnr": ["UMNR"],
    "medical": ["MEDA", "STCR", "OXYG"],
    "blind": ["BLND"],
    "deaf": ["DEAF"],
    "pet": ["PETC", "SVAN"],
}

# Substrings of a lower-cased bag type that mark a transfer bag
# (`conn` also covers `connection` and `connecting`).
TRANSFER_BAG_MARKERS = ["transfer", "xfer", "xfr", "conn"]

# White space removed around flag text: Unicode white space plus the
# information separators U+001C..U+001F, the set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(_as_col(c).cast("string"), _EDGE_SPACE, "")


def flag01(c) -> Column:
    """1 when the stripped, upper-cased text is a yes token; 0 otherwise, null included."""
    t = F.upper(strip_space(c))
    return F.coalesce(t.isin(TRUE_TOKENS), F.lit(False)).cast("int")


def has_request(c) -> Column:
    """True unless the upper-cased (not stripped) text is null, empty, NONE or NAN."""
    t = F.upper(_as_col(c).cast("string"))
    return F.coalesce(~t.isin(EMPTY_REQUEST_TOKENS), F.lit(False))


def whole_word_pattern(codes: list[str]) -> str:
    alternatives = "|".join(codes)
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"


def has_code(c, codes: list[str]) -> Column:
    """True when the upper-cased text holds one of ``codes`` as a whole word; null text is false."""
    t = F.upper(_as_col(c).cast("string"))
    return F.coalesce(t.rlike(whole_word_pattern(codes)), F.lit(False))


def transfer_pattern() -> str:
    return "|".join(TRANSFER_BAG_MARKERS)


def is_transfer_bag(c) -> Column:
    """1 when the lower-cased bag type contains a transfer marker anywhere; null is 0."""
    t = F.lower(_as_col(c).cast("string"))
    return F.coalesce(t.rlike(transfer_pattern()), F.lit(False)).cast("int")
