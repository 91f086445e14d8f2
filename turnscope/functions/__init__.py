"""Column expressions shared by the operators."""

from turnscope.functions.measures import bounded_ratio, minutes_between
from turnscope.functions.parsing import (
    lenient_date,
    lenient_number,
    lenient_timestamp,
    parsed_number,
)
from turnscope.functions.text import (
    SSR_CATEGORY_CODES,
    TRUE_TOKENS,
    flag01,
    has_code,
    has_request,
    is_transfer_bag,
    strip_space,
)

__all__ = [
    "SSR_CATEGORY_CODES",
    "TRUE_TOKENS",
    "bounded_ratio",
    "flag01",
    "has_code",
    "has_request",
    "is_transfer_bag",
    "lenient_date",
    "lenient_number",
    "lenient_timestamp",
    "minutes_between",
    "parsed_number",
    "strip_space",
]
