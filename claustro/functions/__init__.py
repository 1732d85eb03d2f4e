"""Column expressions shared by the jobs: blank tests, shares, clamps, money text."""

from claustro.functions.expr import (
    BLANK_PATTERN,
    clamp,
    dashboard_round,
    is_blank,
    money_text,
    percent_of,
    unicode_trim,
)

__all__ = [
    "BLANK_PATTERN",
    "clamp",
    "dashboard_round",
    "is_blank",
    "money_text",
    "percent_of",
    "unicode_trim",
]
