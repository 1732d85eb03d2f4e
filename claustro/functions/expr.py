"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the web form's trim() sees it: ASCII white space, every
# Unicode separator (no-break and other spaces, line and paragraph
# separators) and the byte-order mark.
_SPACE = r"[\s\p{Z}\x{FEFF}]"
BLANK_PATTERN = rf"^{_SPACE}*$"


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text (Unicode spaces count)."""
    return F.coalesce(F.regexp_like(col, F.lit(BLANK_PATTERN)), F.lit(True))


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def clamp(col: Column, low, high) -> Column:
    """least(high, greatest(low, col)); the input must not be null."""
    return F.least(F.lit(high), F.greatest(F.lit(low), col))


def percent_of(part: Column, total: Column) -> Column:
    """(part / total) * 100 in double precision, 0 when total is 0.

    Division comes first, as the dashboard computes it, so rounding later sees
    the same double value.
    """
    part_d = part.cast("double")
    total_d = total.cast("double")
    return F.when(total_d == 0, F.lit(0.0)).otherwise((part_d / total_d) * F.lit(100.0))


def dashboard_round(value: Column) -> Column:
    """Round half up on doubles, as the dashboard shows numbers: floor(x + 0.5)."""
    return F.floor(value + F.lit(0.5)).cast("bigint")


def money_text(amount: Column) -> Column:
    """Whole dollars in the es-EC style: $1.234.568, and -$5 for negatives.

    The amount is rounded half away from zero first (format_number alone would
    round half to even on doubles), then grouped by threes with full stops.
    """
    rounded = F.round(amount.cast("decimal(38,2)"), 0)
    digits = F.translate(F.format_number(F.abs(rounded), 0), ",", ".")
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), digits)
    )
