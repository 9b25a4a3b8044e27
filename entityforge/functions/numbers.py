"""Conversion of numeric text delivered by the sources.

Raw numbers arrive as text with stray spaces, units, decimals and placeholders. The
conversions are strict about the shape of the text and never raise: anything that is not a
plain number becomes NULL and can be counted by the audits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Optional sign, digits, optionally '.' followed by digits (no exponent, unit or comma).
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"
# Optional sign and digits only; leading zeros allowed.
WHOLE_TEXT = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def decimal_number(c: Column | str) -> Column:
    """Double value of plain decimal text (``' 36'`` -> 36.0, ``'7.5'`` -> 7.5); else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """64-bit integer of plain integer text (``'007'`` -> 7); NULL for ``'12.7'`` or overflow."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("bigint"))


def semesters(months: Column | str, months_per_period: int = 6) -> Column:
    """Whole periods needed to cover a length in months, rounded up, as a double.

    Non-finite input gives NULL, so a bad value cannot turn into a huge or zero length.
    """
    m = _col(months).cast("double")
    finite = ~(F.isnan(m) | (F.abs(m) == float("inf")))
    return F.when(finite, F.ceil(m / F.lit(float(months_per_period))).cast("double"))
