"""Column-level operators: each takes and returns a ``Column`` and stays inside codegen."""

from entityforge.functions.keys import surrogate_key
from entityforge.functions.numbers import decimal_number, semesters, whole_number
from entityforge.functions.text import blank_to_null, is_blank, normalise_name
from entityforge.functions.timestamps import CHANGE_TIME_TEXT, change_time, utc_day

__all__ = [
    "CHANGE_TIME_TEXT",
    "blank_to_null",
    "change_time",
    "decimal_number",
    "is_blank",
    "normalise_name",
    "semesters",
    "surrogate_key",
    "utc_day",
    "whole_number",
]
