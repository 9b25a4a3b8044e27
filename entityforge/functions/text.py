"""Text cleansing for descriptive columns."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text holding at least one character that is not white space (Unicode-aware).
_HAS_CONTENT = r"(?U)\S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, NULL for NULL, false otherwise."""
    return ~_col(c).rlike(_HAS_CONTENT)


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text; any other text is kept exactly as it is."""
    x = _col(c)
    return F.when(x.rlike(_HAS_CONTENT), x)


def normalise_name(c: Column | str) -> Column:
    """Comparable form of a name: Unicode NFKD without combining marks (accents), lower
    case, white-space runs collapsed to one space, ends trimmed; punctuation is kept.

    Unicode decomposition has no built-in Spark expression, so this one step runs as an
    Arrow-batched pandas UDF over whole column batches. The function is built here, as a
    closure, so it ships to the Python workers by value and needs no package install there.
    """
    spaces = re.compile(r"\s+")

    def one(x: str) -> str:
        decomposed = unicodedata.normalize("NFKD", x)
        plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return spaces.sub(" ", plain.lower()).strip()

    def batch(names: pd.Series) -> pd.Series:
        return names.map(one, na_action="ignore")

    return F.pandas_udf(batch, T.StringType())(_col(c))
