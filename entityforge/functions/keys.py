"""Surrogate keys of the entity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case MD5 hex of the parts joined by ``'-'``, skipping NULL parts.

    Skipping NULLs keeps keys compatible with existing warehouse rows: every unmapped campus
    hashes the source id alone, so they share one key.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("-", *[c.cast("string") for c in cols]))
