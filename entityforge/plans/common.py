"""Parameters and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.functions import change_time
from entityforge.sources.raw import TIME_COLUMN

# Numeric id of each source system in the entity.
SOURCE_A_ID = 2
SOURCE_B_ID = 9
# Placeholder campus key of sources that carry no campus.
NO_CAMPUS_KEY = "-2"

# Default run parameters of the scheduled jobs: the initial-load batch, run 0, and a load
# time just after the last landed batch. Jobs take them as arguments; these are fixed so
# that reruns are reproducible.
DEFAULT_BATCH = dt.date(2024, 1, 1)
# Day of the initial full load of the feeds; its rows are not late arrivals.
INITIAL_LOAD = dt.date(2024, 1, 1)
DEFAULT_RUN_ID = 0
DEFAULT_LOAD_TS = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def with_change_time(df: DataFrame, table: str, name: str = "change_time") -> DataFrame:
    """Add the parsed change time of a raw table's text time column."""
    return df.withColumn(name, change_time(TIME_COLUMN[table]))


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
