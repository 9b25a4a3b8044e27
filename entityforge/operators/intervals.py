"""Histories as intervals of time: merging equal neighbours and laying one history over another.

A history is given by its starts: one row for each key and moment at which something may have
changed, in effect until the key's next row. Its intervals tile the time from the key's first
row on, so an end need not be stored: it is the next start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes(states: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str]) -> DataFrame:
    """The longest intervals in which ``columns`` keep their values (NULL equals NULL).

    ``states`` has one row for each key and moment ``at``, neither of them NULL. Returns the keys,
    ``valid_from``, ``valid_to`` (NULL for the last interval of a key) and ``columns``.

    Rows are dealt out by key once, or not at all if ``states`` already is. A task goes through a
    key's rows in order and keeps few of them in memory.
    """
    of_key = Window.partitionBy(*keys).orderBy("_at")
    rows = states.select(*keys, F.col(at).alias("_at"), F.struct(*columns).alias("_now"))
    rows = rows.withColumn("_same", F.lag("_now").over(of_key).eqNullSafe(F.col("_now"))).where(~F.col("_same"))
    return rows.select(*keys, F.col("_at").alias("valid_from"), F.lead("_at").over(of_key).alias("valid_to"), "_now.*")


def overlay(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Cut the intervals of ``left`` wherever a matching interval of ``right`` begins or ends.

    Both have ``valid_from`` and ``valid_to``. ``on`` pairs key columns; NULL matches nothing.
    ``columns`` of ``right`` are added, NULL where it has no interval. Intervals of one key of
    ``right`` must tile the time from its first one on, as those of ``changes`` do.
    """
    keys = [f"_k{i}" for i in range(len(on))]
    r = right.select(
        *[F.col(name).alias(k) for (_, name), k in zip(on, keys)], F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *columns
    )
    early = r.groupBy(*keys).agg(F.min("_from").alias("_to")).select(
        *keys, F.lit(None).cast(r.schema["_from"].dataType).alias("_from"), "_to", *[F.lit(None).cast(r.schema[c].dataType).alias(c) for c in columns]
    )
    r = r.unionByName(early)
    meets = (F.coalesce(F.col("_from") < F.col("valid_to"), F.lit(True))) & (F.coalesce(F.col("valid_from") < F.col("_to"), F.lit(True)))
    for (name, _), k in zip(on, keys):
        meets = (left[name] == r[k]) & meets
    return left.join(r, meets, "left").withColumns(
        {"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}
    ).drop("_from", "_to", *keys)
