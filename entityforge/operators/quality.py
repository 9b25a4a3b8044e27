"""Validation of loaded tables.

A report row per table: how many rows, how many have a NULL key part, how many distinct
complete keys, and the surplus (rows that repeat a complete key). Each table is one
aggregate with partial aggregation before the shuffle; tables are combined by a union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows``, ``null_key_rows``, ``distinct_keys`` and ``surplus_rows`` of one table."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # Distinct complete keys: group on the key first, so the count distinct is a cheap
    # second aggregation over (key, rows) pairs instead of a global distinct.
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~complete, F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "null_key_rows"
        ),
        F.count_if(complete).cast("bigint").alias("distinct_keys"),
    ).withColumn("surplus_rows", F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys"))


def validation_report(
    tables: Sequence[tuple[str, DataFrame, Sequence[str]]], job: str
) -> DataFrame:
    """One report row per ``(table_name, df, key columns)``, labelled with the job name."""
    parts = [
        key_report(df, keys).select(
            F.lit(job).alias("job"),
            F.lit(name).alias("table_name"),
            "rows",
            "null_key_rows",
            "distinct_keys",
            "surplus_rows",
        )
        for name, df, keys in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
