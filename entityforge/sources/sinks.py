"""The partitioned entity target.

Layout: Hive-style folders ``ID_SISTEMA_ORIGEM=/year=/month=/day=`` and, for targets that
several runs share, a last level ``ID_EXECUCAO=`` so one run can be replaced without
touching the other runs of the same source and day.

A run's rows share one partition value, so its write needs no shuffle: each task writes one
file. Writes that span many values (a backfill of many days) pass ``rebalance``: adaptive
execution then gathers each value into few tasks (few, large files instead of one file per
task and value) and splits a large value, such as the initial load's day, into chunks of
the advisory size, so no partition value becomes one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.operators.conform import ENTITY_SCHEMA, conform
from entityforge.sources.storage import exists

ENTITY_PARTITIONS = ("ID_SISTEMA_ORIGEM", "year", "month", "day")
RUN_PARTITIONS = ENTITY_PARTITIONS + ("ID_EXECUCAO",)

#: Rows of a partition value that are written together; one with more is dealt out in parts of this size.
PART_ROWS = 250_000

_MODES = ("error", "append", "replace_partitions")


def in_parts(df: DataFrame, by: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out by the columns ``by``, and a large value in parts of about ``PART_ROWS`` rows.

    Adaptive execution alone can't part what one task sends to a value. ``counted`` is counted in
    place of ``df``, which may cost much to build; it has these columns and about the same rows.
    """
    parts = (df if counted is None else counted).groupBy(*by).agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    rows = df.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(parts), list(by), "left")
    return rows.withColumn("_part", F.col("_row") % F.col("_parts")).hint("rebalance", *by, "_part").select(df.columns)


def write_entity(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = ENTITY_PARTITIONS,
    rebalance: bool = False,
) -> None:
    """Write entity rows as partitioned Parquet.

    ``error`` fails when the target exists; ``append`` adds files; ``replace_partitions``
    atomically swaps only the partitions present in ``df`` (dynamic overwrite), which with
    ``RUN_PARTITIONS`` replaces exactly one run.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}")
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.partitionBy(*partition_by)
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists" if mode == "error" else "append")
    writer.parquet(path)


def read_entity(spark: SparkSession, path: str) -> DataFrame:
    """Read an entity target back with the entity's own column types and order.

    A target without rows has no files and reads as an empty table.
    """
    return conform(spark.read.schema(ENTITY_SCHEMA).parquet(path), ENTITY_SCHEMA)


def clear_run_part(df: DataFrame, path: str, source_id: int | None, load_day, run_id: int) -> None:
    """Replace one source's part of a run by no rows, if the target has it.

    A rerun that yields no rows for the part would else leave the last run's rows there.
    """
    source = "__HIVE_DEFAULT_PARTITION__" if source_id is None else source_id
    day = f"year={load_day.year}/month={load_day.month}/day={load_day.day}"
    part = f"{path.rstrip('/')}/ID_SISTEMA_ORIGEM={source}/{day}/ID_EXECUCAO={run_id}"
    if exists(df.sparkSession, part):
        df.drop(*RUN_PARTITIONS).limit(0).write.mode("overwrite").parquet(part)


def run_filter(source_id: int | None, load_day, run_id: int) -> Column:
    """Predicate selecting one run's partitions; it prunes the folders that are read.

    Rows whose source the build could not name belong to the run too.
    """
    src = F.col("ID_SISTEMA_ORIGEM").isNull()
    if source_id is not None:
        src = src | (F.col("ID_SISTEMA_ORIGEM") == F.lit(source_id))
    return (
        src
        & (F.col("year") == F.lit(load_day.year))
        & (F.col("month") == F.lit(load_day.month))
        & (F.col("day") == F.lit(load_day.day))
        & (F.col("ID_EXECUCAO") == F.lit(run_id))
    )
