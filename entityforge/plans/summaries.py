"""Distinct course keys over any stretch of runs, from one small sketch for each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.plans.history import ENTITY_ALL_BATCHES_REPLAY_SQL, Backfill
from entityforge.sources.raw import RawSource
from entityforge.sources.workspace import work_dir

#: Base-2 logarithm of a sketch's registers: 16 KB a run, with a standard error under 1 percent.
SKETCH_BITS = 14


def store_summaries(runs: DataFrame, path: str) -> None:
    """Write a sketch of the keys (course and campus) of every run in ``runs`` to ``path``.

    A run is known by its load day; one that is stored again replaces its sketch.
    """
    key = F.to_json(F.struct("ID_CURSO", "ID_UNIDADE"))
    day = F.make_date("year", "month", "day").alias("batch_date")
    sketches = runs.groupBy(day).agg(F.hll_sketch_agg(key, F.lit(SKETCH_BITS)).alias("keys"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)


def distinct_keys_over_runs(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct keys of each run, of the ``days`` days up to it, and of all runs up to it.

    Reads nothing but the sketches. They are few, one a day, so a single task merges them.
    """
    by_day = Window.orderBy(F.unix_date("batch_date"))

    def keys(frame: Window) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("keys").over(frame)).cast("double")

    return summaries.select(
        "batch_date", F.hll_sketch_estimate("keys").cast("double").alias("keys_run"),
        keys(by_day.rangeBetween(1 - days, 0)).alias(f"keys_{days}_days"),
        keys(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("keys_total"),
    )


def run_entity_distinct_keys_over_runs(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "entity_distinct_keys_over_runs")
    store_summaries(Backfill(RawSource(spark, root), f"{work}/target").run(), f"{work}/summaries")
    return distinct_keys_over_runs(spark.read.schema("keys binary, batch_date date").parquet(f"{work}/summaries"))


#: The exact numbers, which the estimates approach.
EXACT_KEYS_OVER_RUNS_SQL = f"""
WITH keys AS (SELECT DISTINCT make_date(year, month, day) AS d, ID_CURSO || ID_UNIDADE AS k FROM ({ENTITY_ALL_BATCHES_REPLAY_SQL})),
days AS (SELECT DISTINCT d FROM keys)
SELECT days.d AS batch_date, count(DISTINCT k) FILTER (keys.d = days.d) AS keys_run,
  count(DISTINCT k) FILTER (keys.d > days.d - 30) AS keys_30_days, count(DISTINCT k) AS keys_total
FROM days JOIN keys ON keys.d <= days.d GROUP BY days.d
"""
