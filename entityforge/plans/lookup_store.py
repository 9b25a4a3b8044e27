"""The course lookup of the daily load, kept as a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.operators.intervals import changes, overlay
from entityforge.operators.versions import keep_latest, latest_order
from entityforge.plans.common import with_change_time
from entityforge.plans.latest import COORDINATOR_TIES, COURSE_A_TIES
from entityforge.plans.sqltext import time_sql
from entityforge.sources.raw import RawSource
from entityforge.sources.workspace import work_dir

COLUMNS = ("curcod", "corcod", "coordinator_name", "refreshed_on")


def latest_by_day(df: DataFrame, table: str, key: str, ties: Sequence[str], column: str) -> DataFrame:
    """Intervals of days in which a key's latest version, of those landed so far, has the same ``column``.

    Only the best version of each day is ranked, so a key has at most one row a day.
    """
    order = latest_order(ties=ties)
    best = keep_latest(with_change_time(df.where(F.col(key).isNotNull()), table), [key, "batch_date"], order)
    best = best.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    so_far = Window.partitionBy(key).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    held = F.min_by(F.struct(column), "_rank").over(so_far)[column]
    return changes(best.select(key, "batch_date", held.alias(column)), [key], "batch_date", [column])


def course_lookup(course_a: DataFrame, coordinator: DataFrame) -> DataFrame:
    """Coordinator code and name of every course, and the day on which either last changed."""
    courses = latest_by_day(course_a, "course_a", "curcod", COURSE_A_TIES, "corcod")
    names = latest_by_day(coordinator, "coordinator", "corcod", COORDINATOR_TIES, "cornomechefe")
    both = changes(overlay(courses, names, [("corcod", "corcod")], ["cornomechefe"]), ["curcod"], "valid_from", ["corcod", "cornomechefe"])
    return both.where("valid_to IS NULL").select(
        "curcod", "corcod", F.col("cornomechefe").alias("coordinator_name"), F.col("valid_from").alias("refreshed_on")
    )


class CourseLookupStore:
    """The lookup as a table bucketed by course, to which each batch day adds the rows that changed.

    A course's newest row counts. Finding it, and joining it by course, needs no shuffle of the
    table, as all rows of a course lie in one bucket.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def apply(self, course_a: DataFrame, coordinator: DataFrame) -> None:
        """Add what changed on the batch days since the table's newest row; doing it twice adds nothing."""
        known = self.spark.catalog.tableExists(self.table)
        last = self.spark.table(self.table).agg(F.max("refreshed_on")).first()[0] if known else None
        if last is not None:
            fresh = F.col("batch_date") > F.lit(last)
            heads = coordinator.where(fresh).select("corcod").distinct()
            touched = course_a.where(fresh).select("curcod").union(course_a.join(heads, "corcod", "left_semi").select("curcod"))
            course_a = course_a.join(touched.distinct(), "curcod", "left_semi")
            coordinator = coordinator.join(course_a.select("corcod").distinct(), "corcod", "left_semi")
        rows = course_lookup(course_a, coordinator)
        if last is not None:
            rows = rows.where(F.col("refreshed_on") > F.lit(last))
        rows = rows.repartition(self.buckets, "curcod")  # one file for each bucket
        writer = rows.write.mode("append").format("parquet").bucketBy(self.buckets, "curcod").sortBy("curcod")
        writer.option("path", self.path).saveAsTable(self.table)

    def read(self) -> DataFrame:
        newest = Window.partitionBy("curcod").orderBy(F.desc("refreshed_on"))
        rows = self.spark.table(self.table).withColumn("_rank", F.row_number().over(newest))
        return rows.where("_rank = 1").select(*COLUMNS)


def run_course_lookup_store(spark: SparkSession, root: str) -> DataFrame:
    raw, path = RawSource(spark, root), work_dir(spark, "course_lookup_store")
    store = CourseLookupStore(spark, f"course_lookup_{path.rsplit('/', 1)[1]}", path)
    store.apply(raw.course_a, raw.coordinator)
    return store.read()


COURSE_LOOKUP_STORE_SQL = f"""
WITH days AS (SELECT DISTINCT batch_date AS d FROM course_a UNION SELECT DISTINCT batch_date FROM coordinator),
c AS (SELECT d, curcod, corcod FROM days JOIN (SELECT *, {time_sql('dt_atlz')} AS ct FROM course_a) v ON v.batch_date <= d
  QUALIFY row_number() OVER (PARTITION BY d, curcod ORDER BY ct DESC NULLS LAST, batch_date DESC, corcod DESC NULLS LAST) = 1),
r AS (SELECT d, corcod, cornomechefe FROM days JOIN (SELECT *, {time_sql('dt_atlz')} AS ct FROM coordinator) v ON v.batch_date <= d
  QUALIFY row_number() OVER (PARTITION BY d, corcod ORDER BY ct DESC NULLS LAST, batch_date DESC, cornomechefe NULLS LAST) = 1),
l AS (SELECT c.*, r.cornomechefe AS coordinator_name FROM c LEFT JOIN r USING (d, corcod)),
m AS (SELECT *, row_number() OVER w = 1 OR corcod IS DISTINCT FROM lag(corcod) OVER w
    OR coordinator_name IS DISTINCT FROM lag(coordinator_name) OVER w AS fresh
  FROM l WINDOW w AS (PARTITION BY curcod ORDER BY d))
SELECT curcod, last(corcod ORDER BY d) AS corcod, last(coordinator_name ORDER BY d) AS coordinator_name,
  max(d) FILTER (fresh) AS refreshed_on FROM m GROUP BY curcod
"""
