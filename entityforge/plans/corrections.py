"""Corrections of rows that the entity target already holds: stale lookups, erased names, withdrawn batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import is_blank
from entityforge.operators.codes import CodeMaps
from entityforge.operators.conform import BUSINESS_COLUMNS, ENTITY_SCHEMA
from entityforge.plans.common import DEFAULT_LOAD_TS, SOURCE_A_ID, as_date
from entityforge.plans.history import ENTITY_ALL_BATCHES_REPLAY_SQL, replay_rows
from entityforge.plans.latest import (
    COORDINATOR_LATEST_SQL,
    COURSE_A_LATEST_SQL,
    OFFERING_KEY,
    OFFERING_LATEST_SQL,
    coordinator_latest,
    course_a_latest,
)
from entityforge.plans.loads import save_run
from entityforge.plans.source_a import (
    INCREMENTAL,
    conform_offerings,
    course_coordinators,
    enrich_offerings,
    source_a_entity_sql,
)
from entityforge.plans.sqltext import blank_sql
from entityforge.plans.state import live, state_until
from entityforge.sources.raw import SOURCE_A, RawSource
from entityforge.sources.sinks import RUN_PARTITIONS
from entityforge.sources.versioned import VersionedTarget, gathered, partition_name
from entityforge.sources.workspace import stored, work_dir

# ---------------------------------------------------------------------------------------
# Entity rows that a change of a lookup made stale.


def _touched(current: DataFrame, crosswalk: DataFrame, course_a: DataFrame, coordinator: DataFrame, changed) -> DataFrame:
    """Rows of ``current`` whose crosswalk entry, course or coordinator has rows that are ``changed``."""
    coordinators = coordinator.where(changed).select("corcod").distinct()
    courses = course_a.where(changed).select("curcod").union(course_a.join(coordinators, "corcod", "left_semi").select("curcod"))
    keys = crosswalk.where(changed).select(F.col("cd_unidade").alias("espcampus"), F.col("cd_especialidade").alias("espcod"))
    marked = current.join(courses.distinct().withColumn("_course", F.lit(True)), "curcod", "left")
    marked = marked.join(keys.distinct().withColumn("_entry", F.lit(True)), list(OFFERING_KEY), "left")
    return marked.where(F.coalesce("_course", "_entry")).select(current.columns)


def stale_rows(raw: RawSource, day: dt.date, work: str) -> DataFrame:
    """Entity rows, as of ``day``, of offerings whose rows changed through lookups landed on that day.

    Only live offerings that did not land on the day themselves count, as its load covers the
    others. Of these, only those that refer to a changed lookup are built, with the lookups of
    the day and of the day before; they are stale if the two differ as multisets. Returns all rows of
    stale offerings with their ``espcampus``.
    """
    current = live(state_until(raw.offering, day)).where(F.col("batch_date") < F.lit(day))
    touched = stored(_touched(current, raw.crosswalk, raw.course_a, raw.coordinator, F.col("batch_date") == F.lit(day)), work)

    def build(until: dt.date) -> DataFrame:
        crosswalk, course_a, coordinator = (
            df.where(F.col("batch_date") <= F.lit(until)) for df in (raw.crosswalk, raw.course_a, raw.coordinator)
        )
        courses = course_coordinators(course_a_latest(course_a), coordinator_latest(coordinator))
        return conform_offerings(enrich_offerings(touched, crosswalk, courses), CodeMaps(raw.code_map), INCREMENTAL, OFFERING_KEY)

    now, before = build(day), build(day - dt.timedelta(days=1))
    both = now.withColumn("_n", F.lit(1)).union(before.withColumn("_n", F.lit(-1)))
    differ = both.groupBy(*OFFERING_KEY, *BUSINESS_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return now.join(differ.select(*OFFERING_KEY).distinct(), list(OFFERING_KEY), "left_semi").select("espcampus", *BUSINESS_COLUMNS)


def refresh_lookups(raw: RawSource, target: str, work: str, run_id: int, load_ts: dt.datetime, day=None) -> DataFrame:
    """Save the stale rows of ``day`` (the last landed one by default) as a run of their own; return them."""
    day = as_date(day) if day else raw.offering.agg(F.max("batch_date")).first()[0]
    stale = stored(stale_rows(raw, day, f"{work}/touched"), f"{work}/stale")
    save_run(stale.drop("espcampus"), target, SOURCE_A_ID, run_id, load_ts)
    return stale


#: Run id of refreshes, apart from those of the daily loads.
REFRESH_RUN = 3


def run_entity_lookup_refresh(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "entity_lookup_refresh")
    return refresh_lookups(RawSource(spark, root), f"{work}/target", work, REFRESH_RUN, DEFAULT_LOAD_TS)


# ---------------------------------------------------------------------------------------
# Names that must not be kept.


def deleted_names(coordinator: DataFrame) -> DataFrame:
    """Every name that a coordinator who is deleted by now ever had."""
    gone = coordinator_latest(coordinator).where("tp_oper = 'D'").select("corcod")
    names = coordinator.join(gone, "corcod", "left_semi").select(F.col("cornomechefe").alias("name"))
    return names.where(F.col("name").isNotNull() & ~is_blank("name")).distinct()


def erase_names(target: VersionedTarget, names: DataFrame) -> DataFrame:
    """Blank the coordinator's name wherever it is one of ``names``; return the whole target.

    Only partitions that hold such a name are rewritten. Readers see all of them change at once,
    and the files that held the names are then overwritten. The names go to the target's rows, which
    stay where they are, as the names of people who left are few beside them.
    """
    names = F.broadcast(names)
    held = target.read().join(names, F.col("DS_COORDENADOR_CURSO") == F.col("name"), "left_semi")
    parts = [partition_name(r) for r in held.select(*RUN_PARTITIONS).distinct().collect()]
    if parts:
        rows = target.read(parts).join(names, F.col("DS_COORDENADOR_CURSO") == F.col("name"), "left")
        kept = F.when(F.col("name").isNull(), F.col("DS_COORDENADOR_CURSO"))
        target.replace(rows.withColumn("DS_COORDENADOR_CURSO", kept).select(*ENTITY_SCHEMA.names))
    target.purge()
    return target.read()


def _replayed(raw: RawSource, path: str) -> VersionedTarget:
    """A new target that holds the load of every batch day."""
    target = VersionedTarget(raw.spark, path)
    target.replace(gathered(replay_rows(raw)))
    return target


def run_coordinator_name_erasure(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return erase_names(_replayed(raw, work_dir(spark, "coordinator_name_erasure")), deleted_names(raw.coordinator))


# ---------------------------------------------------------------------------------------
# Batches that should never have been delivered.


class Remaining(RawSource):
    """The raw tables without what source A delivered from one day to another."""

    def __init__(self, raw: RawSource, first: dt.date, last: dt.date):
        super().__init__(raw.spark, raw.root)
        self.faulty = F.col("batch_date").between(F.lit(first), F.lit(last))

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return df.where(~self.faulty) if name in SOURCE_A else df


def _content(rows: DataFrame) -> dict[str, tuple]:
    """Number and order-free digests of each partition's rows."""
    columns = [c for c in ENTITY_SCHEMA.names if c not in RUN_PARTITIONS]
    whole = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    digests = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64(whole), F.xxhash64(F.lit(1), whole))]
    found = rows.groupBy(*RUN_PARTITIONS).agg(F.count("*"), *digests).collect()
    return {partition_name(r[: len(RUN_PARTITIONS)]): tuple(r[len(RUN_PARTITIONS) :]) for r in found}


def withdraw_batches(target: VersionedTarget, raw: RawSource, first, last) -> DataFrame:
    """Take all that landed from ``first`` to ``last`` out of a target of daily loads; return the target.

    The runs of these days go. Later runs are rebuilt without the faulty lookup rows if one of
    their offerings refers to one, and rewritten if that alters a row. It all takes effect at once.
    """
    first, last = as_date(first), as_date(last)
    left = Remaining(raw, first, last)
    later = raw.offering.where(F.col("batch_date") > F.lit(last))
    touched = _touched(later, raw.crosswalk, raw.course_a, raw.coordinator, left.faulty)
    days = [r[0] for r in touched.select("batch_date").distinct().collect()]
    held = target.partitions()
    runs = {int(part.rsplit("=", 1)[1]): part for part in held}
    dropped = [part for run, part in runs.items() if int(first.strftime("%Y%m%d")) <= run <= int(last.strftime("%Y%m%d"))]
    suspects = [runs[int(day.strftime("%Y%m%d"))] for day in days if int(day.strftime("%Y%m%d")) in runs]
    rebuilt = replay_rows(left, days=days)
    old, new = _content(target.read(suspects)), _content(rebuilt)
    altered = [day for day in days if old.get(part := runs.get(int(day.strftime("%Y%m%d")))) != new.get(part)]
    if dropped or altered:
        target.replace(gathered(replay_rows(left, days=altered)), dropped)
    return target.read()


FAULTY_DAYS = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def run_entity_batch_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return withdraw_batches(_replayed(raw, work_dir(spark, "entity_batch_withdrawal")), raw, *FAULTY_DAYS)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect).


def _until(sql: str, table: str, day: str) -> str:
    return sql.replace(f"FROM {table})", f"FROM (SELECT * FROM {table} WHERE batch_date <= {day}))", 1)


_LAST_DAY = "(SELECT max(batch_date) FROM offering)"


def _build_sql(offers: str, day: str) -> str:
    return source_a_entity_sql(
        offers, f"(SELECT * FROM crosswalk WHERE batch_date <= {day})", f"({_until(COURSE_A_LATEST_SQL, 'course_a', day)})",
        f"({_until(COORDINATOR_LATEST_SQL, 'coordinator', day)})", INCREMENTAL, extra=", o.espcampus AS espcampus, o.espcod AS espcod",
    )


ENTITY_LOOKUP_REFRESH_SQL = f"""
WITH offers AS (SELECT * FROM ({OFFERING_LATEST_SQL}) WHERE tp_oper IN ('I', 'U') AND batch_date < {_LAST_DAY}),
now AS ({_build_sql('offers', _LAST_DAY)}), before AS ({_build_sql('offers', f'({_LAST_DAY} - INTERVAL 1 DAY)')}),
stale AS (SELECT espcampus, espcod FROM (SELECT * FROM now EXCEPT ALL SELECT * FROM before)
  UNION SELECT espcampus, espcod FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM now))
SELECT espcampus, {', '.join(BUSINESS_COLUMNS)} FROM now SEMI JOIN stale USING (espcampus, espcod)
"""

COORDINATOR_NAME_ERASURE_SQL = f"""
WITH gone AS (SELECT corcod FROM ({COORDINATOR_LATEST_SQL}) WHERE tp_oper = 'D'),
names AS (SELECT DISTINCT cornomechefe AS name FROM coordinator SEMI JOIN gone USING (corcod) WHERE NOT {blank_sql('cornomechefe')})
SELECT * REPLACE (CASE WHEN DS_COORDENADOR_CURSO NOT IN (SELECT name FROM names) THEN DS_COORDENADOR_CURSO END AS DS_COORDENADOR_CURSO)
FROM ({ENTITY_ALL_BATCHES_REPLAY_SQL})
"""


def _without_sql(sql: str) -> str:
    """``sql`` over source A's tables without the faulty days."""
    first, last = FAULTY_DAYS
    cut = [f"_{t} AS (SELECT * FROM {t} WHERE batch_date NOT BETWEEN DATE '{first}' AND DATE '{last}')" for t in SOURCE_A]
    for t in SOURCE_A:
        for before in ("FROM", "JOIN"):
            for after in (" ", ")"):
                sql = sql.replace(f"{before} {t}{after}", f"{before} _{t}{after}")
    return f"WITH {', '.join(cut)} SELECT * FROM ({sql})"


ENTITY_BATCH_WITHDRAWAL_SQL = _without_sql(ENTITY_ALL_BATCHES_REPLAY_SQL)
