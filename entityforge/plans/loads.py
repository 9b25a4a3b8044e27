"""Entity loads: the jobs that write the partitioned entity target.

Every load writes through ``sources.sinks`` and returns what it wrote by reading the
target's files back, so the returned rows are the stored rows and nothing is recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from entityforge.operators.conform import BUSINESS_COLUMNS, as_utc, stamp_load
from entityforge.operators.quality import validation_report
from entityforge.plans.common import (
    DEFAULT_BATCH,
    DEFAULT_LOAD_TS,
    DEFAULT_RUN_ID,
    SOURCE_A_ID,
    SOURCE_B_ID,
    as_date,
)
from entityforge.plans.latest import COORDINATOR_LATEST_SQL, COURSE_A_LATEST_SQL
from entityforge.plans.source_a import (
    FULL,
    INCREMENTAL,
    full_entity_load,
    incremental_entity,
    source_a_entity_sql,
)
from entityforge.plans.source_b import latest_offer_entity, latest_offer_entity_sql
from entityforge.plans.sqltext import ts_literal
from entityforge.sources.raw import RawSource, read_batch
from entityforge.sources.sinks import RUN_PARTITIONS, clear_run_part, read_entity, run_filter, write_entity
from entityforge.sources.workspace import work_dir


def load_full(
    raw: RawSource,
    target: str,
    run_id: int = DEFAULT_RUN_ID,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Build the entity from all of source A and write it; fails if ``target`` exists."""
    df = full_entity_load(
        raw.offering, raw.crosswalk, raw.course_a, raw.coordinator, raw.code_map, run_id, load_ts
    )
    write_entity(df, target, mode="error")
    return read_entity(raw.spark, target)


def incremental_rows(raw: RawSource, batch_day, lookups_until=None) -> DataFrame:
    """The incremental build (21 columns) of one offering batch.

    ``lookups_until`` cuts crosswalk, course and coordinator to rows landed on or before
    that day, as a backfill of that day would have seen them.
    """
    crosswalk, course_a, coordinator = raw.crosswalk, raw.course_a, raw.coordinator
    if lookups_until is not None:
        until = F.lit(as_date(lookups_until))
        crosswalk = crosswalk.where(F.col("batch_date") <= until)
        course_a = course_a.where(F.col("batch_date") <= until)
        coordinator = coordinator.where(F.col("batch_date") <= until)
    return incremental_entity(
        read_batch(raw.offering, as_date(batch_day)), crosswalk, course_a, coordinator, raw.code_map
    )


def save_run(
    df: DataFrame, target: str, source_id: int | None, run_id: int, load_ts: dt.datetime
) -> DataFrame:
    """Replace one run's partitions in a shared target and return that run as stored.

    Rerunning with the same parameters swaps the same partitions, so a failed or repeated
    run leaves each row exactly once and never touches other runs or days.
    """
    day, seen = as_utc(load_ts).date(), Observation()
    source = F.col("ID_SISTEMA_ORIGEM")
    rows = stamp_load(df, run_id, load_ts)
    counted = rows.observe(seen, F.count(source).alias("named"), F.count_if(source.isNull()).alias("unnamed"))
    write_entity(counted, target, "replace_partitions", RUN_PARTITIONS)
    for part, count in ((source_id, seen.get["named"]), (None, seen.get["unnamed"])):
        if not count:
            clear_run_part(rows, target, part, day, run_id)
    return read_entity(df.sparkSession, target).where(run_filter(source_id, day, run_id))


def load_incremental(
    raw: RawSource,
    target: str,
    run_id: int,
    load_ts: dt.datetime,
    batch_day=DEFAULT_BATCH,
    job: str = "entity_incremental_load",
    report_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build one batch, save it into the shared target, then validate.

    ``run_id`` and the day of ``load_ts`` name the run: a load that repeats both replaces it.

    Returns the run's stored rows and the validation report. The report is computed after
    the save, over the stored rows, the batch and the crosswalk; with ``report_path`` it is
    also written there.
    """
    rows = incremental_rows(raw, batch_day)
    stored = save_run(rows, target, SOURCE_A_ID, run_id, load_ts)
    report = validation_report(
        [
            ("offering", read_batch(raw.offering, as_date(batch_day)), ["espcampus", "espcod"]),
            ("crosswalk", raw.crosswalk, ["cd_unidade", "cd_especialidade"]),
            ("entity", stored, ["ID_CURSO", "ID_UNIDADE"]),
        ],
        job,
    )
    if report_path:
        report.write.mode("errorifexists").parquet(report_path)
        report = raw.spark.read.parquet(report_path)
    return stored, report


def load_latest_offer(
    raw: RawSource,
    target: str,
    run_id: int,
    load_ts: dt.datetime,
    source_id: int = SOURCE_B_ID,
) -> DataFrame:
    """Build source B's latest offers and save them into the shared target."""
    rows = latest_offer_entity(
        raw.course_b, raw.course_type, raw.course_module, raw.module_history, raw.offer_type,
        raw.code_map, source_id,
    )
    return save_run(rows, target, source_id, run_id, load_ts)


# ---------------------------------------------------------------------------------------
# Runs over a folder of raw tables, writing under the session's checkpoint folder.


def run_entity_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Full source A build written to a new partitioned target; returns the stored rows."""
    return load_full(RawSource(spark, root), work_dir(spark, "entity_full_load"))


def run_entity_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of the initial batch; returns its 21 business columns as stored."""
    base = work_dir(spark, "entity_incremental_load")
    stored, _ = load_incremental(
        RawSource(spark, root), f"{base}/target", DEFAULT_RUN_ID, DEFAULT_LOAD_TS, report_path=f"{base}/validation"
    )
    return stored.select(*BUSINESS_COLUMNS)


def run_entity_latest_offer(spark: SparkSession, root: str) -> DataFrame:
    """Source B's latest offers saved under source id 9; returns the 21 stored columns."""
    stored = load_latest_offer(RawSource(spark, root), work_dir(spark, "entity_latest_offer"), DEFAULT_RUN_ID, DEFAULT_LOAD_TS)
    return stored.select(*BUSINESS_COLUMNS)


# Run ids of the two sources' runs in the shared-target load.
SHARED_RUN_A = 1
SHARED_RUN_B = 2


def run_entity_shared_target_load(spark: SparkSession, root: str) -> DataFrame:
    """Both sources' runs appended into one target; returns the whole target read back."""
    raw = RawSource(spark, root)
    target = work_dir(spark, "entity_shared_target_load")
    load_incremental(raw, target, SHARED_RUN_A, DEFAULT_LOAD_TS)
    load_latest_offer(raw, target, SHARED_RUN_B, DEFAULT_LOAD_TS)
    return read_entity(spark, target)


def run_entity_batch_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The incremental load run twice with one set of parameters, as a retry would.

    The second run replaces the first one's partitions; the returned rows are the run as
    stored, each exactly once.
    """
    raw = RawSource(spark, root)
    target = work_dir(spark, "entity_batch_rerun")
    rows = incremental_rows(raw, DEFAULT_BATCH)
    save_run(rows, target, SOURCE_A_ID, DEFAULT_RUN_ID, DEFAULT_LOAD_TS)
    return save_run(rows, target, SOURCE_A_ID, DEFAULT_RUN_ID, DEFAULT_LOAD_TS)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect) of the loads' results.

def _audit_sql(run_id: int, load_ts: dt.datetime) -> str:
    ts = as_utc(load_ts)
    return (
        f"CAST({run_id} AS BIGINT) AS ID_EXECUCAO, {ts_literal(ts)} AS DT_ATLZ, "
        f"{ts.year} AS year, {ts.month} AS month, {ts.day} AS day"
    )


def _batch_sql(day) -> str:
    return f"(SELECT * FROM offering WHERE batch_date = DATE '{as_date(day).isoformat()}')"


ENTITY_FULL_LOAD_SQL = (
    "SELECT *, "
    + _audit_sql(DEFAULT_RUN_ID, DEFAULT_LOAD_TS)
    + " FROM ("
    + source_a_entity_sql("offering", "crosswalk", "course_a", "coordinator", FULL)
    + ")"
)

ENTITY_INCREMENTAL_LOAD_SQL = source_a_entity_sql(
    _batch_sql(DEFAULT_BATCH),
    "crosswalk",
    f"({COURSE_A_LATEST_SQL})",
    f"({COORDINATOR_LATEST_SQL})",
    INCREMENTAL,
)

ENTITY_LATEST_OFFER_SQL = latest_offer_entity_sql(SOURCE_B_ID)

ENTITY_SHARED_TARGET_LOAD_SQL = (
    f"SELECT *, {_audit_sql(SHARED_RUN_A, DEFAULT_LOAD_TS)} FROM ({ENTITY_INCREMENTAL_LOAD_SQL}) "
    f"UNION ALL SELECT *, {_audit_sql(SHARED_RUN_B, DEFAULT_LOAD_TS)} FROM ({ENTITY_LATEST_OFFER_SQL})"
)

ENTITY_BATCH_RERUN_SQL = (
    f"SELECT *, {_audit_sql(DEFAULT_RUN_ID, DEFAULT_LOAD_TS)} FROM ({ENTITY_INCREMENTAL_LOAD_SQL})"
)


# The validator's job name for the incremental source A load.
VALIDATION_JOB = "entity_incremental_load"


def run_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The incremental load's validation report for the initial batch, as written."""
    base = work_dir(spark, "validation_report")
    _, report = load_incremental(
        RawSource(spark, root), f"{base}/target", DEFAULT_RUN_ID, DEFAULT_LOAD_TS, job=VALIDATION_JOB, report_path=f"{base}/report"
    )
    return report


def _key_report_sql(name: str, source: str, keys: list[str]) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{VALIDATION_JOB}' AS job, '{name}' AS table_name, count(*) AS rows,
  count(*) FILTER (NOT ({complete})) AS null_key_rows,
  count(DISTINCT ({', '.join(keys)})) FILTER ({complete}) AS distinct_keys,
  count(*) - count(*) FILTER (NOT ({complete}))
    - count(DISTINCT ({', '.join(keys)})) FILTER ({complete}) AS surplus_rows
FROM {source}"""


VALIDATION_REPORT_SQL = " UNION ALL ".join(
    [
        _key_report_sql("offering", _batch_sql(DEFAULT_BATCH), ["espcampus", "espcod"]),
        _key_report_sql("crosswalk", "crosswalk", ["cd_unidade", "cd_especialidade"]),
        _key_report_sql("entity", f"({ENTITY_INCREMENTAL_LOAD_SQL})", ["ID_CURSO", "ID_UNIDADE"]),
    ]
)
