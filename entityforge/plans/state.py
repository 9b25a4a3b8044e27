"""Current state of the offering table and the views built on it.

The current state holds, per (espcampus, espcod), the latest row of all batches applied so
far (``plans.latest`` rules), deletes included as tombstones so a late, older row can never
resurrect a deleted key. Live rows are the state without tombstones.

Merging is "keep the latest of old state and new rows" per key: commutative, associative
and idempotent, so applying batches one day at a time, several days at once, or a day twice
gives the same state. ``CurrentStateStore`` persists each merge as a new committed version,
which also cuts the lineage; a restart continues after the last committed day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.functions import decimal_number, semesters
from entityforge.operators.codes import CodeMaps
from entityforge.operators.versions import keep_latest, latest_order, ordered_pieces
from entityforge.plans.common import as_date
from entityforge.plans.latest import (
    COORDINATOR_LATEST_SQL,
    COURSE_A_LATEST_SQL,
    OFFERING_COLUMNS,
    OFFERING_LATEST_SQL,
    OFFERING_KEY,
    OFFERING_TIES,
    coordinator_latest,
    course_a_latest,
    offering_versions,
)
from entityforge.plans.sqltext import dec_sql, label_sql, semesters_sql, time_sql, trim_sql
from entityforge.sources import storage
from entityforge.sources.raw import RawSource
from entityforge.sources.workspace import work_dir

LIVE_COLUMNS = (
    "espcod", "espcampus", "curcod", "espdesc", "espturno", "espmodalidade", "espduracao",
    "esptipo", "tp_oper", "dt_atlz", "batch_date", "change_time",
)


def merge_state(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """New state: the latest row per key among the old state and the new raw rows."""
    new = offering_versions(rows)
    both = new if state is None else state.unionByName(new)
    return keep_latest(both, OFFERING_KEY, latest_order(ties=OFFERING_TIES))


def live(state: DataFrame) -> DataFrame:
    """Live offerings: state rows whose latest operation is an insert or an update."""
    return state.where(F.col("tp_oper").isin("I", "U"))


def state_until(offering: DataFrame, until=None) -> DataFrame:
    """The state after applying every batch up to ``until`` (all batches when None)."""
    rows = offering if until is None else offering.where(F.col("batch_date") <= F.lit(as_date(until)))
    return merge_state(None, rows)


class CurrentStateStore:
    """Versioned current-state table under ``path``: one folder per applied batch day."""

    PREFIX = "through="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version(self, day: dt.date) -> str:
        return f"{self.path}/{self.PREFIX}{day.isoformat()}"

    def applied_through(self) -> dt.date | None:
        """Last batch day whose merged state was committed."""
        days = [
            dt.date.fromisoformat(n[len(self.PREFIX):])
            for n in storage.list_dirs(self.spark, self.path)
            if n.startswith(self.PREFIX)
        ]
        done = [d for d in sorted(days) if storage.committed(self.spark, self._version(d))]
        return done[-1] if done else None

    def read(self) -> DataFrame | None:
        last = self.applied_through()
        return None if last is None else self.spark.read.parquet(self._version(last))

    def apply(
        self, offering: DataFrame, days_per_step: int | None = None, until=None
    ) -> DataFrame:
        """Merge every landed batch after the last applied day, in ascending day order.

        ``days_per_step`` bounds how many batch days one committed step merges (all pending
        days when None); each step reads the previous committed version, never its lineage.
        ``until`` stops after that day, as a run cut short would.
        """
        last = self.applied_through()
        pending = offering if last is None else offering.where(F.col("batch_date") > F.lit(last))
        if until is not None:
            pending = pending.where(F.col("batch_date") <= F.lit(as_date(until)))
        days = sorted(
            r["batch_date"] for r in pending.select("batch_date").distinct().collect()
        )
        step = days_per_step or max(len(days), 1)
        for i in range(0, len(days), step):
            chunk = days[i : i + step]
            rows = offering.where(
                (F.col("batch_date") >= F.lit(chunk[0])) & (F.col("batch_date") <= F.lit(chunk[-1]))
            )
            merged = merge_state(self.read(), rows)
            merged.write.mode("overwrite").parquet(self._version(chunk[-1]))
        return self.read()


def offering_current_upsert(spark: SparkSession, offering: DataFrame, path: str) -> DataFrame:
    """Apply all pending batches to the state at ``path``; return the live rows."""
    state = CurrentStateStore(spark, path).apply(offering)
    return live(state).select(*LIVE_COLUMNS)


# ---------------------------------------------------------------------------------------
# History and differences.

TRACKED = ("espdesc", "espturno", "espmodalidade", "espduracao", "esptipo", "tp_oper")


def _reverse(spec: Sequence[str]) -> list:
    """The exact reverse of an order spec of ``"name [desc]"`` items with NULL last."""
    out = []
    for item in spec:
        name, _, direction = item.partition(" ")
        c = F.col(name)
        out.append(c.asc_nulls_first() if direction.strip() == "desc" else c.desc_nulls_first())
    return out


def scd2_history(offering: DataFrame) -> DataFrame:
    """Type-2 history per offering key: one row per change of the tracked attributes.

    Versions are cut into ordered pieces (``ordered_pieces``) so a key with a large share
    of the rows is processed by many tasks. Within a piece each version is compared with
    its predecessor; the first version of a piece takes the last one of the key's previous
    piece. A kept version's interval ends at the next kept version, found in its own piece
    or, failing that, as the first kept version of a later piece of the key.
    """
    v = offering_versions(offering).where(F.col("change_time").isNotNull())
    others = [c for c in v.columns if c != "batch_date"]
    v = v.groupBy(*others).agg(F.max("batch_date").alias("batch_date"))
    spec = ["change_time desc", "batch_date desc", *OFFERING_TIES] + [
        c for c in v.columns if c not in OFFERING_KEY
    ]
    asc = _reverse(spec)
    keys = list(OFFERING_KEY)
    pieces = ordered_pieces(v, keys, asc)
    w = Window.partitionBy("_piece", *keys).orderBy(*asc)
    local = pieces.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.struct(*[F.lag(c).over(w).alias(c) for c in TRACKED]).alias("_prev"),
    )
    # The last version of each piece, carried to the first version of the key's next piece.
    last = local.groupBy("_piece", *keys).agg(
        F.max_by(F.struct(*TRACKED), "_pos").alias("_last")
    )
    by_piece = Window.partitionBy(*keys).orderBy("_piece")
    carry = last.select("_piece", *keys, F.lag("_last").over(by_piece).alias("_carry"))
    local = local.join(carry, ["_piece", *keys])
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    has_prev = (F.col("_pos") > 1) | F.col("_carry").isNotNull()
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(prev[c])
    kept = local.withColumn("_kept", ~(has_prev & same))
    # End of each kept version's interval: the next kept version of the key.
    kept = kept.where("_kept").withColumn("_next_here", F.lead("change_time").over(w))
    firsts = kept.groupBy("_piece", *keys).agg(F.min_by("change_time", "_pos").alias("_first"))
    later = by_piece.rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("_piece", *keys, F.first("_first", ignorenulls=True).over(later).alias("_next_later"))
    out = kept.join(firsts, ["_piece", *keys])
    valid_to = F.coalesce("_next_here", "_next_later")
    return out.select(
        "espcod", "espcampus", *TRACKED[:-1], "tp_oper",
        F.col("change_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        (valid_to.isNull() & (F.col("tp_oper") != "D")).alias("is_current"),
    )


DIFF_COLUMNS = ("espdesc", "espturno", "espmodalidade", "espduracao", "esptipo", "curcod")


def change_diff(offering: DataFrame, day1, day2) -> DataFrame:
    """Keys added, removed or changed between the live states after two batch days."""
    a = live(state_until(offering, day1)).select(*OFFERING_KEY, *DIFF_COLUMNS)
    b = live(state_until(offering, day2)).select(*OFFERING_KEY, *DIFF_COLUMNS)
    a = a.select(*OFFERING_KEY, *[F.col(c).alias(f"a_{c}") for c in DIFF_COLUMNS], F.lit(True).alias("_a"))
    b = b.select(*OFFERING_KEY, *[F.col(c).alias(f"b_{c}") for c in DIFF_COLUMNS], F.lit(True).alias("_b"))
    j = a.join(b, list(OFFERING_KEY), "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in DIFF_COLUMNS])
    )
    kind = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    return (
        j.select(
            "espcod", "espcampus", kind.alias("change"),
            F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), changed)
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )


# ---------------------------------------------------------------------------------------
# Reports over live offerings.


def top_campuses(live_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` raw campuses with the most live offerings and their share of all."""
    per = live_rows.groupBy("espcampus").agg(F.count(F.lit(1)).alias("offerings"))
    # One row per campus; the total is a window over that small grouped result.
    per = per.withColumn("_total", F.sum("offerings").over(Window.partitionBy()))
    top = per.orderBy(F.col("offerings").desc(), F.col("espcampus").asc()).limit(n)
    w = Window.orderBy(F.col("offerings").desc(), F.col("espcampus").asc())
    return top.select(
        F.row_number().over(w).alias("place"),
        "espcampus",
        "offerings",
        (F.col("offerings") / F.col("_total")).alias("share"),
    )


def unmatched_offerings(live_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Live keys without an exact crosswalk entry; ``near_match`` after tidying the campus."""
    keys = live_rows.select("espcampus", "espcod")
    exact = crosswalk.select(
        F.col("cd_unidade").alias("espcampus"), F.col("cd_especialidade").alias("espcod")
    )
    missing = keys.join(exact, ["espcampus", "espcod"], "left_anti")
    tidy = F.upper(F.regexp_replace("cd_unidade", r"(?U)^\s+|\s+$", ""))
    near = (
        crosswalk.select(tidy.alias("espcampus"), F.col("cd_especialidade").alias("espcod"))
        .where(F.col("espcampus").isNotNull() & F.col("espcod").isNotNull())
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    return missing.join(near, ["espcampus", "espcod"], "left").select(
        "espcod", "espcampus", F.coalesce("_near", F.lit(False)).alias("near_match")
    )


def campus_offering_summary(live_rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """Live offerings and courses per campus, mode and shift label, with mean semesters."""
    maps = CodeMaps(code_map)
    df = live_rows.select("espcampus", "espturno", "espmodalidade", "curcod", "espduracao")
    df = maps.label(df, "espcampus", "campus", "campus_label")
    df = maps.label(df, "espmodalidade", "mode", "mode_label", null_entry=True)
    df = maps.label(df, "espturno", "shift", "shift_label", null_entry=True)
    return df.groupBy("campus_label", "mode_label", "shift_label").agg(
        F.count(F.lit(1)).alias("offerings"),
        F.count_distinct("curcod").alias("courses"),
        F.avg(semesters(decimal_number("espduracao"))).alias("avg_semesters"),
    )


def coordinator_workload(
    live_rows: DataFrame, course_a: DataFrame, coordinator: DataFrame
) -> DataFrame:
    """Live courses and offerings per current (not deleted) coordinator; zeros kept."""
    coords = coordinator_latest(coordinator).where(F.col("tp_oper") != "D")
    courses = course_a_latest(course_a)
    per_course = (
        courses.where(F.col("tp_oper") != "D")
        .where(F.col("corcod").isNotNull())
        .groupBy("corcod")
        .agg(F.count_distinct("curcod").alias("courses"))
    )
    offers = (
        live_rows.select("curcod")
        .join(courses.select("curcod", "corcod"), "curcod")
        .groupBy("corcod")
        .agg(F.count(F.lit(1)).alias("offerings"))
    )
    return (
        coords.select("corcod", F.col("cornomechefe").alias("coordinator_name"))
        .join(per_course, "corcod", "left")
        .join(offers, "corcod", "left")
        .select(
            "corcod", "coordinator_name",
            F.coalesce("courses", F.lit(0)).cast("bigint").alias("courses"),
            F.coalesce("offerings", F.lit(0)).cast("bigint").alias("offerings"),
        )
    )


def stratified_sample(live_rows: DataFrame, seed: str, share: float = 0.01) -> DataFrame:
    """A repeatable per-campus sample of live offerings with inverse-share weights.

    A row is chosen when the first 8 hex digits of md5(seed-campus-code) fall below
    ``share`` of their range, so the choice needs no random state and no shuffle. Weights
    come from per-campus counts (one small aggregate), joined back.
    """
    h = F.md5(F.concat_ws("-", F.lit(str(seed)), F.col("espcampus"), F.col("espcod").cast("string")))
    cut = share * 16**8
    marked = live_rows.select(
        "espcod", "espcampus",
        (F.conv(F.substring(h, 1, 8), 16, 10).cast("double") < F.lit(cut)).alias("_chosen"),
    )
    per_campus = marked.groupBy("espcampus").agg(
        F.count(F.lit(1)).alias("_live"), F.count_if("_chosen").alias("_picked")
    )
    return (
        marked.where("_chosen")
        .join(per_campus, "espcampus")
        .select("espcod", "espcampus", (F.col("_live") / F.col("_picked")).alias("sample_weight"))
    )


# ---------------------------------------------------------------------------------------
# Runs over a folder of raw tables.

CHANGE_DIFF_DAYS = (dt.date(2024, 3, 31), dt.date(2024, 6, 30))
SAMPLE_SEED = "42"


def live_offerings(spark: SparkSession, root: str) -> DataFrame:
    """Live offerings of all landed batches, for a report; nothing is stored."""
    return live(state_until(RawSource(spark, root).offering)).select(*LIVE_COLUMNS)


def run_offering_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    return offering_current_upsert(spark, RawSource(spark, root).offering, work_dir(spark, "offering_state"))


def run_entity_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return scd2_history(RawSource(spark, root).offering)


def run_entity_change_diff(spark: SparkSession, root: str) -> DataFrame:
    return change_diff(RawSource(spark, root).offering, *CHANGE_DIFF_DAYS)


def run_top_campuses(spark: SparkSession, root: str) -> DataFrame:
    return top_campuses(live_offerings(spark, root))


def run_crosswalk_unmatched_offerings(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_offerings(live_offerings(spark, root), RawSource(spark, root).crosswalk)


def run_campus_offering_summary(spark: SparkSession, root: str) -> DataFrame:
    return campus_offering_summary(live_offerings(spark, root), RawSource(spark, root).code_map)


def run_coordinator_workload(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return coordinator_workload(live_offerings(spark, root), raw.course_a, raw.coordinator)


def run_offering_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(live_offerings(spark, root), SAMPLE_SEED)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect).


def _live_sql(until: dt.date | None = None) -> str:
    src = "offering" if until is None else f"(SELECT * FROM offering WHERE batch_date <= DATE '{until}')"
    latest = OFFERING_LATEST_SQL.replace("FROM offering)", f"FROM {src})", 1)
    return f"SELECT {', '.join(LIVE_COLUMNS)} FROM ({latest}) WHERE tp_oper IN ('I', 'U')"


OFFERING_CURRENT_UPSERT_SQL = _live_sql()

_SCD2_ORDER = ", ".join(
    ["change_time ASC NULLS FIRST", "batch_date ASC NULLS FIRST", "espturno DESC NULLS FIRST",
     "espdesc DESC NULLS FIRST", "dt_atlz DESC NULLS FIRST"]
    + [f"{c} DESC NULLS FIRST" for c in OFFERING_COLUMNS if c not in OFFERING_KEY + ("batch_date",)]
    + ["change_time DESC NULLS FIRST", "batch_date DESC NULLS FIRST"]
)

ENTITY_SCD2_HISTORY_SQL = f"""
WITH v AS (
  SELECT {', '.join(c for c in OFFERING_COLUMNS if c != 'batch_date')}, change_time,
    max(batch_date) AS batch_date
  FROM (SELECT *, {time_sql('dt_atlz')} AS change_time FROM offering)
  WHERE change_time IS NOT NULL
  GROUP BY ALL
), m AS (
  SELECT *, {' AND '.join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in TRACKED)} AS same
  FROM v WINDOW w AS (PARTITION BY espcampus, espcod ORDER BY {_SCD2_ORDER})
), k AS (SELECT * FROM m WHERE NOT coalesce(same, false))
SELECT espcod, espcampus, {', '.join(TRACKED)},
  change_time AS valid_from, lead(change_time) OVER w AS valid_to,
  (lead(1) OVER w IS NULL AND tp_oper <> 'D') AS is_current
FROM k WINDOW w AS (PARTITION BY espcampus, espcod ORDER BY {_SCD2_ORDER})
"""


def _diff_sql(day1: dt.date, day2: dt.date) -> str:
    diff = ", ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in DIFF_COLUMNS
    )
    return f"""
SELECT coalesce(a.espcod, b.espcod) AS espcod, coalesce(a.espcampus, b.espcampus) AS espcampus,
  CASE WHEN a.espcod IS NULL THEN 'added' WHEN b.espcod IS NULL THEN 'removed' ELSE 'changed' END
    AS change,
  CASE WHEN a.espcod IS NULL OR b.espcod IS NULL THEN []::VARCHAR[]
       ELSE list_filter([{diff}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({_live_sql(day1)}) a FULL OUTER JOIN ({_live_sql(day2)}) b
  ON a.espcampus = b.espcampus AND a.espcod = b.espcod
WHERE a.espcod IS NULL OR b.espcod IS NULL
   OR len(list_filter([{diff}], lambda x: x IS NOT NULL)) > 0
"""


ENTITY_CHANGE_DIFF_SQL = _diff_sql(*CHANGE_DIFF_DAYS)

TOP_CAMPUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY offerings DESC, espcampus) AS INTEGER) AS place,
  espcampus, offerings, offerings / total AS share
FROM (SELECT espcampus, count(*) AS offerings, sum(count(*)) OVER () AS total
      FROM ({OFFERING_CURRENT_UPSERT_SQL}) GROUP BY espcampus)
ORDER BY offerings DESC, espcampus LIMIT 10
"""

CROSSWALK_UNMATCHED_OFFERINGS_SQL = f"""
SELECT l.espcod, l.espcampus,
  EXISTS (SELECT 1 FROM crosswalk x
          WHERE upper({trim_sql('x.cd_unidade')}) = l.espcampus AND x.cd_especialidade = l.espcod)
    AS near_match
FROM ({OFFERING_CURRENT_UPSERT_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM crosswalk x
                  WHERE x.cd_unidade = l.espcampus AND x.cd_especialidade = l.espcod)
"""

CAMPUS_OFFERING_SUMMARY_SQL = f"""
SELECT campus_label, mode_label, shift_label, count(*) AS offerings,
  count(DISTINCT curcod) AS courses, avg(sem) AS avg_semesters
FROM (SELECT l.curcod,
        {label_sql('campus', 'l.espcampus')} AS campus_label,
        {label_sql('mode', 'l.espmodalidade', True)} AS mode_label,
        {label_sql('shift', 'l.espturno', True)} AS shift_label,
        {semesters_sql(dec_sql('l.espduracao'))} AS sem
      FROM ({OFFERING_CURRENT_UPSERT_SQL}) l)
GROUP BY ALL
"""

COORDINATOR_WORKLOAD_SQL = f"""
WITH c AS ({COURSE_A_LATEST_SQL}), r AS ({COORDINATOR_LATEST_SQL})
SELECT r.corcod, r.cornomechefe AS coordinator_name,
  (SELECT count(DISTINCT c.curcod) FROM c WHERE c.corcod = r.corcod AND c.tp_oper <> 'D') AS courses,
  (SELECT count(*) FROM ({OFFERING_CURRENT_UPSERT_SQL}) l JOIN c ON l.curcod = c.curcod
    WHERE c.corcod = r.corcod) AS offerings
FROM r WHERE r.tp_oper <> 'D'
"""

OFFERING_STRATIFIED_SAMPLE_SQL = f"""
WITH m AS (
  SELECT espcod, espcampus,
    CAST(('0x' || substr(md5('{SAMPLE_SEED}' || '-' || espcampus || '-' || CAST(espcod AS VARCHAR)), 1, 8))
         AS UBIGINT) < 0.01 * 4294967296 AS chosen
  FROM ({OFFERING_CURRENT_UPSERT_SQL}))
SELECT espcod, espcampus,
  (SELECT count(*) FROM m m2 WHERE m2.espcampus = m.espcampus)
  / (SELECT count(*) FROM m m2 WHERE m2.espcampus = m.espcampus AND m2.chosen) AS sample_weight
FROM m WHERE chosen
"""
