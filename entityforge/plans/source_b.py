"""Source B: the course entity, one row per course and offer type.

The unreduced join (course x type x module x history x offer type) multiplies every course
version by all its modules and their history rows before one row per (course, offer type)
is kept; a course with many modules makes that join explode and lands on one task.

The build therefore reduces first. Module and history contribute only their change times,
so they are rolled up to the newest module and history time per (course, offer type) with
partial aggregation before any course row is joined. The result is the same as ranking the
unreduced join: the newest change time over a group's pairs is the greatest of the two
rolled-up maxima, which is the row the ranking keeps. The course table itself is not
reduced before its join to course type: when the newest version has no matching type, an
older version must win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.functions import change_time, surrogate_key
from entityforge.operators.codes import CodeMaps
from entityforge.operators.conform import BUSINESS_SCHEMA, conform
from entityforge.operators.versions import keep_latest
from entityforge.plans.common import NO_CAMPUS_KEY, SOURCE_B_ID
from entityforge.plans.sqltext import label_sql, md5_sql, time_sql
from entityforge.sources.raw import RawSource


def _courses(course_b: DataFrame) -> DataFrame:
    return course_b.select(
        "ecur_cd", "ecur_nm", "ecur_tp_turno", "tpcs_cd", "tp_oper",
        change_time("dt_atlz").alias("course_time"),
    )


def _types(course_type: DataFrame) -> DataFrame:
    return course_type.select("tpcs_cd", "tpcs_ds", change_time("dt_atlz").alias("type_time"))


def _offers(offer_type: DataFrame) -> DataFrame:
    return offer_type.select("tpof_cd", "tpof_ds", change_time("dt_atlz").alias("offer_time"))


def _module_pairs(course_module: DataFrame, module_history: DataFrame) -> DataFrame:
    m = course_module.select("ecur_cd", "modu_cd", change_time("dt_atlz").alias("module_time"))
    h = module_history.select("modu_cd", "tpof_cd", change_time("dt_atlz").alias("history_time"))
    return m.join(h, "modu_cd")


def source_b_join(
    course_b: DataFrame,
    course_type: DataFrame,
    course_module: DataFrame,
    module_history: DataFrame,
    offer_type: DataFrame,
) -> DataFrame:
    """Every combination of the five tables' rows, with each table's time and ``dt_oper``."""
    rows = (
        _courses(course_b)
        .join(_types(course_type), "tpcs_cd")
        .join(_module_pairs(course_module, module_history), "ecur_cd")
        .join(_offers(offer_type), "tpof_cd")
    )
    return rows.select(
        "ecur_cd", "tpcs_cd", "modu_cd", "tpof_cd", "ecur_nm", "ecur_tp_turno", "tp_oper",
        "tpcs_ds", "tpof_ds", "course_time", "type_time", "module_time", "history_time",
        "offer_time",
        F.greatest("course_time", "type_time", "module_time", "history_time", "offer_time").alias(
            "dt_oper"
        ),
    )


def module_offer_rollup(course_module: DataFrame, module_history: DataFrame) -> DataFrame:
    """Per (course, offer type): newest module and history times, modules and pairs.

    Both sides are reduced to one row for each pair of keys before they meet, so a module with
    many versions doesn't multiply the rows of its history.
    """
    modules = course_module.groupBy("ecur_cd", "modu_cd").agg(
        F.max(change_time("dt_atlz")).alias("module_time"), F.count(F.lit(1)).alias("versions")
    )
    histories = module_history.groupBy("modu_cd", "tpof_cd").agg(
        F.max(change_time("dt_atlz")).alias("history_time"), F.count(F.lit(1)).alias("changes")
    )
    return (
        modules.join(histories, "modu_cd")
        .groupBy("ecur_cd", "tpof_cd")
        .agg(
            F.max("module_time").alias("module_time"),
            F.max("history_time").alias("history_time"),
            F.count(F.lit(1)).alias("modules"),
            F.sum(F.col("versions") * F.col("changes")).alias("pairs"),
        )
        .withColumn("newest", F.greatest("module_time", "history_time"))
        .select("ecur_cd", "tpof_cd", "module_time", "history_time", "newest", "modules", "pairs")
    )


def _module_times(course_module: DataFrame, module_history: DataFrame) -> DataFrame:
    """Newest module-or-history time per (course, offer type)."""
    return module_offer_rollup(course_module, module_history).select("ecur_cd", "tpof_cd", F.col("newest").alias("pair_time"))


# Ranking of the candidate rows of one (course, offer type): the newest course version,
# then the newest overall change, offer type and course type, then the smallest texts.
OFFER_ORDER = (
    "course_time desc",
    "DT_OPER desc",
    "offer_time desc",
    "type_time desc",
    "tpof_ds",
    "tpcs_ds",
    "ecur_nm",
    "ecur_tp_turno",
    "tp_oper",
)


def latest_offers(
    course_b: DataFrame,
    course_type: DataFrame,
    course_module: DataFrame,
    module_history: DataFrame,
    offer_type: DataFrame,
) -> DataFrame:
    """The kept row of every (ecur_cd, tpof_cd) that joins through all five tables."""
    candidates = (
        _courses(course_b)
        .join(_types(course_type), "tpcs_cd")
        .join(_module_times(course_module, module_history), "ecur_cd")
        .join(_offers(offer_type), "tpof_cd")
        .withColumn(
            "DT_OPER",
            F.greatest("course_time", "type_time", "pair_time", "offer_time"),
        )
    )
    return keep_latest(candidates, ["ecur_cd", "tpof_cd"], OFFER_ORDER)


def latest_offer_entity(
    course_b: DataFrame,
    course_type: DataFrame,
    course_module: DataFrame,
    module_history: DataFrame,
    offer_type: DataFrame,
    code_map: DataFrame,
    source_id: int = SOURCE_B_ID,
) -> DataFrame:
    """Source B's entity rows: the 21 business columns, keyed by ``ID_CURSO``."""
    kept = latest_offers(course_b, course_type, course_module, module_history, offer_type)
    return offers_to_entity(kept, CodeMaps(code_map), source_id)


def offers_to_entity(kept: DataFrame, maps: CodeMaps, source_id: int = SOURCE_B_ID) -> DataFrame:
    """Conform kept (course, offer type) rows to the entity's 21 columns."""
    df = maps.label(kept, "ecur_tp_turno", "shift", "DS_TURNO_PADRONIZADO")
    df = maps.label(df, "tpof_ds", "mode", "DS_MODALIDADE_PADRONIZADO")
    src = F.lit(source_id).cast("bigint")
    out = df.select(
        surrogate_key(src, F.col("ecur_cd"), F.col("tpof_cd")).alias("ID_CURSO"),
        F.col("ecur_cd").cast("string").alias("CD_CURSO"),
        F.col("ecur_nm").alias("DS_CURSO"),
        F.col("ecur_tp_turno").alias("DS_TURNO"),
        "DS_TURNO_PADRONIZADO",
        F.col("tpof_ds").alias("DS_MODALIDADE"),
        "DS_MODALIDADE_PADRONIZADO",
        F.col("tpcs_ds").alias("DS_TIPO_CURSO"),
        src.alias("ID_SISTEMA_ORIGEM"),
        F.lit(NO_CAMPUS_KEY).alias("ID_UNIDADE"),
        F.col("tp_oper").alias("TP_OPER"),
        F.col("DT_OPER").alias("DT_OPER"),
    )
    return conform(out, BUSINESS_SCHEMA)


def run_source_b_join(spark, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return source_b_join(
        raw.course_b, raw.course_type, raw.course_module, raw.module_history, raw.offer_type
    )


def run_module_offer_rollup(spark, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return module_offer_rollup(raw.course_module, raw.module_history)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect): the unreduced five-way join, ranked per (course, offer type).

def _joined_sql() -> str:
    return f"""
SELECT c.ecur_cd, t.tpcs_cd, m.modu_cd, f.tpof_cd, c.ecur_nm, c.ecur_tp_turno, c.tp_oper,
  t.tpcs_ds, f.tpof_ds,
  {time_sql('c.dt_atlz')} AS course_time, {time_sql('t.dt_atlz')} AS type_time,
  {time_sql('m.dt_atlz')} AS module_time, {time_sql('h.dt_atlz')} AS history_time,
  {time_sql('f.dt_atlz')} AS offer_time
FROM course_b c
JOIN course_type t ON c.tpcs_cd = t.tpcs_cd
JOIN course_module m ON c.ecur_cd = m.ecur_cd
JOIN module_history h ON m.modu_cd = h.modu_cd
JOIN offer_type f ON h.tpof_cd = f.tpof_cd
"""


SOURCE_B_JOIN_SQL = (
    "SELECT *, greatest(course_time, type_time, module_time, history_time, offer_time) AS dt_oper "
    f"FROM ({_joined_sql()})"
)

MODULE_OFFER_ROLLUP_SQL = f"""
SELECT m.ecur_cd, h.tpof_cd,
  max(m.tm) AS module_time, max(h.th) AS history_time,
  greatest(max(m.tm), max(h.th)) AS newest,
  count(DISTINCT m.modu_cd) AS modules, count(*) AS pairs
FROM (SELECT *, {time_sql('dt_atlz')} AS tm FROM course_module) m
JOIN (SELECT *, {time_sql('dt_atlz')} AS th FROM module_history) h ON m.modu_cd = h.modu_cd
GROUP BY m.ecur_cd, h.tpof_cd
"""


def latest_offer_entity_sql(source_id: int = SOURCE_B_ID) -> str:
    """SQL of the 21 business columns of source B's latest offers."""
    ranked = f"""
SELECT *, row_number() OVER (PARTITION BY ecur_cd, tpof_cd ORDER BY
  course_time DESC NULLS LAST, dt_oper DESC NULLS LAST, offer_time DESC NULLS LAST,
  type_time DESC NULLS LAST, tpof_ds ASC NULLS LAST, tpcs_ds ASC NULLS LAST,
  ecur_nm ASC NULLS LAST, ecur_tp_turno ASC NULLS LAST, tp_oper ASC NULLS LAST) AS _rn
FROM ({SOURCE_B_JOIN_SQL})
"""
    return f"""
SELECT
  {md5_sql(str(source_id), 'k.ecur_cd', 'k.tpof_cd')} AS ID_CURSO,
  CAST(k.ecur_cd AS VARCHAR) AS CD_CURSO,
  k.ecur_nm AS DS_CURSO,
  CAST(NULL AS VARCHAR) AS DS_CURSO_MKT,
  k.ecur_tp_turno AS DS_TURNO,
  {label_sql('shift', 'k.ecur_tp_turno')} AS DS_TURNO_PADRONIZADO,
  k.tpof_ds AS DS_MODALIDADE,
  {label_sql('mode', 'k.tpof_ds')} AS DS_MODALIDADE_PADRONIZADO,
  CAST(NULL AS DOUBLE) AS QT_DURACAO_CURSO,
  CAST(NULL AS DOUBLE) AS QT_DURACAO_CURSO_SEMESTRE,
  CAST(NULL AS BIGINT) AS CD_CURSO_MEC,
  k.tpcs_ds AS DS_TIPO_CURSO,
  CAST(NULL AS INTEGER) AS FL_MIGRAR,
  CAST({source_id} AS BIGINT) AS ID_SISTEMA_ORIGEM,
  '{NO_CAMPUS_KEY}' AS ID_UNIDADE,
  CAST(NULL AS VARCHAR) AS NR_CENTRO_CUSTO,
  CAST(NULL AS VARCHAR) AS CD_CONTA_CURSO,
  CAST(NULL AS VARCHAR) AS CD_UNIDADE,
  CAST(NULL AS VARCHAR) AS DS_COORDENADOR_CURSO,
  k.tp_oper AS TP_OPER,
  k.dt_oper AS DT_OPER
FROM ({ranked}) k WHERE k._rn = 1
"""
