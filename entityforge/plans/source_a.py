"""Source A: the course entity from offerings, crosswalk, courses and coordinators.

Two builds share one set of operators:

* the **full** build takes every offering version and every course and coordinator row, so
  old lookup versions multiply rows; it always flags rows as inserts;
* the **incremental** build takes one offering batch against the latest course and
  coordinator versions, carries the source's operation flag and change times, and cleanses
  the shift text.

Plan shape: the course and coordinator lookups are joined to each other first (both are
dimensions), so the large offering side is shuffled twice (crosswalk key, course key)
instead of three times. Dictionary lookups are broadcast hash joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityforge.functions import (
    blank_to_null,
    change_time,
    decimal_number,
    semesters,
    surrogate_key,
    whole_number,
)
from entityforge.operators.codes import CodeMaps
from entityforge.operators.conform import BUSINESS_SCHEMA, conform, stamp_load
from entityforge.operators.joins import lookup
from entityforge.plans.common import SOURCE_A_ID
from entityforge.plans.latest import coordinator_latest, course_a_latest
from entityforge.plans.sqltext import (
    dec_sql,
    int_sql,
    label_sql,
    md5_sql,
    semesters_sql,
    time_sql,
    unblank_sql,
)


def course_coordinators(courses: DataFrame, coordinators: DataFrame) -> DataFrame:
    """``(curcod, corcod, cornomechefe)``: each course row with its coordinator rows.

    A course with a NULL or unknown corcod keeps one row with a NULL name.
    """
    c = courses.select("curcod", "corcod")
    return lookup(c, coordinators, [("corcod", "corcod")], {"cornomechefe": "cornomechefe"})


def enrich_offerings(
    offering: DataFrame,
    crosswalk: DataFrame,
    course_lookup: DataFrame,
) -> DataFrame:
    """Offering rows with crosswalk attributes and coordinator names (left joins)."""
    o = offering.select(
        "espcod", "espcampus", "curcod", "espdesc", "espturno", "espmodalidade", "espduracao",
        "esptipo", "espcodmec", "sgcustcodigoctb", "sgcontcodigoctb", "sist_orig", "tp_oper",
        "dt_atlz",
    )
    o = lookup(
        o,
        crosswalk,
        [("espcampus", "cd_unidade"), ("espcod", "cd_especialidade")],
        {
            "ds_especialidade_mkt": "ds_especialidade_mkt",
            "fl_migrar": "fl_migrar",
            "dt_insr": "dt_insr",
        },
    )
    return lookup(
        o, course_lookup, [("curcod", "curcod")], {"cornomechefe": "cornomechefe"}
    )


@dataclass(frozen=True)
class Rules:
    """How a build conforms offering rows.

    ``carry_changes``: the row's own operation flag and the newest of its change and
    crosswalk entry times (else every row is an insert at its change time);
    ``cleanse``: blank shift text becomes NULL and NULL codes take the dictionary's
    missing-value label; ``source_from_row``: the source id comes from ``sist_orig``.
    """

    carry_changes: bool
    cleanse: bool
    source_from_row: bool


FULL = Rules(carry_changes=False, cleanse=False, source_from_row=False)
INCREMENTAL = Rules(carry_changes=True, cleanse=True, source_from_row=True)
CURRENT = Rules(carry_changes=True, cleanse=False, source_from_row=False)


def conform_offerings(
    df: DataFrame, maps: CodeMaps, rules: Rules, keep: Sequence[str] = ()
) -> DataFrame:
    """The 21 business columns from enriched offering rows, plus the ``keep`` columns."""
    if rules.source_from_row:
        source_id = F.when(F.col("sist_orig") == "A", F.lit(SOURCE_A_ID)).cast("bigint")
    else:
        source_id = F.lit(SOURCE_A_ID).cast("bigint")
    if rules.carry_changes:
        tp_oper = F.col("tp_oper")
        dt_oper = F.greatest(change_time("dt_atlz"), change_time("dt_insr"))
    else:
        tp_oper = F.lit("I")
        dt_oper = change_time("dt_atlz")
    turno = blank_to_null("espturno") if rules.cleanse else F.col("espturno")
    df = maps.label(df, "espcampus", "campus", "CD_UNIDADE")
    df = maps.label(df, "espturno", "shift", "DS_TURNO_PADRONIZADO", null_entry=rules.cleanse)
    df = maps.label(df, "espmodalidade", "mode", "DS_MODALIDADE_PADRONIZADO", null_entry=rules.cleanse)
    months = decimal_number("espduracao")
    out = df.select(
        surrogate_key(source_id, F.col("espcod")).alias("ID_CURSO"),
        F.col("espcod").cast("string").alias("CD_CURSO"),
        F.col("espdesc").alias("DS_CURSO"),
        F.col("ds_especialidade_mkt").alias("DS_CURSO_MKT"),
        turno.alias("DS_TURNO"),
        "DS_TURNO_PADRONIZADO",
        F.col("espmodalidade").alias("DS_MODALIDADE"),
        "DS_MODALIDADE_PADRONIZADO",
        months.alias("QT_DURACAO_CURSO"),
        semesters(months).alias("QT_DURACAO_CURSO_SEMESTRE"),
        whole_number("espcodmec").alias("CD_CURSO_MEC"),
        F.col("esptipo").alias("DS_TIPO_CURSO"),
        whole_number("fl_migrar").try_cast("int").alias("FL_MIGRAR"),
        source_id.alias("ID_SISTEMA_ORIGEM"),
        surrogate_key(source_id, F.col("CD_UNIDADE")).alias("ID_UNIDADE"),
        F.col("sgcustcodigoctb").alias("NR_CENTRO_CUSTO"),
        F.col("sgcontcodigoctb").alias("CD_CONTA_CURSO"),
        "CD_UNIDADE",
        F.col("cornomechefe").alias("DS_COORDENADOR_CURSO"),
        tp_oper.alias("TP_OPER"),
        dt_oper.alias("DT_OPER"),
        *keep,
    )
    extra = [out.schema[k] for k in keep]
    return conform(out, T.StructType(BUSINESS_SCHEMA.fields + extra))


def full_entity(
    offering: DataFrame,
    crosswalk: DataFrame,
    course_a: DataFrame,
    coordinator: DataFrame,
    code_map: DataFrame,
) -> DataFrame:
    """Full build: all offering, crosswalk, course and coordinator rows; 21 columns."""
    courses = course_coordinators(course_a, coordinator)
    rows = enrich_offerings(offering, crosswalk, courses)
    return conform_offerings(rows, CodeMaps(code_map), FULL)


def incremental_entity(
    offering_rows: DataFrame,
    crosswalk: DataFrame,
    course_a: DataFrame,
    coordinator: DataFrame,
    code_map: DataFrame,
) -> DataFrame:
    """Incremental build of the given offering rows against the latest lookups; 21 columns."""
    courses = course_coordinators(course_a_latest(course_a), coordinator_latest(coordinator))
    rows = enrich_offerings(offering_rows, crosswalk, courses)
    return conform_offerings(rows, CodeMaps(code_map), INCREMENTAL)


def full_entity_load(
    offering: DataFrame,
    crosswalk: DataFrame,
    course_a: DataFrame,
    coordinator: DataFrame,
    code_map: DataFrame,
    run_id: int,
    load_ts: dt.datetime,
) -> DataFrame:
    """Full build with audit columns: the 26 entity columns."""
    return stamp_load(full_entity(offering, crosswalk, course_a, coordinator, code_map), run_id, load_ts)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect) of the two builds, written as the plain left-join chain.


def source_a_entity_sql(
    offering: str, crosswalk: str, course_a: str, coordinator: str, rules: Rules,
    crosswalk_on: str = "", course_on: str = "", coordinator_on: str = "", extra: str = "",
) -> str:
    """SQL of the 21 business columns over the given table expressions."""
    src = f"(CASE WHEN o.sist_orig = 'A' THEN {SOURCE_A_ID} END)" if rules.source_from_row else str(SOURCE_A_ID)
    if rules.carry_changes:
        tp_oper = "o.tp_oper"
        dt_oper = f"greatest({time_sql('o.dt_atlz')}, {time_sql('x.dt_insr')})"
    else:
        tp_oper = "'I'"
        dt_oper = time_sql("o.dt_atlz")
    turno = unblank_sql("o.espturno") if rules.cleanse else "o.espturno"
    incremental = rules.cleanse
    campus = label_sql("campus", "o.espcampus")
    return f"""
SELECT
  {md5_sql(src, 'o.espcod')} AS ID_CURSO,
  CAST(o.espcod AS VARCHAR) AS CD_CURSO,
  o.espdesc AS DS_CURSO,
  x.ds_especialidade_mkt AS DS_CURSO_MKT,
  {turno} AS DS_TURNO,
  {label_sql('shift', 'o.espturno', incremental)} AS DS_TURNO_PADRONIZADO,
  o.espmodalidade AS DS_MODALIDADE,
  {label_sql('mode', 'o.espmodalidade', incremental)} AS DS_MODALIDADE_PADRONIZADO,
  {dec_sql('o.espduracao')} AS QT_DURACAO_CURSO,
  {semesters_sql(dec_sql('o.espduracao'))} AS QT_DURACAO_CURSO_SEMESTRE,
  {int_sql('o.espcodmec')} AS CD_CURSO_MEC,
  o.esptipo AS DS_TIPO_CURSO,
  TRY_CAST({int_sql('x.fl_migrar')} AS INTEGER) AS FL_MIGRAR,
  CAST({src} AS BIGINT) AS ID_SISTEMA_ORIGEM,
  {md5_sql(src, campus)} AS ID_UNIDADE,
  o.sgcustcodigoctb AS NR_CENTRO_CUSTO,
  o.sgcontcodigoctb AS CD_CONTA_CURSO,
  {campus} AS CD_UNIDADE,
  r.cornomechefe AS DS_COORDENADOR_CURSO,
  {tp_oper} AS TP_OPER,
  {dt_oper} AS DT_OPER{extra}
FROM {offering} o
LEFT JOIN {crosswalk} x ON o.espcampus = x.cd_unidade AND o.espcod = x.cd_especialidade {crosswalk_on}
LEFT JOIN {course_a} c ON o.curcod = c.curcod {course_on}
LEFT JOIN {coordinator} r ON c.corcod = r.corcod {coordinator_on}
"""
