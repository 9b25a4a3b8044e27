"""Current version of each key of the versioned raw tables.

All follow one rule: newest parsed change time first (unparseable last), then later
landing batch, then a per-table tie-break. A latest version that is a delete is kept:
whether deletes count is the caller's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.operators.versions import keep_latest, latest_order
from entityforge.plans.common import with_change_time
from entityforge.plans.sqltext import latest_sql, time_sql
from entityforge.sources.raw import RawSource

OFFERING_KEY = ("espcampus", "espcod")
OFFERING_COLUMNS = (
    "espcod", "espcampus", "curcod", "espdesc", "espdescexibicao", "espturno",
    "espmodalidade", "espduracao", "espduracaomaxima", "esptipo", "espcodmec",
    "sgcustcodigoctb", "sgcontcodigoctb", "sist_orig", "tp_oper", "dt_atlz", "batch_date",
)

# Tie-breaks after change time and batch, per table.
OFFERING_TIES = (
    "espturno",
    "espdesc",
    "dt_atlz",
)
COURSE_A_TIES = ("corcod desc", "curdesc")
COORDINATOR_TIES = ("cornomechefe",)
COURSE_B_TIES = (
    "ecur_tp_turno",
    "ecur_nm",
    "tpcs_cd",
)
CROSSWALK_TIES = (
    "fl_migrar desc",
    "ds_especialidade_mkt",
)
OFFER_TYPE_TIES = ("tpof_ds",)


def offering_versions(offering: DataFrame) -> DataFrame:
    """Offering rows (17 raw columns) with their parsed ``change_time``."""
    return with_change_time(offering.select(*OFFERING_COLUMNS), "offering")


def offering_latest(offering: DataFrame) -> DataFrame:
    """Latest row of every (espcampus, espcod), deletes included."""
    return keep_latest(offering_versions(offering), OFFERING_KEY, latest_order(ties=OFFERING_TIES))


def course_a_latest(course_a: DataFrame) -> DataFrame:
    """Latest row of every source A course: curcod, corcod, curdesc, tp_oper, change_time."""
    v = with_change_time(course_a, "course_a")
    return keep_latest(v, ["curcod"], latest_order(ties=COURSE_A_TIES)).select(
        "curcod", "corcod", "curdesc", "tp_oper", "change_time"
    )


def coordinator_latest(coordinator: DataFrame) -> DataFrame:
    """Latest row of every coordinator: corcod, cornomechefe, tp_oper, change_time."""
    v = with_change_time(coordinator, "coordinator")
    return keep_latest(v, ["corcod"], latest_order(ties=COORDINATOR_TIES)).select(
        "corcod", "cornomechefe", "tp_oper", "change_time"
    )


def course_b_latest(course_b: DataFrame) -> DataFrame:
    """Latest row of every source B course."""
    v = with_change_time(course_b, "course_b")
    return keep_latest(v, ["ecur_cd"], latest_order(ties=COURSE_B_TIES)).select(
        "ecur_cd", "ecur_nm", "ecur_tp_turno", "tpcs_cd", "tp_oper", "change_time"
    )


def crosswalk_latest(crosswalk: DataFrame) -> DataFrame:
    """Most recently entered crosswalk row per complete (cd_unidade, cd_especialidade)."""
    v = with_change_time(
        crosswalk.where(F.col("cd_unidade").isNotNull() & F.col("cd_especialidade").isNotNull()),
        "crosswalk",
        "entered_at",
    )
    return keep_latest(
        v, ["cd_unidade", "cd_especialidade"], latest_order("entered_at", CROSSWALK_TIES)
    ).select("cd_unidade", "cd_especialidade", "ds_especialidade_mkt", "fl_migrar", "entered_at")


def offer_type_latest(offer_type: DataFrame) -> DataFrame:
    """Latest description of every offer type."""
    v = with_change_time(offer_type, "offer_type")
    return keep_latest(v, ["tpof_cd"], latest_order(ties=OFFER_TYPE_TIES)).select(
        "tpof_cd", "tpof_ds", "tp_oper", "change_time"
    )


def run_offering_latest(spark, root: str) -> DataFrame:
    return offering_latest(RawSource(spark, root).offering)


def run_course_a_latest(spark, root: str) -> DataFrame:
    return course_a_latest(RawSource(spark, root).course_a)


def run_coordinator_latest(spark, root: str) -> DataFrame:
    return coordinator_latest(RawSource(spark, root).coordinator)


def run_course_b_latest(spark, root: str) -> DataFrame:
    return course_b_latest(RawSource(spark, root).course_b)


def run_crosswalk_latest(spark, root: str) -> DataFrame:
    return crosswalk_latest(RawSource(spark, root).crosswalk)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect) of the latest-version tables, over the raw tables by name.

_LATEST = ["change_time DESC NULLS LAST", "batch_date DESC NULLS LAST"]

OFFERING_VERSIONS_SQL = (
    f"(SELECT {', '.join(OFFERING_COLUMNS)}, {time_sql('dt_atlz')} AS change_time FROM offering)"
)

OFFERING_LATEST_SQL = latest_sql(
    OFFERING_VERSIONS_SQL,
    ["espcampus", "espcod"],
    _LATEST + ["espturno ASC NULLS LAST", "espdesc ASC NULLS LAST", "dt_atlz ASC NULLS LAST"],
    [c for c in OFFERING_COLUMNS if c not in ("espcampus", "espcod")] + ["change_time"],
    "* EXCLUDE (_rn)",
)

COURSE_A_LATEST_SQL = latest_sql(
    f"(SELECT *, {time_sql('dt_atlz')} AS change_time FROM course_a)",
    ["curcod"],
    _LATEST + ["corcod DESC NULLS LAST", "curdesc ASC NULLS LAST"],
    ["corcod", "curdesc", "tp_oper", "dt_atlz", "batch_date", "change_time"],
    "curcod, corcod, curdesc, tp_oper, change_time",
)

COORDINATOR_LATEST_SQL = latest_sql(
    f"(SELECT *, {time_sql('dt_atlz')} AS change_time FROM coordinator)",
    ["corcod"],
    _LATEST + ["cornomechefe ASC NULLS LAST"],
    ["cornomechefe", "tp_oper", "dt_atlz", "batch_date", "change_time"],
    "corcod, cornomechefe, tp_oper, change_time",
)

COURSE_B_LATEST_SQL = latest_sql(
    f"(SELECT *, {time_sql('dt_atlz')} AS change_time FROM course_b)",
    ["ecur_cd"],
    _LATEST
    + ["ecur_tp_turno ASC NULLS LAST", "ecur_nm ASC NULLS LAST", "tpcs_cd ASC NULLS LAST"],
    ["ecur_nm", "ecur_tp_turno", "tpcs_cd", "tp_oper", "dt_atlz", "batch_date", "change_time"],
    "ecur_cd, ecur_nm, ecur_tp_turno, tpcs_cd, tp_oper, change_time",
)

CROSSWALK_LATEST_SQL = latest_sql(
    f"(SELECT *, {time_sql('dt_insr')} AS entered_at FROM crosswalk "
    "WHERE cd_unidade IS NOT NULL AND cd_especialidade IS NOT NULL)",
    ["cd_unidade", "cd_especialidade"],
    [
        "entered_at DESC NULLS LAST",
        "batch_date DESC NULLS LAST",
        "fl_migrar DESC NULLS LAST",
        "ds_especialidade_mkt ASC NULLS LAST",
    ],
    ["ds_especialidade_mkt", "ds_turno", "ds_modalidade", "fl_migrar", "dt_insr", "batch_date",
     "entered_at"],
    "cd_unidade, cd_especialidade, ds_especialidade_mkt, fl_migrar, entered_at",
)

OFFER_TYPE_LATEST_SQL = latest_sql(
    f"(SELECT *, {time_sql('dt_atlz')} AS change_time FROM offer_type)",
    ["tpof_cd"],
    _LATEST + ["tpof_ds ASC NULLS LAST"],
    ["tpof_ds", "tp_oper", "dt_atlz", "batch_date", "change_time"],
    "tpof_cd, tpof_ds, tp_oper, change_time",
)
