"""The course dimension's type-2 history, over changes of offerings and of everything looked up for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.operators.codes import CodeMaps
from entityforge.operators.conform import BUSINESS_COLUMNS
from entityforge.operators.intervals import changes, overlay
from entityforge.operators.versions import keep_latest, latest_order
from entityforge.plans.common import with_change_time
from entityforge.plans.latest import (
    COORDINATOR_TIES,
    COURSE_A_TIES,
    CROSSWALK_TIES,
    OFFERING_KEY,
    OFFERING_TIES,
)
from entityforge.plans.source_a import INCREMENTAL, conform_offerings, source_a_entity_sql
from entityforge.plans.sqltext import time_sql
from entityforge.sources.raw import RawSource

#: Entity columns whose changes open an interval: all but the change itself and its time.
HISTORY_COLUMNS = tuple(c for c in BUSINESS_COLUMNS if c not in ("TP_OPER", "DT_OPER"))

_OFFERING = (
    "curcod", "espdesc", "espturno", "espmodalidade", "espduracao", "esptipo", "espcodmec", "sgcustcodigoctb",
    "sgcontcodigoctb", "sist_orig", "tp_oper",
)


def versions_over_time(df: DataFrame, table: str, keys: tuple[str, ...], ties: tuple, columns: tuple[str, ...]) -> DataFrame:
    """Intervals of a raw table's versions by change time; of versions of one moment the latest counts.

    Rows are dealt out by ``keys`` here, which serves ranking, merging and joins on the same keys.
    """
    v = with_change_time(df, table)
    for c in ("change_time", *keys):
        v = v.where(F.col(c).isNotNull())
    v = v.repartition(*keys)
    return changes(keep_latest(v, [*keys, "change_time"], latest_order(ties=ties)), keys, "change_time", columns)


def course_names_over_time(course_a: DataFrame, coordinator: DataFrame) -> DataFrame:
    """Intervals of the coordinator's name of each course, through changes of either."""
    courses = versions_over_time(course_a, "course_a", ("curcod",), COURSE_A_TIES, ("corcod",))
    names = versions_over_time(coordinator, "coordinator", ("corcod",), COORDINATOR_TIES, ("cornomechefe",))
    both = overlay(courses, names, [("corcod", "corcod")], ["cornomechefe"])
    return changes(both, ["curcod"], "valid_from", ["cornomechefe"])


def dimension_history(
    offering: DataFrame, crosswalk: DataFrame, course_a: DataFrame, coordinator: DataFrame, code_map: DataFrame
) -> DataFrame:
    """One row for each offering key and longest interval in which its entity row stays the same.

    At a moment, an offering's entity row is built from the versions of the offering, its
    crosswalk entry, its course and that course's coordinator that were the latest by then. There is
    none before the offering's first version and while its latest one is a delete. Versions
    without a readable change time never count. ``valid_to`` is NULL for an interval that lasts.

    Each lookup is reduced to its real changes before it is joined, so a course with many
    offerings and versions multiplies only by changes of its coordinator's name. The cut
    intervals go back to their offering as raw columns; the longer entity columns are made there.
    """
    offers = versions_over_time(offering, "offering", OFFERING_KEY, OFFERING_TIES, _OFFERING)
    entries = versions_over_time(
        crosswalk, "crosswalk", ("cd_unidade", "cd_especialidade"), CROSSWALK_TIES, ("ds_especialidade_mkt", "fl_migrar")
    )
    cut = overlay(
        offers, entries, [("espcampus", "cd_unidade"), ("espcod", "cd_especialidade")], ["ds_especialidade_mkt", "fl_migrar"]
    )
    cut = overlay(cut, course_names_over_time(course_a, coordinator), [("curcod", "curcod")], ["cornomechefe"])
    cut = cut.repartition(*OFFERING_KEY)
    none = F.lit(None).cast("string")
    rows = conform_offerings(
        cut.withColumns({"dt_atlz": none, "dt_insr": none}), CodeMaps(code_map), INCREMENTAL, keep=[*OFFERING_KEY, "valid_from"]
    )
    exists = F.coalesce(F.col("TP_OPER") != "D", F.lit(True))
    rows = rows.select(
        *OFFERING_KEY, "valid_from", exists.alias("_exists"), *[F.when(exists, F.col(c)).alias(c) for c in HISTORY_COLUMNS]
    )
    merged = changes(rows, OFFERING_KEY, "valid_from", ["_exists", *HISTORY_COLUMNS])
    return merged.where("_exists").select(*OFFERING_KEY, *HISTORY_COLUMNS, "valid_from", "valid_to")


def run_entity_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return dimension_history(raw.offering, raw.crosswalk, raw.course_a, raw.coordinator, raw.code_map)


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect): the state is rebuilt at every moment at which anything changed.


def _timed(table: str, column: str = "dt_atlz") -> str:
    return f"(SELECT * FROM (SELECT *, {time_sql(column)} AS ct FROM {table}) WHERE ct IS NOT NULL)"


def _at(asks: str, table: str, on: str, key: str, order: str) -> str:
    """The latest row of ``table`` at moment t for each row of ``asks`` (whose columns are ``key`` and t)."""
    return (
        f"SELECT v.*, q.t FROM (SELECT DISTINCT {key}, t FROM {asks}) q JOIN {table} v ON {on} AND v.ct <= q.t "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join('q.' + k for k in key.split(', '))}, q.t "
        f"ORDER BY v.ct DESC, v.batch_date DESC, {order}) = 1"
    )


ENTITY_DIMENSION_HISTORY_SQL = f"""
WITH o AS {_timed('offering')}, x AS {_timed('crosswalk', 'dt_insr')},
c AS {_timed('course_a')}, r AS {_timed('coordinator')},
moments AS (
  SELECT espcampus, espcod, ct AS t FROM o
  UNION SELECT o.espcampus, o.espcod, x.ct FROM o JOIN x ON o.espcampus = x.cd_unidade AND o.espcod = x.cd_especialidade
  UNION SELECT o.espcampus, o.espcod, c.ct FROM o JOIN c ON o.curcod = c.curcod
  UNION SELECT o.espcampus, o.espcod, r.ct FROM (SELECT DISTINCT espcampus, espcod, curcod FROM o) o
    JOIN (SELECT DISTINCT curcod, corcod FROM c) c ON o.curcod = c.curcod JOIN r ON c.corcod = r.corcod),
offers AS ({_at('moments', 'o', 'v.espcampus = q.espcampus AND v.espcod = q.espcod', 'espcampus, espcod',
    'v.espturno NULLS LAST, v.espdesc NULLS LAST, v.dt_atlz NULLS LAST, v.curcod NULLS LAST, v.espdescexibicao NULLS LAST, '
    'v.espmodalidade NULLS LAST, v.espduracao NULLS LAST, v.espduracaomaxima NULLS LAST, v.esptipo NULLS LAST, '
    'v.espcodmec NULLS LAST, v.sgcustcodigoctb NULLS LAST, v.sgcontcodigoctb NULLS LAST, v.sist_orig, v.tp_oper')}),
entries AS ({_at('moments', 'x', 'v.cd_unidade = q.espcampus AND v.cd_especialidade = q.espcod', 'espcampus, espcod',
    'v.fl_migrar DESC NULLS LAST, v.ds_especialidade_mkt NULLS LAST')}),
courses AS ({_at('offers', 'c', 'v.curcod = q.curcod', 'curcod', 'v.corcod DESC NULLS LAST, v.curdesc NULLS LAST')}),
heads AS ({_at('courses', 'r', 'v.corcod = q.corcod', 'corcod', 'v.cornomechefe NULLS LAST')}),
states AS ({source_a_entity_sql('offers', 'entries', 'courses', 'heads', INCREMENTAL, crosswalk_on='AND x.t = o.t',
    course_on='AND c.t = o.t', coordinator_on='AND r.t = o.t', extra=', o.espcampus AS espcampus, o.espcod AS espcod, o.t AS t')}),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR live IS DISTINCT FROM lag(live) OVER w
    OR (live AND ({' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in HISTORY_COLUMNS)})) AS opens
  FROM (SELECT *, coalesce(TP_OPER <> 'D', true) AS live FROM states)
  WINDOW w AS (PARTITION BY espcampus, espcod ORDER BY t))
SELECT espcampus, espcod, {', '.join(HISTORY_COLUMNS)}, t AS valid_from, next AS valid_to
FROM (SELECT *, lead(t) OVER (PARTITION BY espcampus, espcod ORDER BY t) AS next FROM marked WHERE opens)
WHERE live
"""
