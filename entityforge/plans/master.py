"""One master course for courses of both sources, and repair of the crosswalk's hand-typed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import is_blank, normalise_name
from entityforge.functions.numbers import trim_space
from entityforge.operators.components import connected_components
from entityforge.plans.matching import norm_sql
from entityforge.plans.sqltext import blank_sql, trim_sql
from entityforge.sources.raw import RawSource


def course_names(course_a: DataFrame, course_b: DataFrame) -> DataFrame:
    """``(course, name)``: every course of both sources with each name it ever had, as delivered.

    ``course`` is (source, course_code), which orders source A before B and small codes first.
    """
    a = course_a.select(F.lit("A").alias("source"), F.col("curcod").alias("course_code"), F.col("curdesc").alias("name"))
    b = course_b.select(F.lit("B"), "ecur_cd", "ecur_nm")
    return a.union(b).distinct().select(F.struct("source", "course_code").alias("course"), "name")


def course_master_groups(course_a: DataFrame, course_b: DataFrame) -> DataFrame:
    """The master course of every course: the first one of all that are linked to it by names.

    Two courses are linked if they share a normalised name, at any time and in either source, and
    links chain. Each course is linked only to the first course of a name, so a name that very many
    courses share gives one link for each, not one for each pair.
    """
    names = course_names(course_a, course_b)
    named = names.where(F.col("name").isNotNull() & ~is_blank("name"))
    named = named.select("course", normalise_name("name").alias("name")).distinct()
    first = named.groupBy("name").agg(F.min("course").alias("b"))
    links = named.join(first, "name").select(F.col("course").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("course"), F.col("component").alias("master"))
    courses = names.select("course").distinct().join(groups, "course", "left")
    courses = courses.withColumn("master", F.coalesce("master", "course"))
    sizes = courses.groupBy("master").agg(F.count("*").alias("courses"))
    return courses.join(sizes, "master").select(
        "course.*", F.col("master.source").alias("master_source"), F.col("master.course_code").alias("master_code"), "courses"
    )


def run_course_master_groups(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return course_master_groups(raw.course_a, raw.course_b)


COURSE_MASTER_GROUPS_SQL = f"""
WITH RECURSIVE names AS (
  SELECT DISTINCT 'A' AS source, curcod AS code, CASE WHEN NOT {blank_sql('curdesc')} THEN {norm_sql('curdesc')} END AS k FROM course_a
  UNION SELECT DISTINCT 'B', ecur_cd, CASE WHEN NOT {blank_sql('ecur_nm')} THEN {norm_sql('ecur_nm')} END FROM course_b),
links AS (SELECT DISTINCT a.source AS s, a.code AS c, b.source AS s2, b.code AS c2 FROM names a JOIN names b ON a.k = b.k),
reach AS (SELECT DISTINCT source AS s, code AS c, source AS s2, code AS c2 FROM names
  UNION SELECT r.s, r.c, l.s2, l.c2 FROM reach r JOIN links l ON r.s2 = l.s AND r.c2 = l.c)
SELECT s AS source, c AS course_code, min((s2, c2))[1] AS master_source, min((s2, c2))[2] AS master_code, count(*) AS courses
FROM reach GROUP BY s, c
"""


# ---------------------------------------------------------------------------------------
# Repair of the crosswalk's keys.


def _tidy(campus: str) -> Column:
    return F.lower(trim_space(campus))


def repaired_crosswalk(crosswalk: DataFrame, offering: DataFrame) -> DataFrame:
    """Crosswalk rows with a campus that fits an offering, where only one can be meant.

    ``repair`` says how it was found: ``none`` if the row fits as it is; ``spelling`` if exactly one
    campus of the offering's code is written the same but for outer white space and case; ``code``
    if the code exists at one campus only; else ``failed``, which leaves the row as it is.
    ``raw_unidade`` keeps the campus as typed.
    """
    keys = offering.select("espcampus", "espcod").distinct()
    exact = keys.select(F.col("espcampus").alias("cd_unidade"), F.col("espcod").alias("cd_especialidade"), F.lit(True).alias("_exact"))

    def single(by: list[Column], name: str) -> DataFrame:
        """The campus of the keys that are alike in ``by``, if it is the only one."""
        same = keys.groupBy(*by).agg(F.count("*").alias("_n"), F.min("espcampus").alias(name))
        return same.where("_n = 1").drop("_n")

    code = F.col("espcod").alias("cd_especialidade")
    rows = crosswalk.withColumn("_tidy", _tidy("cd_unidade"))
    rows = rows.join(exact, ["cd_unidade", "cd_especialidade"], "left")
    rows = rows.join(single([code, _tidy("espcampus").alias("_tidy")], "_spelled"), ["cd_especialidade", "_tidy"], "left")
    rows = rows.join(single([code], "_only"), "cd_especialidade", "left")
    repair = (
        F.when(F.col("_exact"), "none").when(F.col("_spelled").isNotNull(), "spelling")
        .when(F.col("_only").isNotNull(), "code").otherwise("failed")
    )
    campus = F.when(F.col("_exact"), F.col("cd_unidade")).otherwise(F.coalesce("_spelled", "_only", "cd_unidade"))
    return rows.select(
        F.col("cd_unidade").alias("raw_unidade"), campus.alias("cd_unidade"), "cd_especialidade", "ds_especialidade_mkt",
        "fl_migrar", "dt_insr", "batch_date", repair.alias("repair"),
    )


def run_crosswalk_key_repair(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return repaired_crosswalk(raw.crosswalk, raw.offering)


def _only_campus_sql(condition: str) -> str:
    return (
        "(SELECT CASE WHEN count(DISTINCT o.espcampus) = 1 THEN min(o.espcampus) END FROM offering o "
        f"WHERE o.espcod = x.cd_especialidade{condition})"
    )


CROSSWALK_KEY_REPAIR_SQL = f"""
SELECT cd_unidade AS raw_unidade,
  CASE WHEN exact THEN cd_unidade ELSE coalesce(spelled, only_one, cd_unidade) END AS cd_unidade,
  cd_especialidade, ds_especialidade_mkt, fl_migrar, dt_insr, batch_date,
  CASE WHEN exact THEN 'none' WHEN spelled IS NOT NULL THEN 'spelling' WHEN only_one IS NOT NULL THEN 'code' ELSE 'failed' END AS repair
FROM (SELECT *,
    EXISTS (SELECT 1 FROM offering o WHERE o.espcampus = x.cd_unidade AND o.espcod = x.cd_especialidade) AS exact,
    {_only_campus_sql(f" AND lower({trim_sql('o.espcampus')}) = lower({trim_sql('x.cd_unidade')})")} AS spelled,
    {_only_campus_sql('')} AS only_one
  FROM crosswalk x)
"""
