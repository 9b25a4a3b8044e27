"""Audits and reports over the raw tables of both sources.

Every report is an aggregation planned to combine map-side: rows are first reduced per
(group, value) with partial aggregation, so a hot key or a value repeated in a third of a
table never lands whole on one task; the final results are small (per table, column,
code or key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityforge.functions import change_time, decimal_number, is_blank, utc_day, whole_number
from entityforge.operators.codes import CodeMaps
from entityforge.operators.versions import ordered_pieces
from entityforge.plans.common import (
    DEFAULT_LOAD_TS,
    DEFAULT_RUN_ID,
    INITIAL_LOAD,
    SOURCE_A_ID,
    union_all,
    with_change_time,
)
from entityforge.plans.latest import (
    COURSE_A_TIES,
    coordinator_latest,
    course_b_latest,
    offer_type_latest,
)
from entityforge.plans.loads import save_run
from entityforge.plans.source_a import incremental_entity
from entityforge.plans.sqltext import (
    blank_sql,
    dec_sql,
    int_sql,
    md5_sql,
    label_sql,
    time_sql,
)
from entityforge.plans.latest import COORDINATOR_LATEST_SQL, COURSE_B_LATEST_SQL, OFFER_TYPE_LATEST_SQL
from entityforge.sources.raw import RAW_SCHEMAS, RAW_TABLES, TIME_COLUMN, RawSource
from entityforge.sources.workspace import work_dir

# ---------------------------------------------------------------------------------------
# Crosswalk audits.

CROSSWALK_KEY = ("cd_unidade", "cd_especialidade")


def _complete_crosswalk(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.where(F.col("cd_unidade").isNotNull() & F.col("cd_especialidade").isNotNull())


def crosswalk_fanout_audit(crosswalk: DataFrame, offering: DataFrame) -> DataFrame:
    """Crosswalk keys with several rows and the extra entity rows they cause."""
    fan = (
        _complete_crosswalk(crosswalk)
        .groupBy(*CROSSWALK_KEY)
        .agg(
            F.count(F.lit(1)).alias("crosswalk_rows"),
            F.count_distinct("ds_especialidade_mkt").alias("distinct_names"),
            F.count_distinct("fl_migrar").alias("distinct_flags"),
        )
        .where(F.col("crosswalk_rows") > 1)
    )
    keys = fan.select(F.col("cd_unidade").alias("espcampus"), F.col("cd_especialidade").alias("espcod"))
    hits = (
        offering.select("espcampus", "espcod")
        .join(keys, ["espcampus", "espcod"], "left_semi")
        .groupBy("espcampus", "espcod")
        .agg(F.count(F.lit(1)).alias("offering_rows"))
    )
    j = fan.join(
        hits,
        (fan["cd_unidade"] == hits["espcampus"]) & (fan["cd_especialidade"] == hits["espcod"]),
        "left",
    )
    rows = F.coalesce("offering_rows", F.lit(0)).cast("bigint")
    return j.select(
        "cd_unidade", "cd_especialidade", "crosswalk_rows", "distinct_names", "distinct_flags",
        rows.alias("offering_rows"),
        (rows * (F.col("crosswalk_rows") - 1)).alias("extra_rows"),
    )


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk keys whose rows disagree on marketing name or migrate flag."""
    c = _complete_crosswalk(crosswalk)
    rows = c.groupBy(*CROSSWALK_KEY).agg(F.count(F.lit(1)).alias("rows"))
    # Distinct values per key are reduced before they are collected into arrays.
    names = (
        c.select(*CROSSWALK_KEY, F.col("ds_especialidade_mkt").alias("v")).where("v IS NOT NULL")
        .distinct().groupBy(*CROSSWALK_KEY).agg(F.array_sort(F.collect_list("v")).alias("names"))
    )
    flags = (
        c.select(*CROSSWALK_KEY, F.col("fl_migrar").alias("v")).where("v IS NOT NULL")
        .distinct().groupBy(*CROSSWALK_KEY).agg(F.array_sort(F.collect_list("v")).alias("flags"))
    )
    empty = F.array().cast("array<string>")
    return (
        rows.join(names, list(CROSSWALK_KEY), "left")
        .join(flags, list(CROSSWALK_KEY), "left")
        .select(
            *CROSSWALK_KEY,
            F.coalesce("names", empty).alias("names"),
            F.coalesce("flags", empty).alias("flags"),
            "rows",
        )
        .where((F.size("names") >= 2) | (F.size("flags") >= 2))
    )


# ---------------------------------------------------------------------------------------
# Referential integrity.

# (reference label, child table, child columns, parent table, parent columns)
REFERENCES = (
    ("offering.curcod", "offering", ("curcod",), "course_a", ("curcod",)),
    ("course_a.corcod", "course_a", ("corcod",), "coordinator", ("corcod",)),
    ("crosswalk.cd_unidade,cd_especialidade", "crosswalk", ("cd_unidade", "cd_especialidade"),
     "offering", ("espcampus", "espcod")),
    ("course_b.tpcs_cd", "course_b", ("tpcs_cd",), "course_type", ("tpcs_cd",)),
    ("course_module.ecur_cd", "course_module", ("ecur_cd",), "course_b", ("ecur_cd",)),
    ("module_history.modu_cd", "module_history", ("modu_cd",), "course_module", ("modu_cd",)),
    ("module_history.tpof_cd", "module_history", ("tpof_cd",), "offer_type", ("tpof_cd",)),
)


def orphan_reference_report(raw: RawSource) -> DataFrame:
    """Per foreign key: child rows, NULL references, orphan rows and orphan values."""
    parts = []
    for label, child, ccols, parent, pcols in REFERENCES:
        keys = [f"_k{i}" for i in range(len(ccols))]
        # Child rows are first reduced to (reference value, rows), then matched once.
        c = (
            raw.table(child)
            .select(*[F.col(a).alias(k) for a, k in zip(ccols, keys)])
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        p = (
            raw.table(parent)
            .select(*[F.col(a).alias(k) for a, k in zip(pcols, keys)])
            .distinct()
            .withColumn("_parent", F.lit(True))
        )
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        j = c.join(p, keys, "left").withColumn("_null", any_null)
        orphan = ~F.col("_null") & F.col("_parent").isNull()
        parts.append(
            j.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(orphan).cast("bigint").alias("orphan_values"),
            ).select(F.lit(label).alias("reference"), "*")
        )
    return union_all(parts)


# ---------------------------------------------------------------------------------------
# Row screening and deduplication.

QUARANTINE_COLUMNS = ("espcod", "espcampus", "tp_oper", "dt_atlz", "espduracao", "espcodmec", "batch_date")


def screen_offerings(offering: DataFrame) -> DataFrame:
    """Offering rows with the reasons, if any, that they cannot be loaded."""
    def present(c: str):
        return F.col(c).isNotNull() & ~is_blank(c)

    reasons = F.array_compact(
        F.array(
            F.when(change_time("dt_atlz").isNull(), F.lit("bad_time")),
            F.when(present("espduracao") & decimal_number("espduracao").isNull(), F.lit("bad_duration")),
            F.when(present("espcodmec") & whole_number("espcodmec").isNull(), F.lit("bad_mec")),
            F.when(~F.coalesce(F.col("tp_oper").isin("I", "U", "D"), F.lit(False)), F.lit("bad_op")),
        )
    )
    return offering.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)


def write_screened(offering: DataFrame, path: str) -> DataFrame:
    """Write screened rows, whole, split into ``quarantined=true`` (the quarantine table) and
    ``quarantined=false`` (loadable rows) in one pass; return both as stored."""
    screened = screen_offerings(offering)
    screened.write.partitionBy("quarantined").mode("errorifexists").parquet(path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in screened.schema.fields])
    return offering.sparkSession.read.schema(schema).parquet(path)


def load_screened(raw: RawSource, path: str, target: str, run_id: int, load_ts: dt.datetime) -> DataFrame:
    """Screen all offering rows, then save an entity run of those that can be loaded.

    Quarantined rows wait in ``<path>/quarantined=true`` with their reasons. Returns the screened rows.
    """
    screened = write_screened(raw.offering, path)
    loadable = screened.where("NOT quarantined")
    rows = incremental_entity(loadable, raw.crosswalk, raw.course_a, raw.coordinator, raw.code_map)
    save_run(rows, target, SOURCE_A_ID, run_id, load_ts)
    return screened


DEDUP_TABLES = ("offering", "crosswalk", "course_a", "coordinator", "course_b", "course_module", "module_history")


def exact_dedup(raw: RawSource, out_root: str) -> DataFrame:
    """Write every versioned table without exact repeats; report rows before and after."""
    parts = []
    for t in DEDUP_TABLES:
        src = raw.table(t)
        src.dropDuplicates().write.mode("errorifexists").parquet(f"{out_root}/{t}")
        written = raw.spark.read.parquet(f"{out_root}/{t}")
        # Both counts in one aggregation over the raw and the written rows.
        tagged = src.select(F.lit(True).alias("_raw")).unionByName(
            written.select(F.lit(False).alias("_raw"))
        )
        parts.append(
            tagged.agg(
                F.count_if("_raw").alias("rows_before"), F.count_if(~F.col("_raw")).alias("rows_after")
            ).select(
                F.lit(t).alias("table_name"), "rows_before", "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("removed"),
            )
        )
    return union_all(parts)


# ---------------------------------------------------------------------------------------
# Dictionaries.

# (source column label, table, column, dictionary)
CODE_SOURCES = (
    ("offering.espcampus", "offering", "espcampus", "campus"),
    ("offering.espturno", "offering", "espturno", "shift"),
    ("course_b.ecur_tp_turno", "course_b", "ecur_tp_turno", "shift"),
    ("offering.espmodalidade", "offering", "espmodalidade", "mode"),
    ("offer_type.tpof_ds", "offer_type", "tpof_ds", "mode"),
)


def _code_rows(raw: RawSource, with_batch: bool) -> DataFrame:
    parts = []
    for label, table, column, map_name in CODE_SOURCES:
        cols = [F.lit(label).alias("source_column"), F.col(column).alias("raw_code"),
                F.lit(map_name).alias("map_name")]
        if with_batch:
            cols.append(F.col("batch_date"))
        parts.append(raw.table(table).select(*cols))
    return union_all(parts)


def _with_labels(df: DataFrame, code_map: DataFrame) -> DataFrame:
    d = code_map.select(F.col("map_name").alias("_m"), F.col("code").alias("_c"), "label").dropDuplicates(["_m", "_c"])
    cond = (df["map_name"] == d["_m"]) & df["raw_code"].eqNullSafe(d["_c"])
    return df.join(d, cond, "left").withColumn("mapped", F.col("_m").isNotNull()).drop("_m", "_c")


def code_map_coverage(raw: RawSource) -> DataFrame:
    """Every raw code (NULL included) of the coded columns, its frequency and its label."""
    counts = (
        _code_rows(raw, False)
        .groupBy("source_column", "raw_code", "map_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _with_labels(counts, raw.code_map).select(
        "source_column", "raw_code", "map_name", "rows", "mapped", "label"
    )


def dictionary_drift(raw: RawSource) -> DataFrame:
    """Unmapped non-NULL raw codes: first and last batch, batch days and rows."""
    per_day = (
        _code_rows(raw, True)
        .where(F.col("raw_code").isNotNull())
        .groupBy("source_column", "raw_code", "map_name", "batch_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unmapped = _with_labels(per_day, raw.code_map).where(~F.col("mapped"))
    return unmapped.groupBy("source_column", "raw_code").agg(
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def campus_dimension(offering: DataFrame, code_map: DataFrame) -> DataFrame:
    """Campus dimension: raw campus codes of offerings and the campus dictionary."""
    seen = offering.groupBy(F.col("espcampus").alias("raw_campus")).agg(
        F.count(F.lit(1)).alias("offering_rows")
    )
    listed = (
        code_map.where(F.col("map_name") == "campus")
        .select(F.col("code").alias("raw_campus"))
        .where(F.col("raw_campus").isNotNull())
        .distinct()
    )
    codes = seen.join(listed, "raw_campus", "full_outer")
    codes = CodeMaps(code_map).label(codes, "raw_campus", "campus", "CD_UNIDADE")
    return codes.select(
        "raw_campus",
        "CD_UNIDADE",
        F.md5(F.concat_ws("-", F.lit(str(SOURCE_A_ID)), F.col("CD_UNIDADE"))).alias("ID_UNIDADE"),
        F.coalesce("offering_rows", F.lit(0)).cast("bigint").alias("offering_rows"),
    )


# ---------------------------------------------------------------------------------------
# Feed monitoring.


def freshness_report(raw: RawSource) -> DataFrame:
    """Per table: newest batch, newest change time, rows of the newest batch, lag in days."""
    parts = []
    for t in ("offering", "crosswalk", "course_a", "coordinator", "course_b", "course_module",
              "module_history", "offer_type", "course_type"):
        per_day = (
            raw.table(t)
            .select("batch_date", change_time(TIME_COLUMN[t]).alias("_t"))
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_t").alias("_t"))
        )
        parts.append(
            per_day.agg(
                F.max("batch_date").alias("last_batch"),
                F.max("_t").alias("last_change"),
                F.max_by("_n", "batch_date").cast("bigint").alias("rows_last_batch"),
            ).select(
                F.lit(t).alias("table_name"), "last_batch", "last_change", "rows_last_batch",
                F.datediff("last_batch", utc_day("last_change")).alias("lag_days"),
            )
        )
    return union_all(parts)


def daily_change_volume(raw: RawSource) -> DataFrame:
    """Rows, distinct rows and late rows per table, batch day and operation."""
    parts = []
    for t in DEDUP_TABLES:
        df = raw.table(t)
        op = F.col("tp_oper") if "tp_oper" in df.columns else F.lit(None).cast("string")
        # Identical rows are counted together first; distinct rows are then the groups.
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        day = utc_day(change_time(TIME_COLUMN[t]))
        late = (
            (F.col("batch_date") != F.lit(INITIAL_LOAD))
            & (day < F.date_sub("batch_date", 1))
        )
        parts.append(
            rows.select("batch_date", op.alias("tp_oper"), "_n", F.coalesce(late, F.lit(False)).alias("_late"))
            .groupBy("batch_date", "tp_oper")
            .agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("late_rows"),
            )
            .select(F.lit(t).alias("table_name"), "batch_date", "tp_oper", "rows", "distinct_rows", "late_rows")
        )
    return union_all(parts)


def late_arrival_report(offering: DataFrame) -> DataFrame:
    """Offering versions that landed after a newer version of the same key had landed.

    The newest change time per (key, landing day) is reduced first, so the running
    maximum over earlier days is a window over at most one row per day and key, however
    many versions a hot key has; rows are then matched to their day's value by an
    equi-join.
    """
    key = ["espcampus", "espcod"]
    v = offering.select(*key, "batch_date", change_time("dt_atlz").alias("change_time"))
    v = v.where(F.col("change_time").isNotNull())
    per_day = v.groupBy(*key, "batch_date").agg(F.max("change_time").alias("_day_max"))
    earlier = Window.partitionBy(*key).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*key, "batch_date", F.max("_day_max").over(earlier).alias("newest_before"))
    return (
        v.join(per_day, [*key, "batch_date"])
        .where(F.col("newest_before") > F.col("change_time"))
        .select(
            "espcod", "espcampus", "batch_date", "change_time", "newest_before",
            F.datediff("batch_date", utc_day("change_time")).alias("lag_days"),
        )
    )


VERSION_KEYS = (
    ("offering", ("espcampus", "espcod")),
    ("course_a", ("curcod",)),
    ("coordinator", ("corcod",)),
    ("course_b", ("ecur_cd",)),
    ("course_module", ("modu_cd",)),
)


def version_count_profile(raw: RawSource) -> DataFrame:
    """How many keys have 1, 2, ... versions, per versioned table."""
    parts = []
    for t, keys in VERSION_KEYS:
        per_key = raw.table(t).groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
        parts.append(
            per_key.groupBy("versions")
            .agg(F.count(F.lit(1)).alias("keys"))
            .select(F.lit(t).alias("table_name"), "versions", "keys",
                    (F.col("keys") * F.col("versions")).alias("rows"))
        )
    return union_all(parts)


def column_null_profile(raw: RawSource) -> DataFrame:
    """NULL, blank, distinct and length profile of every column of the ten raw tables.

    Each table is unpivoted to (column, value) pairs and reduced per pair with partial
    aggregation; one more small aggregation gives the per-column figures.
    """
    parts = []
    for t in RAW_TABLES:
        df = raw.table(t)
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        pairs = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v"),
                                 F.lit(f.name in text).alias("txt"))
                        for f in df.schema.fields
                    ]
                )
            ).alias("p")
        ).select("p.*")
        per_value = pairs.groupBy("c", "v", "txt").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.groupBy("c").agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.sum(F.when(F.col("txt") & is_blank("v"), F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
                F.count("v").cast("bigint").alias("distinct_values"),
                F.max(F.when(F.col("txt"), F.char_length("v"))).cast("int").alias("max_length"),
            ).select(F.lit(t).alias("table_name"), F.col("c").alias("column_name"), "rows", "nulls",
                     "blanks", "distinct_values", "max_length")
        )
    return union_all(parts)


# ---------------------------------------------------------------------------------------
# Source A courses and coordinators.


def coordinator_change_log(course_a: DataFrame, coordinator: DataFrame) -> DataFrame:
    """Each change of a course's coordinator, oldest first, with the new coordinator's name.

    Versions are cut into ordered pieces so a course with a large share of the rows is
    handled by many tasks; each version is compared with its predecessor in its piece, and
    a piece's first version with the last one of the course's previous piece.
    """
    v = with_change_time(course_a, "course_a").where(F.col("change_time").isNotNull()).dropDuplicates()
    spec = ["change_time desc", "batch_date desc", *COURSE_A_TIES] + [
        c for c in v.columns if c != "curcod"
    ]
    asc = _reversed(spec)
    pieces = ordered_pieces(v, ["curcod"], asc)
    w = Window.partitionBy("_piece", "curcod").orderBy(*asc)
    local = pieces.select("*", F.row_number().over(w).alias("_pos"), F.lag("corcod").over(w).alias("_prev"))
    last = local.groupBy("_piece", "curcod").agg(F.max_by(F.struct("corcod"), "_pos").alias("_last"))
    carry = last.select(
        "_piece", "curcod", F.lag("_last").over(Window.partitionBy("curcod").orderBy("_piece")).alias("_carry")
    )
    local = local.join(carry, ["_piece", "curcod"])
    first = (F.col("_pos") == 1) & F.col("_carry").isNull()
    old = F.when(F.col("_pos") == 1, F.col("_carry.corcod")).otherwise(F.col("_prev"))
    changes = local.withColumn("old_corcod", old).where(
        ~first & ~F.col("corcod").eqNullSafe(F.col("old_corcod"))
    )
    names = coordinator_latest(coordinator).select(
        F.col("corcod").alias("_c"), F.col("cornomechefe").alias("new_name")
    )
    return changes.join(names, changes["corcod"] == names["_c"], "left").select(
        "curcod", F.col("change_time").alias("changed_at"), "old_corcod",
        F.col("corcod").alias("new_corcod"), "new_name",
    )


def _reversed(spec):
    out = []
    for item in spec:
        name, _, direction = item.partition(" ")
        c = F.col(name)
        out.append(c.asc_nulls_first() if direction.strip() == "desc" else c.desc_nulls_first())
    return out


# ---------------------------------------------------------------------------------------
# Source B courses.


def _course_offer_pairs(course_module: DataFrame, module_history: DataFrame) -> DataFrame:
    m = course_module.select("ecur_cd", "modu_cd").distinct()
    h = module_history.select("modu_cd", "tpof_cd").distinct()
    return m.join(h, "modu_cd").select("ecur_cd", "tpof_cd").distinct()


def course_offer_types(
    course_b: DataFrame,
    course_module: DataFrame,
    module_history: DataFrame,
    offer_type: DataFrame,
    code_map: DataFrame,
) -> DataFrame:
    """Offer types and standard delivery modes of every current source B course."""
    courses = course_b_latest(course_b).where(F.col("tp_oper") != "D").select("ecur_cd")
    descr = CodeMaps(code_map).label(
        offer_type_latest(offer_type).select("tpof_cd", "tpof_ds"), "tpof_ds", "mode", "mode_label"
    )
    pairs = _course_offer_pairs(course_module, module_history).join(descr, "tpof_cd", "left")
    per_course = pairs.groupBy("ecur_cd").agg(
        F.array_sort(F.collect_set("tpof_cd")).alias("offer_types"),
        F.array_sort(F.collect_set("mode_label")).alias("modes"),
        F.count_if(F.col("mode_label").isNull()).alias("unmapped"),
    )
    return courses.join(per_course, "ecur_cd", "left").select(
        "ecur_cd",
        F.coalesce("offer_types", F.array().cast("array<bigint>")).alias("offer_types"),
        F.coalesce("modes", F.array().cast("array<string>")).alias("modes"),
        F.coalesce("unmapped", F.lit(0)).cast("bigint").alias("unmapped"),
    )


TOUCH_ORDER = ("course_b", "course_type", "course_module", "module_history", "offer_type")


def course_last_touch(raw: RawSource) -> DataFrame:
    """Latest change of each source B course across the five tables, and where it was."""
    def newest(t: str, key: str) -> DataFrame:
        return raw.table(t).groupBy(key).agg(F.max(change_time("dt_atlz")).alias("t"))

    cb = raw.course_b
    courses = cb.select("ecur_cd").distinct()
    t1 = newest("course_b", "ecur_cd").withColumnRenamed("t", "course_b")
    t2 = (
        cb.select("ecur_cd", "tpcs_cd").distinct().join(newest("course_type", "tpcs_cd"), "tpcs_cd")
        .groupBy("ecur_cd").agg(F.max("t").alias("course_type"))
    )
    t3 = newest("course_module", "ecur_cd").withColumnRenamed("t", "course_module")
    modules = raw.course_module.select("ecur_cd", "modu_cd").distinct()
    t4 = (
        modules.join(newest("module_history", "modu_cd"), "modu_cd")
        .groupBy("ecur_cd").agg(F.max("t").alias("module_history"))
    )
    t5 = (
        _course_offer_pairs(raw.course_module, raw.module_history)
        .join(newest("offer_type", "tpof_cd"), "tpof_cd")
        .groupBy("ecur_cd").agg(F.max("t").alias("offer_type"))
    )
    j = courses
    for part in (t1, t2, t3, t4, t5):
        j = j.join(part, "ecur_cd", "left")
    last = F.greatest(*TOUCH_ORDER)
    by = None
    for name in reversed(TOUCH_ORDER):
        cond = F.col(name) == last
        by = F.when(cond, F.lit(name)) if by is None else F.when(cond, F.lit(name)).otherwise(by)
    return j.select("ecur_cd", last.alias("last_change"), by.alias("touched_by"))


# ---------------------------------------------------------------------------------------
# Runs over a folder of raw tables.


def run_crosswalk_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return crosswalk_fanout_audit(raw.crosswalk, raw.offering)


def run_crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return crosswalk_conflicts(RawSource(spark, root).crosswalk)


def run_orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reference_report(RawSource(spark, root))


def run_raw_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "raw_row_quarantine")
    screened = load_screened(RawSource(spark, root), f"{work}/screened", f"{work}/target", DEFAULT_RUN_ID, DEFAULT_LOAD_TS)
    return screened.select(*QUARANTINE_COLUMNS, "reasons", "quarantined")


def run_raw_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return exact_dedup(RawSource(spark, root), work_dir(spark, "raw_exact_dedup"))


def run_code_map_coverage(spark: SparkSession, root: str) -> DataFrame:
    return code_map_coverage(RawSource(spark, root))


def run_dictionary_drift(spark: SparkSession, root: str) -> DataFrame:
    return dictionary_drift(RawSource(spark, root))


def run_campus_dimension(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return campus_dimension(raw.offering, raw.code_map)


def run_freshness_report(spark: SparkSession, root: str) -> DataFrame:
    return freshness_report(RawSource(spark, root))


def run_daily_change_volume(spark: SparkSession, root: str) -> DataFrame:
    return daily_change_volume(RawSource(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(RawSource(spark, root).offering)


def run_version_count_profile(spark: SparkSession, root: str) -> DataFrame:
    return version_count_profile(RawSource(spark, root))


def run_column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(RawSource(spark, root))


def run_coordinator_change_log(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return coordinator_change_log(raw.course_a, raw.coordinator)


def run_course_offer_types(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return course_offer_types(raw.course_b, raw.course_module, raw.module_history, raw.offer_type, raw.code_map)


def run_course_last_touch(spark: SparkSession, root: str) -> DataFrame:
    return course_last_touch(RawSource(spark, root))


# ---------------------------------------------------------------------------------------
# Result SQL (DuckDB dialect).

_CW_COMPLETE = "(SELECT * FROM crosswalk WHERE cd_unidade IS NOT NULL AND cd_especialidade IS NOT NULL)"

CROSSWALK_FANOUT_AUDIT_SQL = f"""
SELECT x.cd_unidade, x.cd_especialidade, x.crosswalk_rows, x.distinct_names, x.distinct_flags,
  coalesce(o.n, 0) AS offering_rows, coalesce(o.n, 0) * (x.crosswalk_rows - 1) AS extra_rows
FROM (SELECT cd_unidade, cd_especialidade, count(*) AS crosswalk_rows,
        count(DISTINCT ds_especialidade_mkt) AS distinct_names,
        count(DISTINCT fl_migrar) AS distinct_flags
      FROM {_CW_COMPLETE} GROUP BY ALL HAVING count(*) > 1) x
LEFT JOIN (SELECT espcampus, espcod, count(*) AS n FROM offering GROUP BY ALL) o
  ON o.espcampus = x.cd_unidade AND o.espcod = x.cd_especialidade
"""

CROSSWALK_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT cd_unidade, cd_especialidade,
    coalesce(list_sort(list(DISTINCT ds_especialidade_mkt) FILTER (ds_especialidade_mkt IS NOT NULL)), []::VARCHAR[]) AS names,
    coalesce(list_sort(list(DISTINCT fl_migrar) FILTER (fl_migrar IS NOT NULL)), []::VARCHAR[]) AS flags,
    count(*) AS rows
  FROM {_CW_COMPLETE} GROUP BY ALL)
WHERE len(names) >= 2 OR len(flags) >= 2
"""


def _orphan_sql(label, child, ccols, parent, pcols) -> str:
    any_null = " OR ".join(f"c.{a} IS NULL" for a in ccols)
    match = " AND ".join(f"p.{b} = c.{a}" for a, b in zip(ccols, pcols))
    orphan = f"NOT ({any_null}) AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})"
    value = ccols[0] if len(ccols) == 1 else f"({', '.join('c.' + a for a in ccols)})"
    value = value if len(ccols) > 1 else f"c.{value}"
    return (
        f"SELECT '{label}' AS reference, count(*) AS child_rows, "
        f"count(*) FILTER ({any_null}) AS null_refs, "
        f"count(*) FILTER ({orphan}) AS orphan_rows, "
        f"count(DISTINCT CASE WHEN {orphan} THEN {value} END) AS orphan_values FROM {child} c"
    )


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(_orphan_sql(*r) for r in REFERENCES)


def _reasons_sql() -> str:
    def present(c):
        return f"{c} IS NOT NULL AND NOT {blank_sql(c)}"

    return (
        "list_filter(["
        f"CASE WHEN {time_sql('dt_atlz')} IS NULL THEN 'bad_time' END, "
        f"CASE WHEN {present('espduracao')} AND {dec_sql('espduracao')} IS NULL THEN 'bad_duration' END, "
        f"CASE WHEN {present('espcodmec')} AND {int_sql('espcodmec')} IS NULL THEN 'bad_mec' END, "
        "CASE WHEN coalesce(tp_oper IN ('I', 'U', 'D'), false) THEN NULL ELSE 'bad_op' END"
        "], lambda x: x IS NOT NULL)"
    )


RAW_ROW_QUARANTINE_SQL = (
    f"SELECT {', '.join(QUARANTINE_COLUMNS)}, r AS reasons, len(r) > 0 AS quarantined "
    f"FROM (SELECT *, {_reasons_sql()} AS r FROM offering)"
)

RAW_EXACT_DEDUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS removed"
    for t in DEDUP_TABLES
)

_CODE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS source_column, {column} AS raw_code, '{m}' AS map_name, batch_date FROM {table}"
    for label, table, column, m in CODE_SOURCES
)

CODE_MAP_COVERAGE_SQL = f"""
SELECT r.source_column, r.raw_code, r.map_name, r.rows, m.map_name IS NOT NULL AS mapped, m.label
FROM (SELECT source_column, raw_code, map_name, count(*) AS rows FROM ({_CODE_ROWS_SQL}) GROUP BY ALL) r
LEFT JOIN code_map m ON m.map_name = r.map_name AND m.code IS NOT DISTINCT FROM r.raw_code
"""

DICTIONARY_DRIFT_SQL = f"""
SELECT source_column, raw_code, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
  count(DISTINCT batch_date) AS batches, count(*) AS rows
FROM ({_CODE_ROWS_SQL}) r
WHERE raw_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_map m WHERE m.map_name = r.map_name AND m.code = r.raw_code)
GROUP BY source_column, raw_code
"""

CAMPUS_DIMENSION_SQL = f"""
SELECT raw_campus, lbl AS CD_UNIDADE, {md5_sql(str(SOURCE_A_ID), 'lbl')} AS ID_UNIDADE,
  (SELECT count(*) FROM offering o WHERE o.espcampus = k.raw_campus) AS offering_rows
FROM (SELECT raw_campus, {label_sql('campus', 'raw_campus')} AS lbl
      FROM (SELECT espcampus AS raw_campus FROM offering
            UNION SELECT code FROM code_map WHERE map_name = 'campus' AND code IS NOT NULL)) k
"""

FRESHNESS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, max(batch_date) AS last_batch, max({time_sql(TIME_COLUMN[t])}) AS last_change,
  count(*) FILTER (batch_date = (SELECT max(batch_date) FROM {t})) AS rows_last_batch,
  CAST(max(batch_date) - CAST(max({time_sql(TIME_COLUMN[t])}) AS DATE) AS INTEGER) AS lag_days
FROM {t}"""
    for t in ("offering", "crosswalk", "course_a", "coordinator", "course_b", "course_module",
              "module_history", "offer_type", "course_type")
)


def _volume_sql(t: str) -> str:
    op = "tp_oper" if t != "crosswalk" else "CAST(NULL AS VARCHAR)"
    day = f"CAST({time_sql(TIME_COLUMN[t])} AS DATE)"
    return f"""SELECT '{t}' AS table_name, batch_date, {op} AS tp_oper, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} d WHERE d.batch_date = x.batch_date
     AND {'d.tp_oper IS NOT DISTINCT FROM x.tp_oper' if t != 'crosswalk' else 'true'})) AS distinct_rows,
  count(*) FILTER (batch_date <> DATE '{INITIAL_LOAD}' AND {day} < batch_date - INTERVAL 1 DAY) AS late_rows
FROM {t} x GROUP BY ALL"""


DAILY_CHANGE_VOLUME_SQL = " UNION ALL ".join(_volume_sql(t) for t in DEDUP_TABLES)

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT r.espcod, r.espcampus, r.batch_date, r.t AS change_time, max(s.t) AS newest_before,
  CAST(r.batch_date - CAST(r.t AS DATE) AS INTEGER) AS lag_days
FROM (SELECT row_number() OVER () AS rid, *, {time_sql('dt_atlz')} AS t FROM offering) r
JOIN (SELECT espcampus, espcod, batch_date, {time_sql('dt_atlz')} AS t FROM offering) s
  ON s.espcampus = r.espcampus AND s.espcod = r.espcod
 AND s.batch_date < r.batch_date AND s.t > r.t
WHERE r.t IS NOT NULL
GROUP BY r.rid, r.espcod, r.espcampus, r.batch_date, r.t
"""

VERSION_COUNT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, versions, count(*) AS keys, count(*) * versions AS rows "
    f"FROM (SELECT count(*) AS versions FROM {t} GROUP BY {', '.join(k)}) GROUP BY versions"
    for t, k in VERSION_KEYS
)


def _profile_sql(t: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, txt in columns:
        blanks = f"count(*) FILTER ({blank_sql(c)})" if txt else "0"
        mlen = f"max(length({c}))" if txt else "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, CAST({mlen} AS INTEGER) AS max_length FROM {t}"
        )
    return " UNION ALL ".join(parts)


_COURSE_A_REV = (
    "change_time ASC NULLS FIRST, batch_date ASC NULLS FIRST, corcod ASC NULLS FIRST, "
    "curdesc DESC NULLS FIRST, corcod DESC NULLS FIRST, curdesc DESC NULLS FIRST, "
    "tp_oper DESC NULLS FIRST, dt_atlz DESC NULLS FIRST, batch_date DESC NULLS FIRST, "
    "change_time DESC NULLS FIRST"
)

COORDINATOR_CHANGE_LOG_SQL = f"""
SELECT v.curcod, v.change_time AS changed_at, v.old_corcod, v.corcod AS new_corcod,
  r.cornomechefe AS new_name
FROM (SELECT *, lag(corcod) OVER w AS old_corcod, lag(1) OVER w IS NULL AS first
      FROM (SELECT DISTINCT *, {time_sql('dt_atlz')} AS change_time FROM course_a)
      WHERE change_time IS NOT NULL
      WINDOW w AS (PARTITION BY curcod ORDER BY {_COURSE_A_REV})) v
LEFT JOIN ({COORDINATOR_LATEST_SQL}) r ON r.corcod = v.corcod
WHERE NOT v.first AND v.corcod IS DISTINCT FROM v.old_corcod
"""

_PAIRS_SQL = (
    "(SELECT DISTINCT m.ecur_cd, h.tpof_cd FROM course_module m "
    "JOIN module_history h ON m.modu_cd = h.modu_cd)"
)

COURSE_OFFER_TYPES_SQL = f"""
WITH d AS (SELECT tpof_cd, {label_sql('mode', 'tpof_ds')} AS mode_label FROM ({OFFER_TYPE_LATEST_SQL})),
p AS (SELECT p.ecur_cd, p.tpof_cd, d.mode_label FROM {_PAIRS_SQL} p LEFT JOIN d ON d.tpof_cd = p.tpof_cd)
SELECT c.ecur_cd,
  coalesce((SELECT list_sort(list(DISTINCT p.tpof_cd)) FROM p WHERE p.ecur_cd = c.ecur_cd), []::BIGINT[]) AS offer_types,
  coalesce((SELECT list_sort(list(DISTINCT p.mode_label) FILTER (p.mode_label IS NOT NULL)) FROM p
            WHERE p.ecur_cd = c.ecur_cd), []::VARCHAR[]) AS modes,
  (SELECT count(*) FROM p WHERE p.ecur_cd = c.ecur_cd AND p.mode_label IS NULL) AS unmapped
FROM ({COURSE_B_LATEST_SQL}) c WHERE c.tp_oper <> 'D'
"""

COURSE_LAST_TOUCH_SQL = f"""
WITH c AS (SELECT DISTINCT ecur_cd FROM course_b),
t AS (
  SELECT ecur_cd, {time_sql('dt_atlz')} AS t, 1 AS pri FROM course_b
  UNION ALL SELECT b.ecur_cd, {time_sql('y.dt_atlz')}, 2 FROM (SELECT DISTINCT ecur_cd, tpcs_cd FROM course_b) b
    JOIN course_type y ON y.tpcs_cd = b.tpcs_cd
  UNION ALL SELECT ecur_cd, {time_sql('dt_atlz')}, 3 FROM course_module
  UNION ALL SELECT m.ecur_cd, {time_sql('h.dt_atlz')}, 4 FROM (SELECT DISTINCT ecur_cd, modu_cd FROM course_module) m
    JOIN module_history h ON h.modu_cd = m.modu_cd
  UNION ALL SELECT p.ecur_cd, {time_sql('f.dt_atlz')}, 5 FROM {_PAIRS_SQL} p JOIN offer_type f ON f.tpof_cd = p.tpof_cd
)
SELECT c.ecur_cd, max(t.t) AS last_change,
  CASE arg_min(t.pri, (-epoch_us(t.t), t.pri)) FILTER (t.t IS NOT NULL)
    WHEN 1 THEN 'course_b' WHEN 2 THEN 'course_type' WHEN 3 THEN 'course_module'
    WHEN 4 THEN 'module_history' WHEN 5 THEN 'offer_type' END AS touched_by
FROM c LEFT JOIN t ON t.ecur_cd = c.ecur_cd
GROUP BY c.ecur_cd
"""


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, [(c, typ == "string") for c, typ in cols]) for t, cols in RAW_SCHEMAS.items()
)
