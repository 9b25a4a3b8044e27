"""Histories, master courses, and corrections of the stored target, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from entityforge.operators.conform import stamp_load
from entityforge.operators.intervals import changes, overlay
from entityforge.plans.common import DEFAULT_LOAD_TS
from entityforge.plans.corrections import deleted_names, erase_names, refresh_lookups
from entityforge.plans.lookup_store import CourseLookupStore, course_lookup
from entityforge.plans.master import course_master_groups, repaired_crosswalk
from entityforge.plans.reports import load_screened
from entityforge.plans.summaries import distinct_keys_over_runs, store_summaries
from entityforge.sources.layouts import read_layouts
from entityforge.sources.raw import RAW_TABLES, RawSource, declared, read_table
from entityforge.sources.sinks import read_entity, write_entity
from entityforge.sources.versioned import VersionedTarget
from tests.golden import write_tables

START = dt.datetime(2020, 1, 1)


def merged(states: dict[int, object]) -> list[tuple]:
    """Longest intervals of equal values, from values by hour."""
    out = []
    for at in sorted(states):
        if not out or out[-1][1] != states[at]:
            out.append((at, states[at]))
    return [(a, v, out[i + 1][0] if i + 1 < len(out) else None) for i, (a, v) in enumerate(out)]


def hours(ts: dt.datetime | None) -> int | None:
    return None if ts is None else int((ts - START).total_seconds() // 3600)


def test_equal_neighbours_merge_across_stretches_of_time(spark):
    dice = random.Random(3)
    states = {k: {dice.randrange(9000): dice.choice([None, 1, 2]) for _ in range(n)} for k, n in ((1, 400), (2, 1), (3, 6))}
    states[4] = {h: 7 for h in range(0, 9000, 500)}  # never changes, over a year
    rows = [(k, START + dt.timedelta(hours=h), v) for k, s in states.items() for h, v in s.items()]
    found = changes(spark.createDataFrame(rows, "k int, at timestamp, v int"), ["k"], "at", ["v"]).collect()
    expected = sorted(((k, *i) for k, s in states.items() for i in merged(s)), key=str)
    assert sorted(((r.k, hours(r.valid_from), r.v, hours(r.valid_to)) for r in found), key=str) == expected


def test_merging_deals_out_its_rows_once(spark):
    rows = spark.range(9).selectExpr("id % 3 AS k", "timestamp_seconds(id) AS at", "id AS v")
    plan = changes(rows, ["k"], "at", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Range") == 1


def test_overlay_cuts_intervals_and_keeps_times_without_a_match(spark):
    def intervals(rows: list[tuple]):
        moments = [(k, *[None if h is None else START + dt.timedelta(hours=h) for h in (a, b)], v) for k, a, b, v in rows]
        return spark.createDataFrame(moments, "k int, valid_from timestamp, valid_to timestamp, v string")

    left = intervals([(1, 0, 10, "a"), (1, 10, None, "b"), (2, 0, None, "c"), (None, 0, None, "d")])
    right = intervals([(1, 5, 12, "x"), (1, 12, None, "y"), (None, 0, None, "z")]).withColumnRenamed("v", "w")
    found = {(r.k, hours(r.valid_from), hours(r.valid_to), r.v, r.w) for r in overlay(left, right, [("k", "k")], ["w"]).collect()}
    assert found == {
        (1, 0, 5, "a", None), (1, 5, 10, "a", "x"), (1, 10, 12, "b", "x"), (1, 12, None, "b", "y"), (2, 0, None, "c", None), (None, 0, None, "d", None),
    }


def test_names_chain_courses_of_both_sources_into_one_group(spark):
    a = spark.createDataFrame([(5, "Law"), (5, "DIREITO "), (6, "Other"), (7, None), (8, " ")] + [(i, "Common") for i in range(100, 160)], "curcod long, curdesc string")
    b = spark.createDataFrame([(1, "direito"), (1, "Justiça"), (2, "justica"), (3, "common")], "ecur_cd long, ecur_nm string")
    found = {(r.source, r.course_code): (r.master_source, r.master_code, r.courses) for r in course_master_groups(a, b).collect()}
    assert len(found) == 67
    assert {found["A", 5], found["B", 1], found["B", 2]} == {("A", 5, 3)}
    assert found["B", 3] == found["A", 159] == ("A", 100, 61)
    assert [found["A", i] for i in (6, 7, 8)] == [("A", i, 1) for i in (6, 7, 8)]


def test_crosswalk_keys_are_repaired_only_when_one_campus_fits(spark):
    offering = spark.createDataFrame([("CAM1", 1), ("CAM1", 1), ("CAM2", 2), ("CAM3", 2), ("cam3", 2), ("CAM4", 4)], "espcampus string, espcod long")
    cases = [("CAM1", 1, "CAM1", "none"), (" cam2", 2, "CAM2", "spelling"), ("Cam3", 2, "Cam3", "failed"), ("cam3", 2, "cam3", "none"), ("CAM9", 2, "CAM9", "failed"),
             ("CAM9", 4, "CAM4", "code"), (None, 4, "CAM4", "code"), (None, 2, None, "failed"), ("CAM1", None, "CAM1", "failed"), ("CAM1", 9, "CAM1", "failed")]
    rows = spark.createDataFrame([(c[0], c[1]) for c in cases], "cd_unidade string, cd_especialidade long")
    rows = rows.withColumns({c: F.lit("x") for c in ("ds_especialidade_mkt", "fl_migrar", "dt_insr", "batch_date")})
    found = {(r.raw_unidade, r.cd_especialidade, r.cd_unidade, r.repair) for r in repaired_crosswalk(rows, offering).collect()}
    assert found == set(cases)


def files_with(folder: str, name: str) -> list[Path]:
    return [f for f in Path(folder).rglob("*.parquet") if name in pq.ParquetFile(f).read(["DS_COORDENADOR_CURSO"]).column(0).to_pylist()] if Path(folder).exists() else []


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_names_of_deleted_coordinators_cover_all_their_versions(spark):
    rows = [(1, "Old", "I", "01/01/2020 00:00:00"), (1, "New", "D", "01/02/2020 00:00:00"), (1, " ", "U", None), (2, "Stays", "D", "01/01/2020 00:00:00"),
            (2, "Stays", "U", "01/03/2020 00:00:00")]
    df = spark.createDataFrame(rows, "corcod long, cornomechefe string, tp_oper string, dt_atlz string").withColumn("batch_date", F.lit(dt.date(2024, 1, 1)))
    assert {r.name for r in deleted_names(df).collect()} == {"Old", "New"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return RawSource(spark, write_tables(spark, str(tmp_path_factory.mktemp("golden"))))


class Later(RawSource):
    """The made-up tables with further rows."""

    def __init__(self, raw: RawSource, **more):
        super().__init__(raw.spark, raw.root)
        self.more = more

    def table(self, name: str):
        df = super().table(name)
        for row in self.more.get(name, ()):
            df = df.unionByName(self.spark.createDataFrame([row], ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in row)), allowMissingColumns=True)
        return df


def test_refresh_returns_nothing_unless_an_entity_row_changes(golden, tmp_path):
    def coordinator(name: str) -> dict:
        return {"corcod": 12, "cornomechefe": name, "tp_oper": "U", "dt_atlz": "01/01/2023 00:00:00", "batch_date": dt.date(2024, 1, 2)}

    day = dt.date(2024, 1, 2)
    same = refresh_lookups(Later(golden, coordinator=[coordinator("Coord 2")]), str(tmp_path / "t"), str(tmp_path / "a"), 5, DEFAULT_LOAD_TS, day)
    assert same.isEmpty()
    renamed = refresh_lookups(Later(golden, coordinator=[coordinator("Renamed")]), str(tmp_path / "t"), str(tmp_path / "b"), 5, DEFAULT_LOAD_TS, day)
    assert [(r.espcampus, r.CD_CURSO, r.DS_COORDENADOR_CURSO) for r in renamed.collect()] == [("C1", "101", "Renamed")]
    assert [(r.CD_CURSO, r.ID_EXECUCAO) for r in read_entity(golden.spark, str(tmp_path / "t")).collect()] == [("101", 5)]


def test_loadable_rows_reach_the_entity_and_others_wait(golden, tmp_path):
    screened = load_screened(golden, str(tmp_path / "screened"), str(tmp_path / "target"), 4, DEFAULT_LOAD_TS).collect()
    assert {r.espcod: r.reasons for r in screened if r.quarantined} == {103: ["bad_time", "bad_mec"]}
    assert {r.CD_CURSO for r in read_entity(golden.spark, str(tmp_path / "target")).collect()} == {"101", "102", "104"}


def test_lookup_store_grows_by_changes_and_joins_without_a_shuffle(spark, small_dir, tmp_path):
    raw, day = RawSource(spark, small_dir), F.col("batch_date")
    store = CourseLookupStore(spark, "course_lookup_test", str(tmp_path / "store"), buckets=4)
    try:
        for until in ("2024-01-01", "2024-03-15", "2024-06-30", "2024-06-30"):
            store.apply(raw.course_a.where(day <= until), raw.coordinator.where(day <= until))
            expected = course_lookup(raw.course_a.where(day <= until), raw.coordinator.where(day <= until))
            assert same_rows(store.read(), expected)
        courses, rows = store.read().count(), spark.table(store.table).count()
        assert courses < rows < 2 * courses
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = raw.offering.join(store.read(), "curcod", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(curcod") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE IF EXISTS {store.table}")


def test_key_estimates_come_from_sketches_and_a_repeated_run_counts_once(spark, tmp_path):
    def run(day: int, keys: range):
        return spark.createDataFrame([(f"c{k}", "u", 2024, 1, day) for k in keys], "ID_CURSO string, ID_UNIDADE string, year int, month int, day int")

    path = str(tmp_path / "sketches")
    for day, keys in ((1, range(3000)), (2, range(1000, 5000)), (2, range(1000, 5000)), (31, range(4000, 4500))):
        store_summaries(run(day, keys), path)
    found = distinct_keys_over_runs(spark.read.schema("keys binary, batch_date date").parquet(path)).orderBy("batch_date").collect()
    exact = [(3000, 3000, 3000), (4000, 5000, 5000), (500, 4000, 5000)]
    assert len(found) == 3 and all(abs(got / want - 1) < 0.05 for r, e in zip(found, exact) for got, want in zip(r[1:], e))


def test_files_of_other_layouts_are_read_or_refused_by_column(spark, tmp_path):
    """The files are made up for the test, two of them broken."""
    day = F.lit(dt.date(2024, 1, 1))
    good = spark.range(2).select(F.col("id").cast("string").alias("ESPCOD"), F.lit("C").alias("espcampus"), F.lit(None).cast("string").alias("dt_atlz"),
                                 F.lit("I").alias("tp_oper"), day.alias("batch_date"), F.lit(1).alias("note"))
    read = lambda folder: read_layouts(spark, str(tmp_path / folder), declared("offering"), RAW_TABLES["offering"])
    good.write.parquet(str(tmp_path / "a/day=1"))
    good.withColumn("ESPCOD", F.lit(7).cast("int")).drop("note").write.parquet(str(tmp_path / "a/day=2"))
    assert sorted((r.espcod, r.espcampus, r.curcod) for r in read("a").collect()) == [(0, "C", None), (1, "C", None), (7, "C", None), (7, "C", None)]
    good.withColumn("espcod", F.lit("12x")).write.parquet(str(tmp_path / "b/day=1"))
    with pytest.raises(Exception, match="column espcod: '12x' is no bigint"):
        read("b").collect()
    good.write.parquet(str(tmp_path / "c/day=1"))
    good.drop("tp_oper").write.parquet(str(tmp_path / "c/day=2"))
    with pytest.raises(ValueError, match="tp_oper"):
        read("c")


def test_declared_types_hold_for_plain_reads(spark, tmp_path):
    """The stored code is text where the schema says number."""
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("x", 1)], "espcod string, other int").write.parquet(path)
    assert read_table(spark, path, ["espcod"], "espcod string, espdesc string").collect() == [("x", None)]
    with pytest.raises(Exception, match="espcod"):
        read_table(spark, path, ["espcod"], declared("offering")).collect()


def test_erasure_leaves_the_targets_rows_where_they_lie(spark, tmp_path, monkeypatch):
    # Made-up rows of one run; Ann has left.
    rows = spark.createDataFrame([("1", "Ann"), ("2", "Bo")], "CD_CURSO string, DS_COORDENADOR_CURSO string")
    target = VersionedTarget(spark, str(tmp_path / "target"))
    target.replace(stamp_load(rows, 1, DEFAULT_LOAD_TS))
    moves = []

    def write(df, path, mode, partition_by, rebalance=False):
        moves.append(rebalance or "Exchange hashpartitioning" in df._jdf.queryExecution().executedPlan().toString())
        write_entity(df, path, mode, partition_by, rebalance)

    monkeypatch.setattr("entityforge.sources.versioned.write_entity", write)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = erase_names(target, spark.createDataFrame([("Ann",)], "name string")).collect()
    finally:
        spark.conf.set(limit, before)
    assert {(r.CD_CURSO, r.DS_COORDENADOR_CURSO) for r in found} == {("1", None), ("2", "Bo")}
    assert moves and not any(moves)
