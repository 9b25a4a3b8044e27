"""Properties of the version operators and plan shapes of the jobs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entityforge.operators.versions import keep_latest, latest_order
from entityforge.plans.loads import incremental_rows
from entityforge.plans.source_a import full_entity
from entityforge.plans.source_b import latest_offer_entity
from entityforge.sources.raw import RawSource
from tests.oracle import rows_of_spark

TIMES = st.one_of(
    st.none(),
    st.sampled_from(["01/02/2020 10:00:00", "01/02/2020 10:00:00.500", "12/31/2019 23:59:59", "junk", ""]),
)
ROWS = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(["a", "b", None]),
        TIMES,
        st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
    ),
    min_size=1,
    max_size=25,
)
SCHEMA = "k int, v string, dt_atlz string, batch_date date"


def _latest(df):
    from entityforge.functions import change_time

    v = df.withColumn("change_time", change_time("dt_atlz"))
    return keep_latest(v, ["k"], latest_order(ties=["v"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_keep_latest_is_independent_of_order_and_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(rows_of_spark(_latest(df)), key=repr)
    b = sorted(rows_of_spark(_latest(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3))), key=repr)
    assert a == b
    once = _latest(df).drop("change_time")
    assert sorted(rows_of_spark(_latest(once)), key=repr) == a
    assert len(a) == len({r[0] for r in rows})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_entity_plans_stay_native(spark, small_dir):
    raw = RawSource(spark, small_dir)
    plans = [
        _plan(full_entity(raw.offering, raw.crosswalk, raw.course_a, raw.coordinator, raw.code_map)),
        _plan(incremental_rows(raw, dt.date(2024, 1, 1))),
        _plan(latest_offer_entity(raw.course_b, raw.course_type, raw.course_module, raw.module_history,
                                  raw.offer_type, raw.code_map)),
    ]
    for p in plans:
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_latest_offer_limits_each_group_before_the_shuffle(spark, small_dir):
    raw = RawSource(spark, small_dir)
    df = latest_offer_entity(raw.course_b, raw.course_type, raw.course_module, raw.module_history,
                             raw.offer_type, raw.code_map)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_batch_read_prunes_to_one_day(spark, tmp_path, small_dir):
    from entityforge.sources.raw import read_batch

    src = spark.read.parquet(f"{small_dir}/offering.parquet")
    src.write.partitionBy("batch_date").parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed"))
    day = read_batch(landed, dt.date(2024, 1, 1))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    assert day.count() == src.where(F.col("batch_date") == F.lit(dt.date(2024, 1, 1))).count()
    assert read_batch(landed, dt.date(2030, 1, 1)).count() == 0


def test_entity_build_is_independent_of_partitioning(spark, small_dir):
    raw = RawSource(spark, small_dir)

    def build(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(rows_of_spark(latest_offer_entity(
                raw.course_b, raw.course_type, raw.course_module, raw.module_history,
                raw.offer_type, raw.code_map)), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert build(1) == build(13)


def test_spread_numbering_equals_window_numbering_on_a_hot_key(spark):
    from entityforge.operators.versions import rank_versions, rank_versions_spread

    # Made-up rows: key 1 holds most rows, with exact repeats and tied times.
    rows = [(1 if i % 4 else (i % 7), f"v{i % 13}", f"01/{1 + i % 28:02d}/2020 10:00:00", dt.date(2024, 1, 1 + i % 3))
            for i in range(1200)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, SCHEMA)
    order = ["dt_atlz desc", "batch_date desc", "v"]
    a = sorted(rows_of_spark(rank_versions(df, ["k"], order)), key=repr)
    b = sorted(rows_of_spark(rank_versions_spread(df, ["k"], order, partitions=9)), key=repr)
    assert a == b


def test_history_is_the_same_in_one_piece_or_many(spark):
    from entityforge.plans.state import scd2_history
    from entityforge.sources.raw import RAW_SCHEMAS

    ddl = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS["offering"])
    # Made-up versions: one campus and code hold most rows, with runs of equal versions,
    # exact repeats, replays in later batches and unparseable times.
    rows = []
    for i in range(900):
        code = 1 if i % 5 else 2 + i % 3
        rows.append((
            code, "CAM900", 10, f"Course {i // 40}", None, "MN"[i // 90 % 2], "P", str(12 + i // 120), None,
            "BACHARELADO", None, None, None, "A", "UD"[i // 300 % 2] if i % 97 else "I",
            f"{1 + i // 84 % 12:02d}/{1 + i % 28:02d}/20{19 + i // 300} 0{i % 10}:00:00" if i % 53 else "junk",
            dt.date(2024, 1, 1 + i % 2),
        ))
    rows += rows[:40]
    df = spark.createDataFrame(rows, ddl)

    def build(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(rows_of_spark(scd2_history(df)), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    one = build(1)
    assert one == build(9)
    assert sum(1 for r in one if r[-1]) <= 4


def test_change_log_is_the_same_in_one_piece_or_many(spark):
    from entityforge.plans.reports import coordinator_change_log

    # Made-up course versions: course 1 holds most rows, its coordinator changes back and
    # forth, with NULL coordinators, repeats and unparseable times.
    rows = [
        (1 if i % 6 else 2, [7, 8, None][i // 25 % 3], f"C{i % 3}", "U",
         f"{1 + i // 28 % 12:02d}/{1 + i % 28:02d}/2020 10:00:00" if i % 41 else None, dt.date(2024, 1, 1))
        for i in range(700)
    ]
    rows += rows[:30]
    courses = spark.createDataFrame(rows, "curcod bigint, corcod bigint, curdesc string, tp_oper string, dt_atlz string, batch_date date")
    coords = spark.createDataFrame([(7, "Seven", "I", None, dt.date(2024, 1, 1))], "corcod bigint, cornomechefe string, tp_oper string, dt_atlz string, batch_date date")

    def build(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(rows_of_spark(coordinator_change_log(courses, coords)), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    one = build(1)
    assert one and one == build(7)
