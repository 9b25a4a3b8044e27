"""Sinks and restarts: shared targets, rerun-safe loads, resumable backfill and state,
compaction and the quality gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from entityforge.plans.common import DEFAULT_LOAD_TS, SOURCE_A_ID, SOURCE_B_ID
from entityforge.plans.loads import incremental_rows, load_incremental, load_latest_offer, save_run
from entityforge.plans.state import CurrentStateStore, live, state_until
from entityforge.sources.raw import RawSource
from entityforge.sources.sinks import read_entity
from tests.oracle import rows_of_spark


def _multiset(df):
    return sorted(rows_of_spark(df), key=repr)


def test_two_batch_days_stay_side_by_side_in_one_target(spark, odd_dir, tmp_path):
    raw, target = RawSource(spark, odd_dir), str(tmp_path / "entity")
    days = [r[0] for r in raw.offering.select("batch_date").where("batch_date is not null").distinct().orderBy("batch_date").limit(2).collect()]
    loaded = [load_incremental(raw, target, run, DEFAULT_LOAD_TS, day)[0].count() for run, day in enumerate(days)]
    assert len(days) == 2 and min(loaded) > 0
    assert read_entity(spark, target).count() == sum(loaded)


def test_shared_target_keeps_each_source_apart(spark, odd_dir, tmp_path):
    raw = RawSource(spark, odd_dir)
    target = str(tmp_path / "entity")
    a = load_incremental(raw, target, 1, DEFAULT_LOAD_TS)[0]
    b = load_latest_offer(raw, target, 2, DEFAULT_LOAD_TS)
    whole = read_entity(spark, target)
    before = _multiset(whole)
    assert len(before) == a.count() + b.count()
    assert {r[0] for r in whole.select("ID_SISTEMA_ORIGEM").distinct().collect()} == {SOURCE_A_ID, SOURCE_B_ID}
    assert dict(whole.dtypes)["ID_SISTEMA_ORIGEM"] == "bigint"
    # Reloading source B replaces only its own run.
    load_latest_offer(raw, target, 2, DEFAULT_LOAD_TS)
    again = read_entity(spark, target)
    assert _multiset(again) == before


def test_rerun_after_partial_write_leaves_one_copy(spark, odd_dir, tmp_path):
    raw = RawSource(spark, odd_dir)
    target = str(tmp_path / "entity")
    other = save_run(incremental_rows(raw, dt.date(2024, 1, 1)), target, SOURCE_A_ID, 7, DEFAULT_LOAD_TS).count()
    rows = incremental_rows(raw, dt.date(2024, 1, 1))
    # A run that stopped after writing part of its output.
    save_run(rows.limit(5), target, SOURCE_A_ID, 8, DEFAULT_LOAD_TS)
    first = save_run(rows, target, SOURCE_A_ID, 8, DEFAULT_LOAD_TS).count()
    second = save_run(rows, target, SOURCE_A_ID, 8, DEFAULT_LOAD_TS).count()
    assert first == rows.count() == second
    assert read_entity(spark, target).count() == other + rows.count()


def test_run_holds_rows_without_a_source_and_an_empty_rerun_leaves_none(spark, odd_dir, tmp_path):
    target = str(tmp_path / "entity")
    rows = incremental_rows(RawSource(spark, odd_dir), dt.date(2024, 1, 1)).limit(5)
    # One made-up row of a source system that has no id.
    rows = rows.withColumn("ID_SISTEMA_ORIGEM", F.when(F.monotonically_increasing_id() % 5 > 0, F.lit(SOURCE_A_ID)))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    assert rows.where("ID_SISTEMA_ORIGEM is null").count() == 1
    other = save_run(rows, target, SOURCE_A_ID, 1, DEFAULT_LOAD_TS)
    assert save_run(rows, target, SOURCE_A_ID, 2, DEFAULT_LOAD_TS).count() == 5
    assert save_run(rows.where("ID_SISTEMA_ORIGEM is not null"), target, SOURCE_A_ID, 2, DEFAULT_LOAD_TS).count() == 4
    assert save_run(rows.limit(0), target, SOURCE_A_ID, 2, DEFAULT_LOAD_TS).count() == 0
    assert other.count() == 5


def test_state_store_applies_batches_in_steps_or_at_once(spark, odd_dir, tmp_path):
    raw = RawSource(spark, odd_dir)
    at_once = _multiset(CurrentStateStore(spark, str(tmp_path / "a")).apply(raw.offering))
    stepped = CurrentStateStore(spark, str(tmp_path / "b"))
    stepped.apply(raw.offering, days_per_step=50, until=dt.date(2024, 4, 1))
    stepped.apply(raw.offering, days_per_step=70)
    twice = stepped.apply(raw.offering)
    assert _multiset(twice) == at_once
    assert _multiset(live(twice)) == _multiset(live(state_until(raw.offering)))
