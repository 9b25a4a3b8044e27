"""Estimates and models checked against brute force or held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from entityforge.functions import decimal_number
from entityforge.operators.codes import CodeMaps
from entityforge.plans import approx, models
from entityforge.plans.state import live, state_until
from entityforge.sources.raw import RawSource


def test_distinct_estimates_within_five_percent(spark, small_dir):
    raw = RawSource(spark, small_dir)
    est = {r["espcampus"]: r for r in approx.offerings_per_campus(raw.offering).collect()}
    exact = raw.offering.groupBy("espcampus").agg(
        F.count_distinct("espcod").alias("o"), F.count_distinct("curcod").alias("c")
    ).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["espcampus"]]
        assert abs(e["est_offerings"] - r["o"]) <= 0.05 * r["o"]
        assert abs(e["est_courses"] - r["c"]) <= 0.05 * r["c"]


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    raw = RawSource(spark, odd_dir)
    rows = live(state_until(raw.offering))
    got = {r["mode_label"]: r for r in approx.duration_quantiles(rows, raw.code_map).collect()}
    df = CodeMaps(raw.code_map).label(
        rows.select("espmodalidade", decimal_number("espduracao").alias("m")).where("m IS NOT NULL"),
        "espmodalidade", "mode", "mode_label", null_entry=True,
    )
    groups = {}
    for r in df.collect():
        groups.setdefault(r["mode_label"], []).append(r["m"])
    assert set(groups) == set(got)
    for label, values in groups.items():
        values.sort()
        n = len(values)
        assert got[label]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[label][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_frequent_unmapped_codes_meet_the_thresholds(spark, odd_dir):
    raw = RawSource(spark, odd_dir)
    from entityforge.plans.reports import _code_rows, _with_labels

    counts = _with_labels(
        _code_rows(raw, False).groupBy("source_column", "raw_code", "map_name").agg(F.count(F.lit(1)).alias("n")),
        raw.code_map,
    ).collect()
    totals = {}
    for r in counts:
        totals[r["source_column"]] = totals.get(r["source_column"], 0) + r["n"]
    got = {(r["source_column"], r["raw_code"]): r["est_rows"] for r in approx.frequent_unmapped_codes(raw).collect()}
    for r in counts:
        if r["raw_code"] is None or r["mapped"]:
            continue
        key, n, total = (r["source_column"], r["raw_code"]), r["n"], totals[r["source_column"]]
        if n > 0.005 * total:
            assert key in got and abs(got[key] - n) <= 0.001 * total
        if n < 0.0025 * total:
            assert key not in got


@pytest.fixture
def observed(spark):
    """A session that has observed a DataFrame, as any load does, before models are trained."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3


@pytest.mark.usefixtures("observed")
def test_migration_model_beats_the_bar_on_held_out_keys(spark, data_root, tmp_path):
    raw = RawSource(spark, f"{data_root}/sf0.01")
    rows = live(state_until(raw.offering))
    scores, metrics = models.migration_flag_model(rows, raw.crosswalk, str(tmp_path))
    m = {r["metric"]: r["value"] for r in metrics.collect()}
    assert m["holdout_auc"] >= 0.70 and m["holdout_rows"] > 50
    s = scores.agg(F.count(F.lit(1)).alias("n"), F.min("p_migrate").alias("lo"), F.max("p_migrate").alias("hi"),
                   F.count_distinct("espcampus", "espcod").alias("keys")).first()
    assert s["n"] == s["keys"] == rows.count()
    assert 0.0 <= s["lo"] <= s["hi"] <= 1.0
